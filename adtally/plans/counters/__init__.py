"""Recounts, repairs, audits and rollups of the event counters."""
