"""Approximate aggregations using compact, mergeable sketches."""
