"""Maintenance jobs for the day-partitioned archive."""
