"""Byte-level substring deduplication using suffix arrays built column by column."""
