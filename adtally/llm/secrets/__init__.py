"""Detect credentials in text by pattern matching and by decoding and parsing candidate keys and signed tokens."""
