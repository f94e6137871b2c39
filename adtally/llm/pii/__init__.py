"""Replace PII with keyed, format-preserving pseudonyms."""
