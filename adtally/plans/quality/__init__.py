"""Data quality checks on client payloads and topic message delivery."""
