"""Sources for log messages and stored tables, and message parsing."""
