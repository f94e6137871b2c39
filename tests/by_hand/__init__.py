"""Small per-job tests covering ties, boundary values and nulls, with hand-computed expected rows and column types."""
