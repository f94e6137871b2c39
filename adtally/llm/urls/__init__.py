"""URL filtering: apply explicit allow and block rules first, then fall back to a lexical URL classifier."""
