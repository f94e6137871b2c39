"""Models trained on the log and evaluated on held-out days."""
