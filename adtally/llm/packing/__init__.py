"""Pack tokenized documents into training sequences with little padding and no unnecessary splits."""
