"""The daily report of new and active users, and the user history it is computed from."""
