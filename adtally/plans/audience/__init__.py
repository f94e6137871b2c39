"""Audience analytics: user profiles, behavior and retention."""
