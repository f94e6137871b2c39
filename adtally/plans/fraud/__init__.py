"""Device identity resolution and bot traffic detection."""
