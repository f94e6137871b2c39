"""Performance reports for ads, placements and providers."""
