"""Data-quality rules and feed health checks."""
