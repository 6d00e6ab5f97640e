"""Health and load monitoring for the remote service."""
