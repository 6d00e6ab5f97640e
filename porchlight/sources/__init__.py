"""Data sources and sinks: input tables, stored tables, databases and the remote service."""
