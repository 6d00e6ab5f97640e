"""Fetch responses from the lookup service and track failed lookups."""
