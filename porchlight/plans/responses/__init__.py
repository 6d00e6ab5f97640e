"""Parsing of the logged premise and status lookup responses."""
