"""Structured Streaming jobs. Each consumes streams from any source and incrementally updates tables in a store.

Results are unaffected by micro-batch boundaries, duplicate rows and restarts.
"""
