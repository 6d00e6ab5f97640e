"""Generic DataFrame operators with no address or outage domain logic.

All are skew-tolerant: they stay parallel when a single key accounts for a large share of the rows.
"""
