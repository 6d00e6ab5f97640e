"""The account table: every discovered premise with its current status."""
