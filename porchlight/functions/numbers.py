"""Exact integer division. Spark's ``/`` casts to double and its ``div`` truncates towards zero."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod


def floor_div(value: Column, divisor: int) -> Column:
    """Return the quotient rounded down."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def ceil_div(value: Column, divisor: int) -> Column:
    """Return the quotient rounded up."""
    return floor_div(value + (divisor - 1), divisor)
