"""Arithmetic on ``TIMESTAMP_NTZ`` values. All results are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, expr

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND_INTERVAL = "INTERVAL 1 MICROSECOND"


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a ``TIMESTAMP_NTZ`` literal, discarding any time zone."""
    return expr(f"TIMESTAMP_NTZ '{dt.replace(tzinfo=None).isoformat(sep=' ')}'")


def to_micros(timestamp: Column | str) -> Column:
    """Convert a timestamp to microseconds since 1970-01-01, without time zone conversion."""
    elapsed = (
        col(timestamp) if isinstance(timestamp, str) else timestamp
    ) - timestamp_literal(_EPOCH)
    return call_function("div", elapsed, expr(_MICROSECOND_INTERVAL))


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of ``to_micros``."""
    return timestamp_literal(_EPOCH) + micros * expr(_MICROSECOND_INTERVAL)
