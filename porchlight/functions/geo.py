"""Column expressions for geographic coordinates."""

from pyspark.sql import Column
from pyspark.sql.functions import col, struct
from pyspark.sql.types import DecimalType

from porchlight.functions.numbers import floor_div

EARTH_RADIUS_M = 6_371_000.0
UNITS_PER_DEGREE = 10**8


def has_valid_coordinates() -> Column:
    """Return whether a row's coordinates are non-null, in range and not the placeholder (0, 0). Never null."""
    latitude = col("latitude")
    longitude = col("longitude")
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return (in_range & ((latitude != 0) | (longitude != 0))).eqNullSafe(True)


def to_degrees(value: Column, scale: int = 8) -> Column:
    """Cast a number or numeric string to fixed-point degrees, rounding half away from zero. Null if not numeric."""
    return value.try_cast(DecimalType(38, scale))


def to_units(col_name: str) -> Column:
    """Convert a coordinate column to integer units of 1e-8 degrees for exact arithmetic."""
    return (col(col_name) * UNITS_PER_DEGREE).cast("long")


def grid_cell(size_degrees: float) -> Column:
    """Return the ``row`` and ``column`` of the square grid cell containing a row's coordinates."""
    size_units = round(size_degrees * UNITS_PER_DEGREE)
    row = floor_div(to_units("latitude"), size_units)
    column = floor_div(to_units("longitude"), size_units)
    return struct(row.alias("row"), column.alias("column"))
