"""City prediction from address coordinates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from porchlight.functions.geo import grid_cell
from porchlight.operators.groups import first_per_group
from porchlight.operators.joins import salted_join
from porchlight.sources.scratch import checkpoint

_BASE_CELL_DEGREES = 0.00125
# A level-n cell is 2**n base cells wide. Widths double from about 300 m to 35 km, then grow faster to cover the globe.
_GRID_LEVELS = [1, 2, 3, 4, 5, 6, 7, 8, 10, 13, 20]


def predict_cities(training_data: DataFrame, addresses: DataFrame) -> DataFrame:
    """Add ``predicted_city`` to each address, training on ``known_city``. Both inputs must have valid coordinates.

    The model stores the most frequent city per cell in a multi-resolution grid and predicts from the smallest cell with
    training data. Like a nearest-neighbour vote, this handles arbitrary boundaries, but it avoids pairwise comparisons.
    """
    base_cell = grid_cell(_BASE_CELL_DEGREES).alias("spot")
    votes = _assign_grid_cells(training_data.groupBy(base_cell, "known_city").count())
    vote_counts = votes.groupBy("cell", "known_city").agg(F.sum("count").alias("votes"))
    top_city_per_cell = first_per_group(
        vote_counts, ["cell"], [-col("votes"), "known_city"]
    )

    addresses_with_cell = addresses.select("*", base_cell)
    candidates = salted_join(
        _assign_grid_cells(checkpoint(addresses_with_cell.select("spot").distinct())),
        top_city_per_cell,
        ["cell"],
    )
    best_candidates = first_per_group(
        candidates, ["spot"], ["level", -col("votes"), "known_city"]
    )
    predictions = best_candidates.selectExpr("spot", "known_city AS predicted_city")
    return salted_join(addresses_with_cell, predictions, ["spot"], "left").drop("spot")


def _assign_grid_cells(base_cells: DataFrame) -> DataFrame:
    """Map each base cell to a ``cell`` in two grids per ``level``, offset by half a cell to reduce boundary effects."""
    row, column = (
        f"shiftright(spot.{axis} + shiftleft(shift, level - 1), level)"
        for axis in ("row", "column")
    )
    return (
        base_cells.withColumn("level", explode(lit(_GRID_LEVELS)))
        .withColumn("shift", explode(lit([0, 1])))
        .withColumn("cell", expr(f"xxhash64(level, shift, {row}, {column})"))
        .drop("shift")
    )
