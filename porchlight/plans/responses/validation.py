"""Validation of candidate premises against the column constraints of the database's account table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, isnull, length, lit, struct, when

from porchlight.operators.joins import salted_join
from porchlight.plans.responses.premises import explode_premises
from porchlight.schemas import ACCOUNT_WIDTHS
from porchlight.sources.scratch import checkpoint


def find_invalid_candidate_fields(
    responses: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Return one row per candidate and ``field`` that would fail a load because it is ``missing`` or ``too_long``."""
    premise_fields = [name for name in ACCOUNT_WIDTHS if name != "status"]
    field_lengths = checkpoint(
        explode_premises(responses).select(
            "search_address",
            "pos",
            "premise_id",
            *(length(name).alias(f"{name}_length") for name in premise_fields),
        )
    )
    status_lengths = statuses.select(
        "premise_id", length("status").alias("status_length")
    )
    oversized_statuses = status_lengths.filter(
        col("status_length") > ACCOUNT_WIDTHS["status"]
    )
    checks = [
        struct(
            lit(name).alias("field"),
            col(f"{name}_length").alias("value_length"),
            lit(width).alias("width"),
        )
        for name, width in ACCOUNT_WIDTHS.items()
    ]
    violation = when(isnull("value_length"), "missing").when(
        col("value_length") > col("width"), "too_long"
    )
    return (
        salted_join(field_lengths, oversized_statuses, ["premise_id"], "left")
        .fillna({"status_length": 0})
        .select("search_address", "pos", inline(array(*checks)))
        .select(
            "search_address", "pos", "field", violation.alias("problem"), "value_length"
        )
        .filter("problem IS NOT NULL")
    )
