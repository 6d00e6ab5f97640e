"""Outage duration prediction from features available at the start of the outage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    isnotnull,
    lit,
    posexplode,
    to_date,
    when,
    xxhash64,
)

from porchlight.functions.text import normalize_name
from porchlight.operators.joins import salted_join
from porchlight.plans.accounts.table import cached_premises
from porchlight.plans.outages.history import find_outage_intervals
from porchlight.sources.scratch import checkpoint

# Columns that group outages which tend to end together, ordered from coarse to fine. Each weight is the group size at
# which the group mean and the estimate from the coarser groups contribute equally.
_GROUP_SMOOTHING_WEIGHTS = {"start_day": 10, "city_key": 10, "zip": 10, "notice": 1}


def build_outage_features(readings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the outage intervals with the grouping features known at their start."""
    outages = find_outage_intervals(
        readings.withColumn("notice", xxhash64("status")), carry=["notice"]
    )
    premise_locations = cached_premises(accounts, "city", "zip").select(
        "premise_id", normalize_name("city").alias("city_key"), "zip"
    )
    outages_with_location = salted_join(
        outages, premise_locations, ["premise_id"], "left"
    )
    return checkpoint(
        outages_with_location.withColumn("start_day", to_date("started_at"))
    )


def predict_durations(training_data: DataFrame, outages: DataFrame) -> DataFrame:
    """Add ``predicted_hours`` to outages from ``build_outage_features``, training on rows with known ``hours``.

    Uses hierarchical smoothing: starting from the global mean, the estimate is blended with the mean of each finer
    group, weighted by group size. The notice group is applied last because premises with the same notice are usually
    on the same power line. The model is a DataFrame with one row per group, so it scales with the data.
    """
    global_mean = training_data.agg(avg("hours")).first()[0] or 0.0
    groups = posexplode(
        array(
            *(
                when(isnotnull(name), xxhash64(name))
                for name in _GROUP_SMOOTHING_WEIGHTS
            )
        )
    )

    def explode_groups(df: DataFrame, column: str) -> DataFrame:
        return df.select(column, groups.alias("level", "group")).filter(
            "group IS NOT NULL"
        )

    by_group = explode_groups(training_data, "hours").groupBy("level", "group")
    group_stats = by_group.agg(F.sum("hours").alias("total"), count("*").alias("size"))
    estimate = lit(global_mean)
    for level, weight in enumerate(_GROUP_SMOOTHING_WEIGHTS.values()):
        total, size = (
            F.sum(when(col("level") == level, col(name)).otherwise(0))
            for name in ("total", "size")
        )
        estimate = (total + weight * estimate) / (size + weight)
    outage_group_stats = salted_join(
        explode_groups(outages, "response_id"), group_stats, ["level", "group"]
    )
    predictions = outage_group_stats.groupBy("response_id").agg(
        estimate.alias("predicted_hours")
    )
    return outages.join(predictions, "response_id", "left").fillna(
        {"predicted_hours": global_mean}
    )
