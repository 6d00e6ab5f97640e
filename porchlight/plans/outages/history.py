"""Status and outage history derived from each premise's readings. Failed lookups do not split an interval."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from porchlight.functions.clock import HOUR, from_micros, timestamp_literal, to_micros
from porchlight.functions.numbers import ceil_div
from porchlight.functions.status import is_warning, is_outage
from porchlight.operators.runs import collapse_runs
from porchlight.plans.responses.bodies import RESPONSE_ORDER_COLUMNS
from porchlight.schemas import LONG, TEXT, TIMESTAMP, build_schema

HISTORY_SCHEMA = build_schema(
    premise_id=TEXT,
    version=LONG,
    status=TEXT,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    readings=LONG,
)


def _find_state_runs(
    readings: DataFrame, state: Column, carry: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate each premise's readings and collapse them into chronological runs with the same ``state``."""
    columns = dict.fromkeys(["premise_id", *RESPONSE_ORDER_COLUMNS, "state", *carry])
    distinct_readings = readings.withColumn("state", state).select(*columns).distinct()
    return collapse_runs(
        distinct_readings, ["premise_id"], RESPONSE_ORDER_COLUMNS, "state", carry
    )


def build_status_history(readings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 status history for each premise. The current version has a null ``valid_to``."""
    return _find_state_runs(readings, col("status")).selectExpr(
        "premise_id",
        "run AS version",
        "value AS status",
        "first.fetched_at AS valid_from",
        "following.fetched_at AS valid_to",
        "rows AS readings",
    )


def find_outage_intervals(readings: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return one interval per run of consecutive power-off readings. Ongoing outages have a null ``ended_at``.

    ``response_id`` and the ``carry`` columns come from the interval's first reading.
    """
    # Power-on and power-off runs alternate, so every second run is an outage.
    outages = _find_state_runs(readings, is_outage(), carry).filter("value")
    outages = outages.selectExpr(
        "premise_id",
        "(run + 1) div 2 AS spell",
        "first.fetched_at AS started_at",
        "following.fetched_at AS ended_at",
        "rows AS readings",
        *(f"first.{name}" for name in ("response_id", *carry)),
    )
    return outages.withColumn(
        "hours", (to_micros("ended_at") - to_micros("started_at")) / HOUR
    )


def count_unannounced_outages(readings: DataFrame) -> DataFrame:
    """Count each premise's observed outage starts, and how many of them had no active warning.

    An all-clear, a blank notice or an empty list cancels a warning. ``least_notice_hours`` is the shortest continuous
    warning period leading up to an outage. Outages already in progress at the first reading are excluded because the
    preceding state is unknown.
    """
    state = when(is_outage(), "off").when(is_warning(), "warned").otherwise("clear")
    pre_outage_runs = _find_state_runs(readings, state, carry=["state"]).filter(
        "following.state = 'off'"
    )
    was_warned = col("value") == "warned"
    run_hours = (
        to_micros("following.fetched_at") - to_micros("first.fetched_at")
    ) / HOUR
    return pre_outage_runs.groupBy("premise_id").agg(
        count("*").alias("outages"),
        count_if(~was_warned).alias("unannounced"),
        F.min(when(was_warned, run_hours)).alias("least_notice_hours"),
    )


def compute_reliability_indices(
    outages: DataFrame, premise_cities: DataFrame, end: datetime
) -> DataFrame:
    """Compute standard supply reliability indices per city, truncating outages at ``end``.

    The indices are interruptions per premise (SAIFI), outage hours per premise (SAIDI) and hours per interruption
    (CAIDI).
    """
    duration_micros = to_micros(least("ended_at", timestamp_literal(end))) - to_micros(
        "started_at"
    )
    premise_totals = (
        outages.filter(col("started_at") < timestamp_literal(end))
        .groupBy("premise_id")
        .agg(count("*").alias("spells"), (F.sum(duration_micros) / HOUR).alias("hours"))
    )
    return (
        premise_cities.join(premise_totals, "premise_id", "left")
        .fillna(0, ["spells", "hours"])
        .groupBy("city_key")
        .agg(
            count("*").alias("premises"),
            count_if(col("spells") > 0).alias("affected"),
            avg("spells").alias("saifi"),
            avg("hours").alias("saidi_hours"),
            try_divide(F.sum("hours"), F.sum("spells")).alias("caidi_hours"),
        )
    )


def count_hourly_outages(
    outages: DataFrame, premise_cities: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Count the premises without power in each city at hourly intervals from ``start`` to ``end``.

    Each outage adds +1 to a running sum at the first hour it covers and -1 at the first hour it no longer covers, so
    the cost is independent of its duration.
    """
    last_hour = (end - start) // timedelta(hours=1)
    start_micros = to_micros(timestamp_literal(start))

    def build_delta(timestamp_col: str, delta: int) -> Column:
        hour = greatest(ceil_div(to_micros(timestamp_col) - start_micros, HOUR), lit(0))
        return struct(
            when(isnotnull(timestamp_col), hour).alias("hour"),
            lit(delta).alias("change"),
        )

    hourly_deltas = (
        outages.select(
            "premise_id",
            inline(array(build_delta("started_at", 1), build_delta("ended_at", -1))),
        )
        .filter(col("hour") <= last_hour)
        .groupBy("premise_id", "hour")
        .agg(F.sum("change").alias("change"))
        .join(premise_cities, "premise_id")
        .groupBy("city_key", "hour")
        .agg(F.sum("change").alias("change"))
    )
    premise_counts = premise_cities.groupBy("city_key").agg(
        count("*").alias("premises")
    )
    time_spine = premise_counts.withColumn(
        "hour", explode(sequence(lit(0).cast(LONG), lit(last_hour)))
    )
    power_off_count = F.sum(coalesce("change", lit(0))).over(
        Window.partitionBy("city_key").orderBy("hour")
    )
    return time_spine.join(hourly_deltas, ["city_key", "hour"], "left").select(
        "city_key",
        from_micros(start_micros + col("hour") * HOUR).alias("as_of"),
        "premises",
        power_off_count.alias("power_off"),
    )
