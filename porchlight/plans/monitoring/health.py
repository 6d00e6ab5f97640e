"""Service failures, congestion and schema drift. Duplicate log entries for a response count as one call."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_size,
    avg,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    map_keys,
    session_window,
    sort_array,
    to_date,
    transform,
    when,
    window,
)

from porchlight.kinds import KINDS, LookupKind
from porchlight.plans.responses.bodies import parse_bodies

_GRADES = ("no_body", "not_json", "wrong_shape", "good")


def union_lookup_kinds(build_df: Callable[[LookupKind], DataFrame]) -> DataFrame:
    """Union the results of ``build_df`` for every lookup kind, adding ``kind`` as the first column."""
    return reduce(
        DataFrame.unionByName,
        (build_df(kind).select(lit(kind.name).alias("kind"), "*") for kind in KINDS),
    )


def grade_calls(log: DataFrame, kind: LookupKind) -> DataFrame:
    """Return one row per call, replacing the response body with a ``grade`` that classifies its validity."""
    no_body, not_json, wrong_shape, good = _GRADES
    grade = (
        when(isnull("body"), no_body)
        .when(~col("is_json"), not_json)
        .when(isnull("items"), wrong_shape)
        .otherwise(good)
    )
    # Only the presence of the array matters, so parse its elements as booleans to minimize parsing cost.
    parsed = parse_bodies(log, kind, item_type="boolean")
    return parsed.select(
        "response_id", "fetched_at", "attempt", "latency_ms", grade.alias("grade")
    ).distinct()


def hourly_health(calls: DataFrame) -> DataFrame:
    """Aggregate ``grade_calls`` output into call, retry and grade counts and mean latency per ``kind`` and hour."""
    return calls.groupBy(
        "kind", window("fetched_at", "1 hour")["start"].alias("hour_start")
    ).agg(
        count("*").alias("calls"),
        count_if(col("attempt") > 1).alias("retries"),
        *(count_if(col("grade") == grade).alias(grade) for grade in _GRADES),
        avg("latency_ms").alias("mean_latency_ms"),
    )


def find_congestion(
    calls: DataFrame, min_calls: int = 5, min_failed_percent: int = 30
) -> DataFrame:
    """Merge consecutive 15-minute windows with a high failure rate into congestion periods.

    ``calls`` is the output of ``grade_calls``. A call counts as failed if it returned no JSON.
    """
    window_duration = "15 minutes"
    congested_windows = (
        calls.groupBy(window("fetched_at", window_duration)["start"].alias("quarter"))
        .agg(
            count("*").alias("calls"),
            count_if(col("grade").isin(*_GRADES[:2])).alias("failures"),
        )
        .filter(
            (col("calls") >= min_calls)
            & (100 * col("failures") >= min_failed_percent * col("calls"))
        )
    )
    # At most 96 rows per day remain, regardless of call volume.
    return (
        congested_windows.groupBy(
            session_window("quarter", window_duration).alias("period")
        )
        .agg(F.sum("calls").alias("calls"), F.sum("failures").alias("failures"))
        .selectExpr(
            "period.start AS started_at", "period.end AS ended_at", "calls", "failures"
        )
    )


def count_daily_item_shapes(log: DataFrame, kind: LookupKind) -> DataFrame:
    """Return the item count and first-seen timestamp per day and ``key_set``."""
    key_sets = transform(
        array_compact("items"), lambda item: array_join(sort_array(map_keys(item)), ",")
    )
    return (
        parse_bodies(log, kind, item_type="map<string, variant>")
        .filter(array_size("items") > 0)
        .select("response_id", "fetched_at", key_sets.alias("key_sets"))
        .distinct()
        .select("fetched_at", explode("key_sets").alias("key_set"))
        .groupBy(to_date("fetched_at").alias("day"), "key_set")
        .agg(count("*").alias("items"), F.min("fetched_at").alias("first_seen_at"))
    )
