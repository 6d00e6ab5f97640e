"""Service load and latency metrics, computed without reading response bodies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
    to_date,
    when,
)

from porchlight.functions.clock import HOUR, MINUTE, SECOND, from_micros, to_micros
from porchlight.functions.numbers import floor_div
from porchlight.kinds import LookupKind
from porchlight.sources.scratch import checkpoint

# The rank error of a quantile is at most the number of calls divided by this value.
_QUANTILE_ACCURACY = 10_000


def peak_load(calls: DataFrame) -> DataFrame:
    """Return each hour's peak call count over a 60-second sliding window, and when the peak first occurred.

    The window is evaluated at each call's end time. A call contributes +1 when it ends and -1 a minute later. The
    running sum is computed within each second, then across the seconds of each minute, to spread bursts over many tasks.
    """
    events = (
        calls.select("kind", "response_id", to_micros("fetched_at").alias("ended"))
        .distinct()
        .selectExpr(
            f"stack(2, ended, 1, 0, ended + {MINUTE}, 0, 1) AS (instant, entered, expired)"
        )
        .groupBy("instant")
        .agg(F.sum("entered").alias("entered"), F.sum("expired").alias("expired"))
        .withColumn("second", floor_div(col("instant"), SECOND))
    )
    delta = col("entered") - col("expired")
    per_second_window = (
        Window.partitionBy("second")
        .orderBy("instant")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    peak_candidate = struct(
        F.sum(delta).over(per_second_window).alias("load"),
        (-col("instant")).alias("earliness"),
    )
    per_second_stats = (
        events.withColumn("peak", when(col("entered") > 0, peak_candidate))
        .groupBy("second")
        .agg(
            F.sum("entered").alias("entered"),
            F.sum("expired").alias("expired"),
            F.max("peak").alias("peak"),
        )
    )

    per_minute_window = Window.partitionBy(floor_div(col("second"), MINUTE // SECOND))
    cumulative_delta = F.sum(delta).over(
        per_minute_window.orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    )
    # The load at the start of a minute equals the number of calls that expire during that minute.
    starting_load = F.sum("expired").over(per_minute_window) + cumulative_delta - delta
    return (
        per_second_stats.withColumn(
            "peak", col("peak").withField("load", col("peak.load") + starting_load)
        )
        .filter("entered > 0")
        .groupBy(
            from_micros(floor_div(col("second"), HOUR // SECOND) * HOUR).alias(
                "hour_start"
            )
        )
        .agg(F.sum("entered").alias("calls"), F.max("peak").alias("peak"))
        .withColumns(
            {
                "peak_load": col("peak.load"),
                "peak_at": from_micros(-col("peak.earliness")),
            }
        )
        .drop("peak")
    )


def latency_quantiles(calls: DataFrame) -> DataFrame:
    """Compute daily latency statistics for one log: exact count and maximum, and approximate p50, p90 and p99."""
    quantiles = percentile_approx("latency_ms", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        calls.filter("latency_ms IS NOT NULL")
        .select("response_id", to_date("fetched_at").alias("day"), "latency_ms")
        .distinct()
        .groupBy("day")
        .agg(
            count("*").alias("calls"),
            quantiles.alias("ms"),
            F.max("latency_ms").alias("max_ms"),
        )
        .selectExpr(
            "day",
            "calls",
            "ms[0] AS p50_ms",
            "ms[1] AS p90_ms",
            "ms[2] AS p99_ms",
            "max_ms",
        )
    )


def find_hot_keys(
    calls: DataFrame, kind: LookupKind, min_share: float = 0.0015
) -> DataFrame:
    """Return the lookup keys that account for at least ``min_share`` of one log's calls.

    Deduplication already requires a shuffle, after which exact counts are cheap, so no sketch is used.
    """
    key_counts = checkpoint(
        calls.filter(isnotnull(kind.key))
        .groupBy(col(kind.key).alias("lookup_key"))
        .agg(count_distinct("response_id").alias("calls"))
    )
    total_calls = key_counts.agg(F.sum("calls")).first()[0] or 0
    return key_counts.filter(col("calls") >= min_share * total_calls).withColumn(
        "total_calls", lit(total_calls).cast("long")
    )


def daily_coverage(calls: DataFrame, premise_cities: DataFrame) -> DataFrame:
    """Return daily and cumulative counts of the distinct premises looked up in each city.

    The city join already partitions the data by premise, so exact counts shuffle less data than sketches would.
    """
    cumulative_premises = F.sum("newcomers").over(
        Window.partitionBy("city_key").orderBy("day")
    )
    return (
        calls.groupBy("premise_id")
        .agg(sort_array(collect_set(to_date("fetched_at"))).alias("days"))
        .join(premise_cities, "premise_id")
        .select("city_key", posexplode("days").alias("earlier_days", "day"))
        .groupBy("city_key", "day")
        .agg(
            count("*").alias("premises"),
            count_if(col("earlier_days") == 0).alias("newcomers"),
        )
        .select(
            "city_key", "day", "premises", cumulative_premises.alias("premises_to_date")
        )
    )
