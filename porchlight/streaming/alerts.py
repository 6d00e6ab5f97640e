"""Streaming status change alerts that handle late-arriving readings."""

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    lag,
    lit,
    sort_array,
    to_date,
)
from pyspark.sql.types import ArrayType

from porchlight.operators.joins import (
    KeyDistribution,
    broadcast_or_salted_join,
    measure_key_distribution,
    salted_join,
)
from porchlight.operators.runs import collapse_runs
from porchlight.plans.responses.bodies import RESPONSE_ORDER_COLUMNS
from porchlight.plans.responses.statuses import readings
from porchlight.schemas import DATE, LONG, TEXT, TIMESTAMP, build_schema
from porchlight.session import run_concurrently
from porchlight.sources.daily import DailyLog
from porchlight.sources.scratch import stage, working_folder
from porchlight.sources.store import Store
from porchlight.sources.tables import BatchId, StoredTable
from porchlight.streaming.job import StreamJob

READINGS_SCHEMA = build_schema(
    response_id=LONG, premise_id=TEXT, fetched_at=TIMESTAMP, status=TEXT, day=DATE
)
READING_DAYS_SCHEMA = build_schema(premise_id=TEXT, days=ArrayType(DATE))
CHANGES_SCHEMA = build_schema(
    response_id=LONG,
    premise_id=TEXT,
    fetched_at=TIMESTAMP,
    old_status=TEXT,
    new_status=TEXT,
    day=DATE,
)

_PREMISE_KEY = ["premise_id"]
_IS_REVISED_EXPR = "array_contains(revised, day)"


def alert_on_changes(status_stream: DataFrame, store: Store) -> StreamJob:
    """Maintain one alert for each reading whose status differs from the premise's previous reading.

    A late reading can fall between any two others, so readings and alerts are partitioned by day, and an index table
    lists the days on which each premise has readings. A premise's first reading is also stored as a change, with a
    null old status, but is not an alert. Every step of a micro-batch is idempotent.
    """
    history = DailyLog(
        store.spark, f"{store.folder}/readings", READINGS_SCHEMA, ["response_id"]
    )
    reading_days_table = store.table(
        "reading_days", READING_DAYS_SCHEMA, combine=_merge_reading_days
    )
    changes_table = store.table(
        "status_changes", CHANGES_SCHEMA, "day", "response_id", partition_by=("day",)
    )

    def update_reading_days(
        batch_df: DataFrame, batch_id: BatchId, staging_path: str
    ) -> DataFrame:
        batch_days = stage(
            batch_df.groupBy(_PREMISE_KEY).agg(collect_set("day").alias("arrived")),
            within=staging_path,
        )
        reading_days_table.append(
            batch_days.withColumnRenamed("arrived", "days"), batch_id
        )
        # For small batches, Spark pushes this semi join below the reading days aggregation, reducing the shuffle.
        known_days = reading_days_table.read().join(
            batch_days, _PREMISE_KEY, "left_semi"
        )
        return stage(
            _find_affected_days(known_days.join(batch_days, _PREMISE_KEY)),
            within=staging_path,
        )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with working_folder(store.spark) as staging_path:
            batch_metrics = Observation()
            batch_df = batch_df.observe(
                batch_metrics,
                collect_set("day").alias("days"),
                count("*").alias("count"),
            )
            batch_df = stage(batch_df, within=staging_path)
            new_readings = history.unseen(batch_df, **batch_metrics.get)
            _, affected_days = run_concurrently(
                store.spark,
                lambda: history.append(new_readings),
                lambda: update_reading_days(batch_df, batch_id, staging_path),
            )
            _recompute_changes(changes_table, history, affected_days, staging_path)

    def read_alerts() -> DataFrame:
        return changes_table.read().filter("old_status IS NOT NULL").drop("day")

    readings_stream = readings(status_stream).withColumn("day", to_date("fetched_at"))
    return StreamJob(
        store, "status_changes", readings_stream, process_batch, read_alerts
    )


def _merge_reading_days(calendars: DataFrame) -> DataFrame:
    days = sort_array(array_distinct(flatten(collect_list("days"))))
    return calendars.groupBy(_PREMISE_KEY).agg(days.alias("days"))


def _find_affected_days(calendars: DataFrame) -> DataFrame:
    """Derive each premise's days to recompute (``revised``) and to read (``needed``) from ``days`` and ``arrived``.

    A new reading can affect alerts on its own day and the premise's next. Its previous day supplies the prior status.
    """
    previous_days, next_days = (
        expr(
            f"filter(days, (day, pos) -> array_contains(arrived, get(days, pos + {offset})))"
        )
        for offset in (1, -1)
    )
    revised_df = calendars.withColumn("revised", array_union("arrived", next_days))
    return revised_df.select(
        *_PREMISE_KEY, "revised", array_union("revised", previous_days).alias("needed")
    )


def _recompute_changes(
    changes_table: StoredTable,
    history: DailyLog,
    affected_days: DataFrame,
    staging_path: str,
) -> None:
    """Recompute status changes for the affected days without reading other partitions."""
    needed_days = affected_days.select("revised", explode("needed").alias("day"))
    is_revised_by_day = dict(
        needed_days.groupBy("day").agg(bool_or(expr(_IS_REVISED_EXPR))).collect()
    )
    if not is_revised_by_day:
        return
    readings_df = history.read(lambda day: day in is_revised_by_day)
    distribution = measure_key_distribution(readings_df, _PREMISE_KEY)
    existing_changes = changes_table.read().filter(
        col("day").isin(
            [day for day, is_revised in is_revised_by_day.items() if is_revised]
        )
    )
    stale_changes = salted_join(
        existing_changes.select(*_PREMISE_KEY, *changes_table.key),
        affected_days,
        _PREMISE_KEY,
        spread=distribution,
    )
    changes_table.upsert(
        _detect_status_changes(
            readings_df, affected_days, distribution, staging_path
        ).filter("revised"),
        removed=stale_changes.filter(_IS_REVISED_EXPR),
    )


def _detect_status_changes(
    readings_df: DataFrame,
    affected_days: DataFrame,
    distribution: KeyDistribution,
    staging_path: str,
) -> DataFrame:
    """Return readings on the ``needed`` days whose status changed, flagged by whether their day is ``revised``.

    For most premises the join and the window share one shuffle. Only hot keys are split into time slices.
    """

    def filter_needed_days(joined_df: DataFrame) -> DataFrame:
        return joined_df.filter("array_contains(needed, day)").selectExpr(
            *READINGS_SCHEMA.names, f"{_IS_REVISED_EXPR} AS revised"
        )

    is_hot_key = (
        distribution.slices_for(_PREMISE_KEY) > 1 if distribution.slices else lit(False)
    )
    regular_changes = (
        filter_needed_days(
            readings_df.filter(~is_hot_key).join(affected_days, _PREMISE_KEY)
        )
        .withColumnRenamed("status", "new_status")
        .withColumn(
            "old_status",
            lag("new_status").over(
                Window.partitionBy(_PREMISE_KEY).orderBy(*RESPONSE_ORDER_COLUMNS)
            ),
        )
        .filter("NOT old_status <=> new_status")
    )
    if not distribution.slices:
        return regular_changes
    hot_key_readings = filter_needed_days(
        broadcast_or_salted_join(
            readings_df.filter(is_hot_key),
            affected_days.filter(is_hot_key),
            _PREMISE_KEY,
        )
    )
    # Time slicing scans its input twice, so stage the hot keys to avoid rescanning the readings of all premises.
    runs = collapse_runs(
        stage(hot_key_readings, within=staging_path),
        _PREMISE_KEY,
        RESPONSE_ORDER_COLUMNS,
        "status",
        carry=["day", "revised"],
    )
    return regular_changes.unionByName(
        runs.selectExpr(
            "first.*", *_PREMISE_KEY, "previous AS old_status", "value AS new_status"
        )
    )
