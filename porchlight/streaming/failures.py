"""Monitor status lookup failures. A call counts as failed if it did not return well-formed JSON.

Both jobs append counts for new calls, which their tables merge with the stored counts, and then record the response
ids. If a job stops in between, the replayed batch skips the counts already committed under its batch id and finishes
recording the response ids.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, to_date, when, window

from porchlight.functions.clock import to_micros
from porchlight.functions.numbers import floor_div
from porchlight.kinds import STATUS
from porchlight.plans.responses.bodies import parse_bodies
from porchlight.schemas import (
    DATE,
    DOUBLE,
    BOOLEAN,
    INT,
    LONG,
    STATUS_LOG_SCHEMA,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from porchlight.sources.daily import DailyLog
from porchlight.sources.scratch import checkpoint
from porchlight.sources.store import Store
from porchlight.sources.tables import BatchId
from porchlight.streaming.job import StreamJob

WINDOWS_SCHEMA = build_schema(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    calls=LONG,
    failures=LONG,
    failure_rate=DOUBLE,
)
SESSIONS_SCHEMA = build_schema(
    premise_id=TEXT,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    failures=LONG,
    max_attempt=INT,
)
COUNTED_RESPONSES_SCHEMA = build_schema(response_id=LONG, day=DATE)
SEEN_RESPONSES_SCHEMA = build_schema(
    COUNTED_RESPONSES_SCHEMA, too_late=BOOLEAN, call=STATUS_LOG_SCHEMA
)

_MICROSECOND = timedelta(microseconds=1)


def monitor_failure_rate(
    status_stream: DataFrame, store: Store, max_delay: timedelta = timedelta(hours=2)
) -> StreamJob:
    """Maintain call and failure counts over one-hour windows that slide every 15 minutes.

    A call logged more than ``max_delay`` after it was fetched is not counted; its full record is written to the
    store's ``seen_calls/too_late=true`` partition. Unlike a watermark, this check does not depend on arrival order.
    """
    windows = store.table("failure_windows", WINDOWS_SCHEMA, combine=_window_totals)
    seen_log = DailyLog(
        store.spark,
        f"{store.folder}/seen_calls",
        SEEN_RESPONSES_SCHEMA,
        key=["response_id"],
        group_by=["too_late"],
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        new_calls = checkpoint(seen_log.unseen(checkpoint(batch_df)))
        windows.append(
            _window_totals(_assign_sliding_windows(new_calls.filter("NOT too_late"))),
            batch_id,
        )
        seen_log.append(new_calls)

    is_late = (
        to_micros("logged_at") - to_micros("fetched_at") > max_delay // _MICROSECOND
    )
    calls = parse_bodies(status_stream, STATUS, item_type="boolean").select(
        "response_id",
        "fetched_at",
        "is_json",
        is_late.alias("too_late"),
        when(is_late, struct(*STATUS_LOG_SCHEMA.names)).alias("call"),
        to_date("fetched_at").alias("day"),
    )
    return StreamJob(store, "failure_windows", calls, process_batch, windows.read)


def _assign_sliding_windows(calls: DataFrame) -> DataFrame:
    """Expand each call into one row per sliding window that contains it."""
    return calls.withColumn(
        "window", window("fetched_at", "1 hour", "15 minutes")
    ).selectExpr(
        "window.start AS window_start",
        "window.end AS window_end",
        "1 AS calls",
        "int(NOT is_json) AS failures",
    )


def _window_totals(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("window_start", "window_end").agg(
        *(F.sum(c).alias(c) for c in ("calls", "failures"))
    )
    return totals.withColumn("failure_rate", col("failures") / col("calls"))


def monitor_retry_loops(
    status_stream: DataFrame,
    store: Store,
    gap: timedelta = timedelta(minutes=5),
    min_failures: int = 3,
) -> StreamJob:
    """Sessionize each premise's failures that are at most ``gap`` apart; report sessions with at least ``min_failures``.

    Spark's session windows would either drop late failures or emit every session in every batch, and would send all
    of a premise's failures to one task. Instead, each micro-batch is pre-aggregated into partial sessions, which the
    table merges with the stored sessions of the same premise.
    """
    gap_micros = gap // _MICROSECOND
    sessions = store.table(
        "failure_sessions",
        SESSIONS_SCHEMA,
        combine=lambda df: _merge_sessions(df, gap_micros),
    )
    counted_log = DailyLog(
        store.spark,
        f"{store.folder}/counted_failures",
        COUNTED_RESPONSES_SCHEMA,
        ["response_id"],
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        new_failures = checkpoint(counted_log.unseen(checkpoint(batch_df)))
        sessions.append(_build_partial_sessions(new_failures, gap_micros), batch_id)
        counted_log.append(new_failures)

    failures = (
        parse_bodies(
            status_stream.filter("premise_id IS NOT NULL"), STATUS, item_type="boolean"
        )
        .filter("NOT is_json")
        .select(
            "response_id",
            "premise_id",
            "fetched_at",
            "attempt",
            to_date("fetched_at").alias("day"),
        )
    )
    is_retry_loop = col("failures") >= min_failures
    return StreamJob(
        store,
        "failure_sessions",
        failures,
        process_batch,
        lambda: sessions.read().filter(is_retry_loop),
    )


def _build_partial_sessions(failures: DataFrame, gap_micros: int) -> DataFrame:
    """Pre-aggregate failures by premise and gap-sized time bucket; all failures in a bucket share a session."""
    return (
        failures.groupBy("premise_id", floor_div(to_micros("fetched_at"), gap_micros))
        .agg(
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            count("*").alias("failures"),
            F.max("attempt").alias("max_attempt"),
        )
        .select(SESSIONS_SCHEMA.names)
    )


def _merge_sessions(sessions: DataFrame, gap_micros: int) -> DataFrame:
    """Merge sessions that overlap or are within the gap. A premise has at most two per gap-sized interval."""
    premise_window = Window.partitionBy("premise_id").orderBy("started_at", "ended_at")
    previous_end = F.max("ended_at").over(
        premise_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "opens", to_micros("started_at") - to_micros(previous_end) > gap_micros
        )
        .withColumn("session", count_if("opens").over(premise_window))
        .groupBy("premise_id", "session")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("failures").alias("failures"),
            F.max("max_attempt").alias("max_attempt"),
        )
    )
