"""Archive raw responses so that later runs can reuse them without new API calls."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date, when

from porchlight.kinds import PREMISE, STATUS, LookupKind
from porchlight.plans.monitoring.health import union_lookup_kinds
from porchlight.plans.responses.bodies import parse_bodies
from porchlight.schemas import DATE, LONG, TEXT, TIMESTAMP, build_schema
from porchlight.sources.daily import DailyLog
from porchlight.sources.scratch import checkpoint
from porchlight.sources.store import Store
from porchlight.sources.tables import BatchId
from porchlight.streaming.job import StreamJob

ARCHIVE_SCHEMA = build_schema(
    kind=TEXT,
    response_id=LONG,
    lookup_key=TEXT,
    day=DATE,
    fetched_at=TIMESTAMP,
    body=TEXT,
    destination=TEXT,
)


def archive_responses(
    premise_stream: DataFrame, status_stream: DataFrame, store: Store
) -> StreamJob:
    """Write each response exactly once, partitioned by destination (``archive`` or ``quarantine``), kind and day."""
    streams = {PREMISE: premise_stream, STATUS: status_stream}
    archive_log = DailyLog(
        store.spark,
        f"{store.folder}/responses",
        ARCHIVE_SCHEMA,
        key=["kind", "response_id"],
        group_by=["destination", "kind"],
    )

    def route_responses(kind: LookupKind) -> DataFrame:
        return parse_bodies(streams[kind], kind, item_type="boolean").select(
            "response_id",
            col(kind.key).alias("lookup_key"),
            to_date("fetched_at").alias("day"),
            "fetched_at",
            "body",
            when(col("accepted"), "archive")
            .otherwise("quarantine")
            .alias("destination"),
        )

    def process_batch(batch_df: DataFrame, _: BatchId) -> None:
        archive_log.append(archive_log.unseen(checkpoint(batch_df)))

    return StreamJob(
        store,
        "response_archive",
        union_lookup_kinds(route_responses),
        process_batch,
        archive_log.read,
    )
