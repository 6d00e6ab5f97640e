"""Streaming jobs that update premise tables from incoming responses.

Only the latest or earliest response per premise is kept, so there is no watermark: late rows are still processed, and
superseded or duplicate rows have no effect. Each micro-batch writes only its changes, without reading existing rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, when

from porchlight.functions.status import status_text
from porchlight.kinds import PREMISE
from porchlight.operators.filing import Filing
from porchlight.operators.groups import last_per_group
from porchlight.operators.joins import salted_join
from porchlight.plans.matching.candidates import (
    CITY_JOIN_KEYS,
    premises_with_join_keys,
    get_searchable_addresses,
)
from porchlight.plans.responses.bodies import RESPONSE_ORDER_COLUMNS, parse_bodies
from porchlight.plans.responses.premises import DETAIL_COLUMNS, explode_premises
from porchlight.plans.responses.statuses import classify_responses
from porchlight.schemas import (
    INT,
    LONG,
    PREMISE_LOG_SCHEMA,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from porchlight.session import run_concurrently
from porchlight.sources.scratch import checkpoint
from porchlight.sources.store import Store
from porchlight.sources.tables import BatchId
from porchlight.streaming.job import StreamJob

_LISTING_COLUMNS = ("address", "city", "zip", "service_type")
_FIRST_SEEN_ORDER = ("first_seen_at", "response_id", "pos")

DISCOVERED_PREMISES_SCHEMA = build_schema(
    premise_id=TEXT,
    **dict.fromkeys(DETAIL_COLUMNS, TEXT),
    first_seen_at=TIMESTAMP,
    last_seen_at=TIMESTAMP,
    response_id=LONG,
    pos=INT
)
DIRECTORY_SCHEMA = build_schema(
    premise_id=TEXT,
    **dict.fromkeys(_LISTING_COLUMNS, TEXT),
    listed_at=TIMESTAMP,
    status=TEXT,
    status_at=TIMESTAMP
)


def refresh_accounts(status_stream: DataFrame, store: Store) -> StreamJob:
    """Update each stored account with the status and timestamp of its latest valid JSON response."""
    accepted_df = classify_responses(
        status_stream.filter("premise_id IS NOT NULL")
    ).filter("accepted")
    latest_df = last_per_group(
        accepted_df.select("premise_id", *RESPONSE_ORDER_COLUMNS, "outcome", "message"),
        ["premise_id"],
        RESPONSE_ORDER_COLUMNS,
    )
    status = status_text(col("outcome"), col("message"))
    updates = latest_df.select(
        "premise_id", status.alias("status"), col("fetched_at").alias("changed_at")
    )
    accounts = store.accounts
    return StreamJob(
        store,
        "status_refresh",
        updates,
        lambda batch_df, _: accounts.amend(batch_df),
        accounts.read,
    )


def discover_accounts(
    premise_stream: DataFrame, addresses: DataFrame, store: Store
) -> StreamJob:
    """Maintain a table with the first-seen record of each premise returned in the searched address's city.

    Addresses are partitioned by search text when the job is created, so a micro-batch reads only matching partitions.
    """
    discovered_table = store.table(
        "sighted_premises",
        DISCOVERED_PREMISES_SCHEMA,
        combine=_aggregate_first_and_last_seen,
    )
    invalid_table = store.table("invalid_answers", PREMISE_LOG_SCHEMA, "response_id")
    search_keys = checkpoint(
        get_searchable_addresses(addresses).select(CITY_JOIN_KEYS).distinct()
    )
    partitioner = Filing.sized_for(search_keys, "search_address")
    search_keys = partitioner.store(search_keys)

    def merge_premises(responses: DataFrame) -> None:
        premises = premises_with_join_keys(
            responses.select("search_address", *RESPONSE_ORDER_COLUMNS, "items")
        ).filter("premise_id IS NOT NULL")
        timestamp_columns = dict.fromkeys(
            ("first_seen_at", "last_seen_at"), col("fetched_at")
        )
        premises_by_search = checkpoint(
            _aggregate_first_and_last_seen(
                premises.withColumns(timestamp_columns), *CITY_JOIN_KEYS
            )
        )
        pruned_keys = search_keys.filter(
            col("folder").isin(partitioner.folders_of(premises_by_search))
        )
        discovered_table.append(
            _aggregate_first_and_last_seen(
                salted_join(premises_by_search, pruned_keys, CITY_JOIN_KEYS)
            )
        )

    def process_batch(batch_df: DataFrame, _: BatchId) -> None:
        parsed_df = checkpoint(batch_df)
        rejected_df = (
            parsed_df.filter("NOT accepted").select(PREMISE_LOG_SCHEMA.names).distinct()
        )
        run_concurrently(
            store.spark,
            lambda: merge_premises(parsed_df),
            lambda: invalid_table.upsert(rejected_df),
        )

    parsed_stream = parse_bodies(premise_stream, PREMISE).withColumn(
        "body", when(~col("accepted"), col("body"))
    )
    return StreamJob(
        store,
        "account_discovery",
        parsed_stream,
        process_batch,
        lambda: discovered_table.read().drop("response_id", "pos"),
    )


def _aggregate_first_and_last_seen(sightings: DataFrame, *within: str) -> DataFrame:
    """Return the earliest record and last-seen timestamp, grouped by premise and any ``within`` columns."""
    first_seen = F.min(struct(*_FIRST_SEEN_ORDER, *DETAIL_COLUMNS)).alias("first")
    aggregated_df = sightings.groupBy("premise_id", *within).agg(
        first_seen, F.max("last_seen_at").alias("last_seen_at")
    )
    return aggregated_df.select("premise_id", *within, "first.*", "last_seen_at")


def maintain_premise_directory(
    premise_stream: DataFrame, status_stream: DataFrame, store: Store
) -> StreamJob:
    """Maintain a table with the latest listing and latest status of each listed premise.

    The streams are unioned and aggregated rather than joined, so either side can arrive arbitrarily late.
    """
    listing = struct(
        *RESPONSE_ORDER_COLUMNS, (-col("pos")).alias("earliness"), *_LISTING_COLUMNS
    ).alias("listing")
    listings = explode_premises(parse_bodies(premise_stream, PREMISE)).select(
        "premise_id", listing
    )
    status_response = struct(*RESPONSE_ORDER_COLUMNS, "outcome", "message").alias(
        "answer"
    )
    status_responses = (
        classify_responses(status_stream)
        .filter("accepted")
        .select("premise_id", status_response)
    )
    status = when(
        isnotnull("answer"), status_text(col("answer.outcome"), col("answer.message"))
    )
    entries = (
        listings.unionByName(status_responses, allowMissingColumns=True)
        .filter("premise_id IS NOT NULL")
        .groupBy("premise_id")
        .agg(F.max("listing").alias("listing"), F.max("answer").alias("answer"))
        .filter("listing IS NOT NULL")
        .select(
            "premise_id",
            "listing.*",
            status.alias("status"),
            col("answer.fetched_at").alias("status_at"),
        )
        .withColumnRenamed("fetched_at", "listed_at")
    )
    directory = store.table("premise_directory", DIRECTORY_SCHEMA, "premise_id")
    return StreamJob(
        store,
        "premise_directory",
        entries,
        lambda batch_df, _: directory.upsert(batch_df),
        directory.read,
    )
