"""Streaming job that resolves the status of incoming addresses."""

from datetime import datetime

from pyspark.sql import DataFrame

from porchlight.plans.addresses.cities import filter_by_cities
from porchlight.plans.addresses.seeds import with_search_address
from porchlight.plans.worklist import resolve
from porchlight.sources.scratch import checkpoint, stage
from porchlight.sources.store import Store
from porchlight.sources.tables import BatchId
from porchlight.streaming.job import StreamJob


def resolve_incoming_addresses(
    worklist_stream: DataFrame,
    responses: DataFrame,
    statuses: DataFrame,
    store: Store,
    run_time: datetime,
) -> StreamJob:
    """Append each incoming address to the store's seed table exactly once, resolving its status if it is pending.

    Statuses are precomputed for every place, so each micro-batch needs one join and no parsing.
    """
    place_statuses = stage(
        resolve.resolve_place_statuses(
            checkpoint(resolve.candidates_with_place(responses)), statuses
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        updates = resolve.resolve_seed_statuses(
            resolve.filter_pending_seeds(filter_by_cities(batch_df)), place_statuses
        )
        store.seeds.append(resolve.update_seeds(batch_df, updates, run_time), batch_id)

    return StreamJob(
        store,
        "address_resume",
        with_search_address(worklist_stream),
        process_batch,
        store.seeds.read,
    )
