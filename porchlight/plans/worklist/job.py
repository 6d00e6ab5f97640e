"""The per-address job. Work on a single table can be split across sequential or concurrent runs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from porchlight.kinds import PREMISE, STATUS
from porchlight.plans.addresses.cities import filter_by_cities, to_city_list
from porchlight.plans.addresses.seeds import build_seeds
from porchlight.plans.lookups.dead_letters import LookupDemand, record_dead_letters
from porchlight.plans.lookups.responders import (
    LoggedResponder,
    Responder,
    get_prefetch_tasks,
)
from porchlight.plans.worklist import resolve
from porchlight.session import alongside, run_concurrently
from porchlight.sources.dataset import Dataset
from porchlight.sources.scratch import checkpoint
from porchlight.sources.store import Store


def run_address_status(
    data: Dataset,
    store: Store,
    *,
    rebuild: bool,
    cities: Sequence[str] = (),
    run_time: datetime | None = None,
    retry_errors: bool = False,
    responder: Responder | None = None,
) -> DataFrame:
    """Resolve the pending addresses in the store's seed table, record dead letters, and return the table.

    An interrupted run leaves the table either unchanged or freshly rebuilt; rerun without ``rebuild`` to resume.

    Args:
        rebuild: First overwrite the table with the master addresses, all marked as pending.
        cities: The cities to process. If empty or all blank, every city is processed.
        run_time: The timestamp for written rows. Defaults to the current time.
        retry_errors: Also retry addresses whose previous lookup failed.
        responder: The source of lookup responses. Defaults to the logs in ``data``.
    """
    run_time = run_time or datetime.now()
    responder = responder or LoggedResponder(data)
    setup_tasks = get_prefetch_tasks(responder, to_city_list(cities))
    if rebuild:
        setup_tasks.append(
            lambda: store.seeds.overwrite(build_seeds(data.addresses, run_time))
        )
    elif not store.seeds.exists():
        raise FileNotFoundError(
            f"{store.folder} holds no per-address table to resume; rebuild it first."
        )
    run_concurrently(store.spark, *setup_tasks)

    def resolve_pending_seeds(seeds: DataFrame) -> DataFrame:
        pending_seeds = resolve.filter_pending_seeds(
            filter_by_cities(seeds, cities), retry_errors
        )
        # Checkpoint so the steps below do not each rescan the stored table and merge its patches.
        pending_keys = checkpoint(
            pending_seeds.select("object_id", "search_address", "city", "zip_code")
        )
        responses = responder.latest(PREMISE, pending_keys)
        matches = checkpoint(resolve.match_candidates_to_seeds(pending_keys, responses))
        statuses = responder.latest(STATUS, matches)
        demands = [
            LookupDemand(PREMISE, pending_keys, responses, responder.calls(PREMISE)),
            LookupDemand(
                STATUS, matches, statuses, responder.calls(STATUS), weight="seeds"
            ),
        ]
        submit(
            lambda: record_dead_letters(store.dead_letters, demands, start_over=rebuild)
        )
        updates = resolve.resolve_seed_statuses(
            pending_keys, resolve.resolve_place_statuses(matches, statuses)
        )
        return resolve.update_seeds(
            seeds if rebuild else pending_seeds, updates, run_time, keep_others=rebuild
        )

    with alongside(store.spark) as submit:
        # Most rows change after a rebuild, so a fully rewritten table is faster to read than the old one plus a patch.
        return (
            store.seeds.update(resolve_pending_seeds)
            if rebuild
            else store.seeds.upsert(resolve_pending_seeds)
        ).read()
