"""Entry points for the per-address status table.

Jobs write their tables to ``output``. Jobs that resume a run initialize from the ``address_worklist`` input table the
first time, and read their existing tables in ``output`` after that.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from porchlight.kinds import PREMISE, STATUS
from porchlight.plans.addresses.cities import filter_by_cities
from porchlight.plans.addresses.seeds import build_seeds, with_search_address
from porchlight.plans.defaults import CITY_GROUPS, CITY_LIST, RUN_TIME
from porchlight.plans.lookups.responders import LoggedResponder, get_prefetch_tasks
from porchlight.plans.responses.premises import get_latest_answers
from porchlight.plans.responses.statuses import get_latest_statuses
from porchlight.plans.worklist import resolve
from porchlight.plans.worklist.job import run_address_status
from porchlight.plans.worklist.sync import SYNCED_SEEDS_SCHEMA, carry_forward_statuses
from porchlight.schemas import SEEDS_SCHEMA
from porchlight.session import run_concurrently
from porchlight.sources.dataset import Dataset
from porchlight.sources.scratch import checkpoint
from porchlight.sources.store import Store


def _worklist_seeds(data: Dataset) -> DataFrame:
    return with_search_address(data.worklist).select(SEEDS_SCHEMA.names)


def _store_with_worklist(data: Dataset, output: str | None) -> Store:
    store = Store.open(data.spark, output)
    store.seeds.create(_worklist_seeds(data))
    return store


def address_status(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cities: Sequence[str] = (),
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Assign each master address the status of its first candidate that matches on city and zip and has a message."""
    data = Dataset(spark, data_dir)
    store = Store.open(spark, output)
    return run_address_status(
        data, store, rebuild=True, cities=cities, run_time=run_time
    )


def address_status_city_list(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cities: Sequence[str] = CITY_LIST,
) -> DataFrame:
    """Rebuild the per-address table for all cities, but resolve only the listed ones."""
    return address_status(spark, data_dir, output, cities)


def address_status_city_groups(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    groups: Sequence[Sequence[str]] = CITY_GROUPS,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the job once per city group, with timestamps an hour apart. Only the first run rebuilds the table."""
    data = Dataset(spark, data_dir)
    store = Store.open(spark, output)
    responder = LoggedResponder(data)
    run_concurrently(spark, *get_prefetch_tasks(responder, cities=()))
    for index, cities in enumerate(groups):
        group_run_time = run_time + timedelta(hours=index)
        run_address_status(
            data,
            store,
            rebuild=index == 0,
            cities=cities,
            run_time=group_run_time,
            responder=responder,
        )
    return store.seeds.read()


def address_status_resume(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cities: Sequence[str] = (),
    run_time: datetime = RUN_TIME,
    retry_errors: bool = False,
) -> DataFrame:
    """Resume an interrupted run, resolving pending addresses and leaving completed ones unchanged."""
    data = Dataset(spark, data_dir)
    store = _store_with_worklist(data, output)
    return run_address_status(
        data,
        store,
        rebuild=False,
        cities=cities,
        run_time=run_time,
        retry_errors=retry_errors,
    )


def address_status_retry_errors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resume a run after service congestion, also retrying addresses whose lookup failed."""
    return address_status_resume(spark, data_dir, output, retry_errors=True)


def worklist_sync(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Sync the per-address table with the current master table, preserving existing statuses."""
    data = Dataset(spark, data_dir)
    store = _store_with_worklist(data, output)
    seeds = build_seeds(data.addresses, run_time)
    report = store.table("seed_sync", SYNCED_SEEDS_SCHEMA)
    store.seeds.update(
        lambda previous_seeds: report.overwrite(
            carry_forward_statuses(seeds, previous_seeds)
        ).read()
    )
    return report.read()


def match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each address's status by labelling its candidates as checked, skipped after a success, or unmatched."""
    data = Dataset(spark, data_dir)
    return resolve.audit_candidates(
        data.addresses,
        get_latest_answers(data.log(PREMISE)),
        get_latest_statuses(data.raw_log(STATUS)),
    )


def hidden_address_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses where the first-match rule reports no outage but another matching premise has one."""
    data = Dataset(spark, data_dir)
    responses = get_latest_answers(data.log(PREMISE))
    statuses = get_latest_statuses(data.raw_log(STATUS))
    return resolve.find_hidden_outages(data.addresses, responses, statuses)


def pending_seed_filter(
    spark: SparkSession, data_dir: str, retry_errors: bool = False
) -> DataFrame:
    """Return the worklist addresses that have no status yet."""
    return resolve.filter_pending_seeds(
        _worklist_seeds(Dataset(spark, data_dir)), retry_errors
    )


def first_match_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve both pending and completed worklist addresses from the latest responses, without saving the result."""
    data = Dataset(spark, data_dir)
    seeds = filter_by_cities(_worklist_seeds(data))
    matches = checkpoint(
        resolve.match_candidates_to_seeds(seeds, get_latest_answers(data.log(PREMISE)))
    )
    return resolve.resolve_seed_statuses(
        seeds,
        resolve.resolve_place_statuses(
            matches, get_latest_statuses(data.raw_log(STATUS))
        ),
    )


def update_by_seed(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the worklist addresses with refreshed statuses, including addresses that were already completed."""
    seeds = _worklist_seeds(Dataset(spark, data_dir))
    return resolve.update_seeds(seeds, first_match_status(spark, data_dir), run_time)
