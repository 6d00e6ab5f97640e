"""Entry points for planning, running and reporting on remote lookups.

If no lookup is passed, the dataset's recorded log is replayed instead, with no delays or network access.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from porchlight.functions import text
from porchlight.kinds import PREMISE, STATUS, LookupKind
from porchlight.plans.accounts.job import run_accounts_job
from porchlight.plans.addresses.cities import filter_by_cities
from porchlight.plans.defaults import RUN_TIME
from porchlight.plans.lookups.dead_letters import LookupDemand, record_dead_letters
from porchlight.plans.lookups.harvest import distinct_keys, fetch_responses
from porchlight.plans.lookups.responders import LiveResponder
from porchlight.plans.matching.candidates import (
    CITY_JOIN_KEYS,
    premises_with_join_keys,
    get_searchable_addresses,
)
from porchlight.plans.responses.premises import get_latest_answers
from porchlight.plans.responses.statuses import get_latest_statuses
from porchlight.sources.dataset import Dataset
from porchlight.sources.scratch import checkpoint
from porchlight.sources.service import CallPolicy, Lookup, RecordedLookup
from porchlight.sources.store import Store

# A replay needs no retry delay and has high throughput, so it commits far less often than a live run.
_REPLAY_POLICY = CallPolicy(retry_wait=0, keys_per_commit=100_000)


def _lookup_input_rows(data: Dataset, kind: LookupKind) -> DataFrame:
    return (
        get_searchable_addresses(data.addresses)
        if kind is PREMISE
        else filter_by_cities(data.account_cache)
    )


def _run_lookup(
    data: Dataset,
    kind: LookupKind,
    output: str | None,
    lookup: Lookup | None,
    policy: CallPolicy | None,
) -> DataFrame:
    policy = policy or (CallPolicy() if lookup else _REPLAY_POLICY)
    lookup = lookup or RecordedLookup(data.table(kind.log_table))
    return fetch_responses(
        _lookup_input_rows(data, kind),
        kind,
        lookup,
        Store.open(data.spark, output),
        policy,
    ).drop("fetched_at")


def premise_lookup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lookup: Lookup | None = None,
    policy: CallPolicy | None = None,
) -> DataFrame:
    """Look up each distinct search address once, with bounded retries, and store the responses."""
    return _run_lookup(Dataset(spark, data_dir), PREMISE, output, lookup, policy)


def status_lookup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lookup: Lookup | None = None,
    policy: CallPolicy | None = None,
) -> DataFrame:
    """Fetch the notices for each distinct cached premise, with bounded retries, and store the responses."""
    return _run_lookup(Dataset(spark, data_dir), STATUS, output, lookup, policy)


def lookup_retry(
    spark: SparkSession, data_dir: str, max_attempts: int = 6
) -> DataFrame:
    """Count replayed searches by number of attempts and final error, to help choose a retry limit."""
    results = premise_lookup(
        spark, data_dir, policy=replace(_REPLAY_POLICY, max_attempts=max_attempts)
    )
    return results.groupBy("attempts", "error").agg(count("*").alias("searches"))


def live_service_harvest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    lookups: tuple[Lookup, Lookup] | None = None,
    policy: CallPolicy | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Build the account table by calling the service: search every address, then fetch the status of each match.

    ``lookups`` is a (premise lookup, status lookup) pair. A run restarted with the same ``output`` and ``run_time``
    skips calls that already succeeded.
    """
    data = Dataset(spark, data_dir)
    store = Store.open(spark, output)
    policy = policy or (CallPolicy() if lookups else _REPLAY_POLICY)
    lookups = lookups or (
        RecordedLookup(data.table(PREMISE.log_table)),
        RecordedLookup(data.table(STATUS.log_table)),
    )
    responder = LiveResponder(*lookups, store.for_run(run_time), policy)
    return run_accounts_job(
        data, store, rebuild=True, run_time=run_time, responder=responder
    )


def lookup_dead_letters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the lookups that a rebuild requires but that have no valid response, with their waiting row counts."""
    data = Dataset(spark, data_dir)
    responses = checkpoint(get_latest_answers(data.log(PREMISE)))
    statuses = get_latest_statuses(data.raw_log(STATUS))
    searches = get_searchable_addresses(data.addresses).groupBy(CITY_JOIN_KEYS).count()
    demands = [
        LookupDemand(PREMISE, searches, responses, data.calls(PREMISE), weight="count"),
        LookupDemand(
            STATUS,
            premises_with_join_keys(responses).join(searches, CITY_JOIN_KEYS),
            statuses,
            data.calls(STATUS),
            weight="count",
        ),
    ]
    return record_dead_letters(
        Store.open(spark, output).dead_letters, demands, start_over=True
    ).read()


def request_url(
    spark: SparkSession,
    data_dir: str,
    base_url: str = "https://example.invalid/lookup?key=",
) -> DataFrame:
    """List the requests for a rebuild and a refresh as a dry run, with the number of rows each one serves."""
    data = Dataset(spark, data_dir)
    premise_requests, status_requests = (
        distinct_keys(_lookup_input_rows(data, kind), kind).select(
            lit(kind.name).alias("kind"),
            col(kind.key).alias("lookup_key"),
            text.request_url(base_url, kind.key).alias("url"),
            "rows_served",
        )
        for kind in (PREMISE, STATUS)
    )
    return premise_requests.unionByName(status_requests)
