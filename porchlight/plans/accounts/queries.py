"""Entry points for account table jobs and reports.

Jobs write their tables to ``output``. Jobs that modify existing accounts initialize from the ``account_cache`` input
table on the first run, and read their previous results from ``output`` on later runs.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from porchlight.functions.clock import timestamp_literal
from porchlight.kinds import PREMISE, STATUS
from porchlight.plans.accounts import reports, table
from porchlight.plans.accounts.job import (
    EVERY_FINDING,
    ONE_PER_PREMISE,
    AccountRules,
    run_accounts_job,
)
from porchlight.plans.addresses.cities import filter_by_cities, filter_by_city_table
from porchlight.plans.addresses.seeds import build_seeds, with_search_address
from porchlight.plans.defaults import INCIDENT_END, REBUILD_CITY, REFRESH_CITY, RUN_TIME
from porchlight.plans.responses.premises import get_latest_answers
from porchlight.plans.responses.statuses import get_latest_statuses, with_status
from porchlight.schemas import ACCOUNTS_SCHEMA, TEXT, build_schema
from porchlight.session import run_concurrently
from porchlight.sources.dataset import Dataset
from porchlight.sources.scratch import checkpoint
from porchlight.sources.store import Store
from porchlight.sources.tables import BatchId


def _store_with_cache(data: Dataset, output: str | None) -> Store:
    store = Store.open(data.spark, output)
    store.accounts.create(data.account_cache)
    return store


def _discover_accounts(data: Dataset) -> DataFrame:
    return table.discover(
        filter_by_cities(build_seeds(data.addresses, RUN_TIME)),
        get_latest_answers(data.log(PREMISE)),
    )


def account_rebuild(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    city: str = "",
    run_time: datetime = RUN_TIME,
    rules: AccountRules = EVERY_FINDING,
) -> DataFrame:
    """Build the account table from scratch: every premise found in an address's city, with its current status."""
    data = Dataset(spark, data_dir)
    store = Store.open(spark, output)
    return run_accounts_job(
        data, store, rebuild=True, city=city, run_time=run_time, rules=rules
    )


def account_rebuild_one_city(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    city: str = REBUILD_CITY,
) -> DataFrame:
    """Build the account table for a single city."""
    return account_rebuild(spark, data_dir, output, city)


def account_rebuild_deduped(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the account table with one row per premise, also searching addresses that have null components."""
    return account_rebuild(spark, data_dir, output, rules=ONE_PER_PREMISE)


def account_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    city: str = "",
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Clear every cached status and repopulate it from the latest responses, without rerunning discovery."""
    data = Dataset(spark, data_dir)
    return run_accounts_job(
        data,
        _store_with_cache(data, output),
        rebuild=False,
        city=city,
        run_time=run_time,
    )


def account_refresh_one_city(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    city: str = REFRESH_CITY,
) -> DataFrame:
    """Clear every cached status, then refresh a single city."""
    return account_refresh(spark, data_dir, output, city)


def account_refresh_deduped(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    city: str = "",
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Deduplicate by premise and refresh accounts in the seed table's cities, leaving other statuses unchanged."""
    data = Dataset(spark, data_dir)
    store = Store.open(spark, output)
    run_concurrently(
        spark,
        lambda: store.accounts.create(data.account_cache),
        lambda: store.seeds.create(
            with_search_address(data.worklist, ONE_PER_PREMISE.null_aware_search)
        ),
    )
    return run_accounts_job(
        data, store, rebuild=False, city=city, run_time=run_time, rules=ONE_PER_PREMISE
    )


def account_build_then_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    build_time: datetime = datetime(2024, 1, 10),
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Build the table as of ``build_time``, then refresh it and return both the original and refreshed statuses."""
    store = Store.open(spark, output)
    initial = run_accounts_job(
        Dataset(spark, data_dir, fetched_before=build_time),
        store,
        rebuild=True,
        run_time=build_time,
    )
    refreshed = run_accounts_job(
        Dataset(spark, data_dir), store, rebuild=False, run_time=run_time
    )
    return refreshed.join(
        initial.selectExpr("object_id", "status AS build_status"), "object_id"
    )


def account_append(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Append discovered accounts to the cache, including existing premises. Idempotent per ``run_time``."""
    data = Dataset(spark, data_dir)

    def build_batch(accounts: DataFrame) -> DataFrame:
        matches = table.assign_object_ids(_discover_accounts(data), accounts)
        return table.build_account_rows(
            matches, get_latest_statuses(data.raw_log(STATUS)), run_time
        )

    return (
        _store_with_cache(data, output)
        .accounts.append(build_batch, BatchId(f"discovery of {run_time}"))
        .read()
    )


def account_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Upsert discovered premises into the cache, preserving ids and statuses. Return each row with its action."""
    data = Dataset(spark, data_dir)
    store = _store_with_cache(data, output)
    matches = table.discover_once(
        with_search_address(filter_by_cities(data.addresses)),
        get_latest_answers(data.log(PREMISE)),
    )
    report = store.table("account_merge", build_schema(ACCOUNTS_SCHEMA, action=TEXT))
    store.accounts.update(
        lambda accounts: report.overwrite(
            table.merge_findings(accounts, matches, run_time)
        ).read()
    )
    return report.read()


def dedupe_accounts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the stored account table, keeping the first row per premise."""
    return (
        _store_with_cache(Dataset(spark, data_dir), output)
        .accounts.update(table.drop_duplicates)
        .read()
    )


def account_table_init(
    spark: SparkSession, data_dir: str, output: str | None = None, rebuild: bool = False
) -> DataFrame:
    """Create the account table from the cache if it does not exist. If ``rebuild`` is set, truncate it instead."""
    cache = Dataset(spark, data_dir).account_cache
    accounts = Store.open(spark, output).accounts
    return (
        accounts.overwrite(cache.filter("false")) if rebuild else accounts.create(cache)
    ).read()


def account_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id that an append would assign to each match, with its source seed and position."""
    data = Dataset(spark, data_dir)
    return table.assign_object_ids(_discover_accounts(data), data.account_cache).select(
        "object_id", "seed_id", "pos", "premise_id"
    )


def status_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current outcome and status of each cached account's premise, without persisting them."""
    data = Dataset(spark, data_dir)
    enriched = with_status(
        data.account_cache.select("object_id", "premise_id"),
        get_latest_statuses(data.raw_log(STATUS)),
    )
    return enriched.select("object_id", "premise_id", "outcome", "status")


def refresh_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cached accounts whose city appears in the worklist."""
    data = Dataset(spark, data_dir)
    return filter_by_city_table(data.account_cache, data.worklist)


def status_reset(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the cache with all statuses cleared, which is its state between incidents."""
    return table.clear_statuses(Dataset(spark, data_dir).account_cache, run_time)


def update_by_premise(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return the cache with every premise's status refreshed, regardless of city and without clearing first."""
    data = Dataset(spark, data_dir)
    statuses = get_latest_statuses(data.raw_log(STATUS))
    return table.refresh_statuses(
        data.account_cache, data.account_cache, statuses, run_time
    )


def change_stamp(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return each cached account's last-modified timestamp and the timestamp that a run would assign."""
    accounts = Dataset(spark, data_dir).account_cache
    return accounts.selectExpr("object_id", "changed_at AS previous_change").withColumn(
        "changed_at", timestamp_literal(run_time)
    )


def run_summary(
    spark: SparkSession, data_dir: str, elapsed_seconds: float = 90
) -> DataFrame:
    """Return the cache's counts and the completion message for a run of the given duration. No email is sent."""
    return reports.summarize(Dataset(spark, data_dir).account_cache, elapsed_seconds)


def account_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cached rows, including duplicates."""
    return run_summary(spark, data_dir).select("records")


def distinct_city_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct cities in the cache."""
    return run_summary(spark, data_dir).select("cities")


def duplicate_account_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each premise's duplicate rows agree, for review before deduplication."""
    return reports.describe_duplicates(Dataset(spark, data_dir).account_cache)


def refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the premises whose notice would change on refresh, so that only changes are sent downstream."""
    data = Dataset(spark, data_dir)
    return reports.changed_notices(
        data.account_cache, get_latest_statuses(data.raw_log(STATUS))
    )


def stale_accounts(
    spark: SparkSession,
    data_dir: str,
    check_time: datetime = INCIDENT_END,
    max_age: timedelta = timedelta(hours=48),
) -> DataFrame:
    """Return the cached premises whose status is stale because no lookup succeeded within ``max_age``."""
    data = Dataset(spark, data_dir)
    return reports.find_stale(data.account_cache, data.log(STATUS), check_time, max_age)
