"""DataFrame transformations that build and update the account table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from porchlight.functions.clock import timestamp_literal
from porchlight.operators.groups import first_per_group, last_per_group
from porchlight.operators.joins import salted_join
from porchlight.operators.numbering import get_max_id, number_rows
from porchlight.plans.addresses.cities import with_city_key
from porchlight.plans.matching.candidates import (
    CITY_JOIN_KEYS,
    expand_candidates,
    premises_with_join_keys,
    with_match_city,
)
from porchlight.plans.responses.bodies import RESPONSE_ORDER_COLUMNS
from porchlight.plans.responses.premises import DETAIL_COLUMNS
from porchlight.plans.responses.statuses import (
    with_status_for_unique_premises,
    with_status,
)
from porchlight.schemas import ACCOUNTS_SCHEMA
from porchlight.sources.scratch import checkpoint

DISCOVERY_ORDER = ("seed_id", "pos")


def discover(seeds: DataFrame, answers: DataFrame) -> DataFrame:
    """Return one match per seed and same-city candidate, with ``seed_id`` and ``pos``. Apartments match the same premises."""
    searches = seeds.selectExpr(
        "object_id AS seed_id", "search_address", "city", "zip_code"
    )
    return (
        expand_candidates(searches, answers)
        .filter("city_match")
        .select(*DISCOVERY_ORDER, "premise_id", *DETAIL_COLUMNS)
    )


def discover_once(seeds: DataFrame, answers: DataFrame) -> DataFrame:
    """Return one match per premise, with details from the latest response. Null premise ids count as one premise."""
    searches = with_match_city(seeds).select(CITY_JOIN_KEYS).distinct()
    matches = premises_with_join_keys(answers).join(
        searches, CITY_JOIN_KEYS, "left_semi"
    )
    matches = matches.select(
        "premise_id", *DETAIL_COLUMNS, *RESPONSE_ORDER_COLUMNS, "pos"
    )
    latest_matches = last_per_group(
        matches, ["premise_id"], [*RESPONSE_ORDER_COLUMNS, -col("pos")]
    )
    return latest_matches.select("premise_id", *DETAIL_COLUMNS)


def build_account_rows(
    matches: DataFrame, statuses: DataFrame, run_time: datetime
) -> DataFrame:
    """Build account rows from matches that already have an ``object_id``."""
    return (
        with_status(matches, statuses)
        .withColumn("changed_at", timestamp_literal(run_time))
        .select(ACCOUNTS_SCHEMA.names)
    )


def assign_object_ids(matches: DataFrame, accounts: DataFrame) -> DataFrame:
    """Assign sequential ``object_id`` values in discovery order, starting after the maximum in ``accounts``."""
    return number_rows(
        matches, "object_id", DISCOVERY_ORDER, after=get_max_id(accounts, "object_id")
    )


def clear_statuses(accounts: DataFrame, run_time: datetime) -> DataFrame:
    """Set every status to null so that stale values are not mistaken for current ones."""
    return accounts.withColumns(
        {"status": lit(None).cast("string"), "changed_at": timestamp_literal(run_time)}
    )


def refresh_statuses(
    accounts: DataFrame,
    selected_accounts: DataFrame,
    statuses: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Apply the current status to all rows of every premise in ``selected_accounts``, even if it is unchanged."""
    premises = (
        selected_accounts.filter("premise_id IS NOT NULL")
        .select("premise_id")
        .distinct()
    )
    updates = with_status_for_unique_premises(premises, statuses).selectExpr(
        "premise_id", "status AS new_status"
    )
    return apply_new_status(
        salted_join(accounts, updates, ["premise_id"], "left"), run_time
    ).select(accounts.columns)


def apply_new_status(df: DataFrame, run_time: datetime) -> DataFrame:
    """Update ``status`` and ``changed_at`` on rows where ``new_status`` is not null."""
    changed_at = when(isnull("new_status"), col("changed_at")).otherwise(
        timestamp_literal(run_time)
    )
    return df.withColumns(
        {"status": coalesce("new_status", "status"), "changed_at": changed_at}
    ).drop("new_status")


def drop_duplicates(accounts: DataFrame) -> DataFrame:
    """Deduplicate by premise, keeping the lowest ``object_id``. Null premise ids count as one premise."""
    return first_per_group(accounts, ["premise_id"], ["object_id"])


def cached_premises(accounts: DataFrame, *columns: str) -> DataFrame:
    """Return each non-null ``premise_id`` with the given columns from its first row by ``object_id``."""
    keyed_accounts = accounts.filter("premise_id IS NOT NULL").selectExpr(
        "premise_id", *columns, "object_id AS _order"
    )
    return first_per_group(keyed_accounts, ["premise_id"], ["_order"]).drop("_order")


def premise_cities(accounts: DataFrame) -> DataFrame:
    """Return the ``city_key`` used to report each cached premise. Premises without a city are excluded."""
    return with_city_key(cached_premises(accounts, "city")).drop("city")


def merge_findings(
    accounts: DataFrame, matches: DataFrame, run_time: datetime
) -> DataFrame:
    """Upsert ``matches`` (unique by premise) into ``accounts``, returning one row per premise with its ``action``.

    Existing premises keep their id and status; new ones get ids after the current maximum and a null status.
    """
    existing = cached_premises(
        accounts,
        "object_id",
        f"struct({', '.join(DETAIL_COLUMNS)}) AS old",
        "status",
        "changed_at",
    )
    incoming = matches.filter("premise_id IS NOT NULL").select(
        "premise_id", struct(*DETAIL_COLUMNS).alias("new")
    )
    action = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "not_found")
        .when(col("old").eqNullSafe(col("new")), "unchanged")
        .otherwise("updated")
    )
    changed_at = when(
        col("action").isin("inserted", "updated"), timestamp_literal(run_time)
    ).otherwise(col("changed_at"))
    merged = checkpoint(
        existing.join(incoming, "premise_id", "full")
        .withColumns({"action": action, "details": coalesce("new", "old")})
        .select(
            "object_id",
            "premise_id",
            "details.*",
            "status",
            changed_at.alias("changed_at"),
            "action",
        )
    )
    inserted = number_rows(
        merged.filter("action = 'inserted'"),
        "object_id",
        after=get_max_id(accounts, "object_id"),
    )
    return (
        merged.filter("action != 'inserted'")
        .unionByName(inserted)
        .select(*ACCOUNTS_SCHEMA.names, "action")
    )
