"""Resolution of address statuses from matching premises.

A status depends only on the address's place: the join key of search address, city and zip. It is therefore computed
once per place, regardless of how many units share that key.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    min_by,
    when,
)

from porchlight.functions.status import (
    ADDRESS_ERROR,
    ERROR,
    OK,
    PARTIAL,
    is_error_text,
    is_pending,
    is_outage,
)
from porchlight.operators.joins import salted_join
from porchlight.plans.accounts.table import apply_new_status
from porchlight.plans.matching.candidates import (
    CITY_ZIP_JOIN_KEYS,
    premises_with_join_keys,
    get_searchable_addresses,
    with_match_city,
)
from porchlight.plans.responses.statuses import with_status
from porchlight.sources.scratch import checkpoint


def filter_pending_seeds(seeds: DataFrame, retry_errors: bool = False) -> DataFrame:
    """Return seeds with no status yet, plus those whose lookup failed if ``retry_errors`` is set."""
    return seeds.filter(
        is_pending() | is_error_text() if retry_errors else is_pending()
    )


def candidates_with_place(responses: DataFrame) -> DataFrame:
    """Return each candidate premise with its ``pos`` and place join keys."""
    return premises_with_join_keys(responses).select(
        *CITY_ZIP_JOIN_KEYS, "pos", "premise_id"
    )


def match_candidates_to_seeds(seeds: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the ``candidates_with_place`` rows that match a seed, with the matching seed count in ``seeds``."""
    seed_counts = (
        with_match_city(seeds)
        .groupBy(CITY_ZIP_JOIN_KEYS)
        .agg(count("*").alias("seeds"))
    )
    return candidates_with_place(responses).join(seed_counts, CITY_ZIP_JOIN_KEYS)


def _has_message() -> Column:
    return col("outcome").isin(OK, PARTIAL)


def resolve_place_statuses(
    matches: DataFrame, statuses: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Compute ``new_status`` and any ``extra_aggs`` over each place's matches.

    The first match with a message supplies the status, or the error text if a later entry in its notice list is
    malformed. If no match has a message, any failed lookup yields the error text. Places whose matches all have empty
    notice lists are omitted.
    """
    outcome_col = col("outcome")
    match_status = when(outcome_col == OK, col("status")).otherwise(ADDRESS_ERROR)
    first_status = min_by(match_status, when(_has_message(), col("pos")))
    return (
        with_status(matches, statuses)
        .groupBy(CITY_ZIP_JOIN_KEYS)
        .agg(
            coalesce(
                first_status, when(bool_or(outcome_col == ERROR), ADDRESS_ERROR)
            ).alias("new_status"),
            *extra_aggs
        )
        .filter("new_status IS NOT NULL")
    )


def resolve_seed_statuses(seeds: DataFrame, place_statuses: DataFrame) -> DataFrame:
    """Return the ``object_id`` and ``new_status`` of each seed whose place has a resolved status."""
    seed_keys = with_match_city(seeds).select("object_id", *CITY_ZIP_JOIN_KEYS).dropna()
    return salted_join(seed_keys, place_statuses, CITY_ZIP_JOIN_KEYS).select(
        "object_id", "new_status"
    )


def update_seeds(
    seeds: DataFrame, updates: DataFrame, run_time: datetime, keep_others: bool = True
) -> DataFrame:
    """Apply updates from ``resolve_seed_statuses`` to the seeds.

    Seeds without an update keep their status and timestamp, or are dropped if ``keep_others`` is false.
    """
    return apply_new_status(
        seeds.join(updates, "object_id", "left" if keep_others else "inner"), run_time
    )


def find_hidden_outages(
    addresses: DataFrame, responses: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Find addresses whose resolved ``status`` reports no outage although a later match reports one."""
    premises_off = count_distinct(when(is_outage(), col("premise_id"))).alias(
        "premises_off"
    )
    place_statuses = resolve_place_statuses(
        checkpoint(candidates_with_place(responses)), statuses, premises_off
    )
    hidden_outages = place_statuses.filter(
        ~is_outage("new_status") & (col("premises_off") > 0)
    )
    address_keys = get_searchable_addresses(addresses).select(
        "address_id", *CITY_ZIP_JOIN_KEYS
    )
    return salted_join(address_keys, hidden_outages, CITY_ZIP_JOIN_KEYS).selectExpr(
        "address_id", "new_status AS status", "premises_off"
    )


def audit_candidates(
    addresses: DataFrame, responses: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Return each candidate's ``decision``: ``no_match``, ``checked`` (with its outcome) or ``previously_updated``."""
    candidate_statuses = with_status(
        checkpoint(candidates_with_place(responses)), statuses
    )
    # Each window partition is bounded by the number of candidates in a single response.
    first_message_pos = F.min(when(_has_message(), col("pos"))).over(
        Window.partitionBy(CITY_ZIP_JOIN_KEYS)
    )
    candidates = candidate_statuses.drop("status").withColumn(
        "decided_at", first_message_pos
    )
    searchable_addresses = get_searchable_addresses(addresses).selectExpr(
        "address_id", "search_address", "match_city AS own_city", "zip_code AS own_zip"
    )
    decision = (
        when(
            expr("(own_city = match_city AND own_zip = zip_code) IS NOT TRUE"),
            "no_match",
        )
        .when(col("pos") > col("decided_at"), "previously_updated")
        .otherwise("checked")
    )
    return (
        salted_join(searchable_addresses, candidates, ["search_address"])
        .withColumn("decision", decision)
        .selectExpr(
            "address_id",
            "pos",
            "premise_id",
            "decision",
            "IF(decision = 'checked', outcome, NULL) AS outcome",
        )
    )
