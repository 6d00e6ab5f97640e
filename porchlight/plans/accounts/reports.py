"""Reports on the account table."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    format_string,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from porchlight.functions.clock import timestamp_literal
from porchlight.functions.status import EMPTY, NO_UPDATE, OK
from porchlight.functions.text import normalize_name
from porchlight.operators.joins import salted_join
from porchlight.plans.accounts.table import cached_premises
from porchlight.plans.responses.statuses import classify_responses
from porchlight.sources.scratch import checkpoint

# Completion message, with placeholders for the record count, city count and elapsed minutes.
_SUMMARY_TEMPLATE = "%s records have been logged spanning %s cities.  The process took %s minutes.\n\n[SYSTEM GENERATED MESSAGE]"


def summarize(accounts: DataFrame, elapsed_seconds: float) -> DataFrame:
    """Return one row with the record count, city count and completion message. Blank counts as one distinct city."""
    minutes = elapsed_seconds / 60
    totals = accounts.agg(
        count("*").alias("records"),
        count_distinct(normalize_name("city")).alias("cities"),
    )
    message = format_string(
        _SUMMARY_TEMPLATE, "records", "cities", lit(str(round(minutes, 2)))
    )
    return totals.withColumns({"minutes": lit(minutes), "message": message})


def describe_duplicates(accounts: DataFrame) -> DataFrame:
    """Count the distinct values for each duplicated premise and flag conflicts in address, city or ZIP code."""
    variants = (
        accounts.filter("premise_id IS NOT NULL")
        .groupBy(
            "premise_id",
            "address",
            normalize_name("city").alias("city"),
            "zip",
            "status",
        )
        .agg(count("*").alias("copies"), F.min("object_id").alias("first_object_id"))
    )
    count_aliases = {
        "address": "addresses",
        "city": "cities",
        "zip": "zips",
        "status": "statuses",
    }
    return (
        variants.groupBy("premise_id")
        .agg(
            F.sum("copies").alias("copies"),
            F.min("first_object_id").alias("first_object_id"),
            *(
                count_distinct(name).alias(alias)
                for name, alias in count_aliases.items()
            ),
        )
        .filter("copies > 1")
        .withColumn("conflicting", greatest("addresses", "cities", "zips") > 1)
    )


def changed_notices(accounts: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return the cached premises whose status would change on refresh, ignoring failed lookups."""
    cached = cached_premises(accounts, "address", "city", "status AS old_status")
    successes = statuses.filter(col("outcome").isin(OK, EMPTY))
    updates = successes.selectExpr("premise_id", "status AS new_status", "fetched_at")
    old_status = col("old_status")
    new_status = col("new_status")
    no_update_texts = (NO_UPDATE, f"\t{NO_UPDATE}")
    is_unchanged = (old_status == new_status) | (
        old_status.isin(*no_update_texts) & new_status.isin(*no_update_texts)
    )
    return cached.join(updates, "premise_id").filter(~is_unchanged.eqNullSafe(True))


def find_stale(
    accounts: DataFrame, status_log: DataFrame, check_time: datetime, max_age: timedelta
) -> DataFrame:
    """Return the cached premises with no recent successful lookup, and their failure count since the last success."""
    failure_id = when(~col("outcome").isin(OK, EMPTY), col("response_id"))
    # Keep one row per distinct failure and collapse each premise's successes into a single row.
    lookups = checkpoint(
        classify_responses(
            status_log.filter(
                isnotnull("premise_id")
                & (col("fetched_at") <= timestamp_literal(check_time))
            )
        )
        .groupBy("premise_id", failure_id.alias("failure_id"))
        .agg(F.max("fetched_at").alias("fetched_at"))
    )
    successes = lookups.filter("failure_id IS NULL").selectExpr(
        "premise_id", "fetched_at AS last_success_at"
    )
    failure_counts = (
        salted_join(
            lookups.filter("failure_id IS NOT NULL"), successes, ["premise_id"], "left"
        )
        .filter("last_success_at IS NULL OR fetched_at > last_success_at")
        .groupBy("premise_id")
        .agg(count("*").alias("failures_since"))
    )
    return (
        accounts.filter("premise_id IS NOT NULL")
        .groupBy("premise_id")
        .agg(count("*").alias("cached_rows"))
        .join(successes, "premise_id", "left")
        .filter(
            isnull("last_success_at")
            | (col("last_success_at") < timestamp_literal(check_time - max_age))
        )
        .join(failure_counts, "premise_id", "left")
        .fillna({"failures_since": 0})
    )
