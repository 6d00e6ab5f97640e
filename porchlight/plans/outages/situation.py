"""Current status aggregates over the distinct cached premises."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    desc,
    grouping_id,
    lit,
)

from porchlight.functions.status import EMPTY, OK, is_outage
from porchlight.functions.text import normalize_name
from porchlight.operators.groups import top_per_group
from porchlight.operators.joins import broadcast_or_salted_join
from porchlight.plans.accounts.table import cached_premises, premise_cities
from porchlight.plans.responses.statuses import with_status_for_unique_premises
from porchlight.sources.scratch import checkpoint


def roll_up_premise_counts(
    accounts: DataFrame, statuses: DataFrame, postal_areas: DataFrame
) -> DataFrame:
    """Count premises by status category at each rollup ``level``: zip, city, county and total."""
    outcome_col = col("outcome")
    count_conditions = {
        "premises": lit(True),
        "power_off": (outcome_col == OK) & is_outage(),
        "other_notice": (outcome_col == OK) & ~is_outage(),
        "no_update": outcome_col == EMPTY,
        "failed": ~outcome_col.isin(OK, EMPTY),
    }
    counts_by_zip = (
        with_status_for_unique_premises(
            cached_premises(accounts, "city", "zip"), statuses
        )
        .groupBy(normalize_name("city").alias("city_key"), "zip")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
    )
    level = lit(["zip", "city", "county", "total"])[bit_count(grouping_id())]
    return (
        broadcast_or_salted_join(
            counts_by_zip,
            postal_areas.selectExpr("zip_code AS zip", "county"),
            ["zip"],
            "left",
        )
        .rollup("county", "city_key", "zip")
        .agg(
            level.alias("level"),
            *(F.sum(name).alias(name) for name in count_conditions)
        )
        .select("level", "county", "city_key", "zip", *count_conditions)
    )


def top_notices(accounts: DataFrame, statuses: DataFrame, top_n: int) -> DataFrame:
    """Return each city's top notices by premise count, with their share of the city's premises that have a notice."""
    notices = statuses.filter(col("outcome") == OK)
    notice_counts = checkpoint(
        premise_cities(accounts)
        .join(notices, "premise_id")
        .groupBy("city_key", "status")
        .agg(count("*").alias("premises"))
    )
    city_totals = notice_counts.groupBy("city_key").agg(
        F.sum("premises").alias("total")
    )
    return (
        top_per_group(
            notice_counts,
            ["city_key"],
            [desc("premises"), "status"],
            top_n,
            "notice_rank",
        )
        .join(city_totals, "city_key")
        .selectExpr(
            "city_key", "notice_rank", "status", "premises", "premises / total AS share"
        )
    )
