"""Candidate generation and match rules. A candidate is a premise returned by the search for an address.

Matching is case-insensitive but, unlike city filtering, does not trim whitespace.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, upper

from porchlight.operators.joins import salted_join
from porchlight.plans.addresses.cities import filter_by_cities
from porchlight.plans.addresses.seeds import with_search_address
from porchlight.plans.responses.premises import explode_premises

# Join keys for the city rule and the city-and-zip rule. Addresses with equal keys have the same matches.
CITY_JOIN_KEYS = ["search_address", "match_city"]
CITY_ZIP_JOIN_KEYS = [*CITY_JOIN_KEYS, "zip_code"]


def get_searchable_addresses(addresses: DataFrame) -> DataFrame:
    """Return the master addresses eligible for lookup, with their ``search_address`` and ``match_city``."""
    return with_match_city(
        with_search_address(filter_by_cities(addresses)).filter(
            "search_address IS NOT NULL"
        )
    )


def with_match_city(df: DataFrame) -> DataFrame:
    """Add ``match_city``, the uppercased city used to compare addresses with candidates."""
    return df.withColumn("match_city", upper("city"))


def premises_with_join_keys(responses: DataFrame) -> DataFrame:
    """Explode responses into premises and add the join keys of both match rules, so that matching is an equi-join.

    Jobs that do not need a row per address and candidate join this to addresses grouped by a rule's keys. This avoids
    a many-to-many fan-out between a building's units and its premises.
    """
    return with_match_city(explode_premises(responses)).withColumn(
        "zip_code", col("zip")
    )


def expand_candidates(addresses: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per address and candidate, with non-null ``city_match`` and ``zip_match`` flags.

    ``addresses`` must have an id, ``search_address``, ``city`` and ``zip_code``. Its city is renamed to ``own_city``.
    """
    renamed_addresses = addresses.withColumnRenamed("city", "own_city")
    # Explode after the join so that each response is joined as a single row.
    joined = salted_join(
        renamed_addresses,
        responses.select("search_address", "items"),
        ["search_address"],
    )
    return explode_premises(joined).withColumns(
        {
            "city_match": (upper("own_city") == upper("city")).eqNullSafe(True),
            "zip_match": (col("zip_code") == col("zip")).eqNullSafe(True),
        }
    )


def master_candidates(addresses: DataFrame, responses: DataFrame) -> DataFrame:
    """Apply ``expand_candidates`` to the master table, prefixing ambiguous candidate columns with ``cand_``."""
    searchable = get_searchable_addresses(addresses).select(
        "address_id", "search_address", "city", "zip_code"
    )
    renames = {
        "street_number": "cand_street_number",
        "city": "cand_city",
        "zip": "cand_zip",
    }
    return (
        expand_candidates(searchable, responses)
        .withColumnsRenamed(renames)
        .withColumnRenamed("own_city", "city")
    )
