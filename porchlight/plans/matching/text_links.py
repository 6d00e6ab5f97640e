"""Fuzzy matching of addresses to cached premises by address text, without requiring a lookup or search address."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, regexp_replace

from porchlight.functions.text import normalize_name, normalize_text
from porchlight.operators.joins import salted_join
from porchlight.operators.similarity import most_similar
from porchlight.plans.accounts.table import cached_premises
from porchlight.plans.addresses.cities import filter_by_cities


def link_by_text_similarity(
    addresses: DataFrame,
    accounts: DataFrame,
    threshold: float = 0.8,
    capacity: int = 24,
) -> DataFrame:
    """Match each address to the most similar premise in its city, or to null if none reaches ``threshold``.

    ``capacity`` is passed to ``most_similar`` and does not affect the similarity scores.
    """
    blocking_key = normalize_name("city").alias("block")
    premises = filter_by_cities(cached_premises(accounts, "address", "city"))
    targets = premises.select(
        blocking_key,
        _normalize_address("address").alias("text"),
        col("premise_id").alias("target_id"),
    )
    probes = addresses.select(
        "address_id", blocking_key, _normalize_address("full_address").alias("text")
    )
    matches = most_similar(probes.filter("block != ''"), targets, threshold, capacity)
    return salted_join(probes, matches, ["block", "text"], "left").selectExpr(
        "address_id", "target_id AS premise_id", "similarity"
    )


def _normalize_address(address_col: str) -> Column:
    return normalize_text(regexp_replace(address_col, "[^a-zA-Z0-9 ]", ""))
