"""Data quality checks to run on the master table before spending hours on lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)

from porchlight.functions.address import (
    OPTIONAL_PARTS,
    address_null_pattern,
    has_null_part,
    exceeds_column_width,
    search_address,
)
from porchlight.functions.geo import has_valid_coordinates
from porchlight.functions.text import normalize_name, has_text, is_blank, normalize_text
from porchlight.operators.groups import top_per_group
from porchlight.operators.joins import broadcast_or_salted_join, salted_join
from porchlight.operators.spelling import closest_entries
from porchlight.plans.addresses.cities import count_rows_per_city
from porchlight.plans.addresses.seeds import with_search_address
from porchlight.sources.scratch import checkpoint


def official_cities(postal_areas: DataFrame) -> DataFrame:
    """Return each ``city_key`` in the postal directory with its ``official`` spelling."""
    return postal_areas.groupBy(normalize_name("city").alias("city_key")).agg(
        F.min("city").alias("official")
    )


def with_official_city(addresses: DataFrame, postal_areas: DataFrame) -> DataFrame:
    """Add ``city_key`` and its ``official`` spelling, which is null for cities missing from the postal directory."""
    keyed = addresses.withColumn("city_key", normalize_name("city"))
    return broadcast_or_salted_join(
        keyed, official_cities(postal_areas), ["city_key"], "left"
    )


def find_issues(addresses: DataFrame, postal_areas: DataFrame) -> DataFrame:
    """Return one row per address and ``issue`` that would cause the address to be dropped or mislocated."""
    zip_cities = postal_areas.select(
        "zip_code", normalize_name("city").alias("zip_city")
    )
    enriched = broadcast_or_salted_join(
        with_official_city(addresses, postal_areas), zip_cities, ["zip_code"], "left"
    )
    is_known_city = isnotnull("official")
    issue_conditions = {
        "blank_city": is_blank("city"),
        "unknown_city": has_text("city") & ~is_known_city,
        "unknown_zip": isnull("zip_city"),
        "zip_of_other_city": is_known_city & (col("zip_city") != col("city_key")),
        "null_component": has_null_part(),
        "no_number_or_name": is_blank("street_number") | is_blank("street_name"),
        "bad_point": ~has_valid_coordinates(),
        "too_long": exceeds_column_width(),
    }
    issue = explode(
        array(*(when(condition, name) for name, condition in issue_conditions.items()))
    )
    return enriched.select("address_id", issue.alias("issue")).filter(
        "issue IS NOT NULL"
    )


def shape_coverage(addresses: DataFrame) -> DataFrame:
    """Count total and searchable addresses for each combination of street components."""
    return addresses.groupBy(address_null_pattern().alias("shape")).agg(
        count("*").alias("addresses"),
        count(search_address()).alias("searchable"),
        count(search_address(null_aware=True)).alias("searchable_null_aware"),
    )


def fill_null_street_components(addresses: DataFrame) -> DataFrame:
    """Fill null street components with empty strings, add ``search_address`` and flag the ``recovered`` addresses."""
    repaired = with_search_address(
        addresses.withColumn("_had_null", has_null_part()).fillna(
            "", list(OPTIONAL_PARTS)
        )
    )
    return repaired.withColumn(
        "recovered", col("_had_null") & isnotnull("search_address")
    ).drop("_had_null")


def find_duplicates(addresses: DataFrame) -> DataFrame:
    """Return addresses with a duplicate street line, city and zip, ignoring case and spacing."""
    dedup_keys = ["full_address", "city", "zip_code"]
    records = addresses.filter(has_text("full_address")).fillna("", dedup_keys)
    records = records.select(
        "address_id", *(normalize_text(name).alias(name) for name in dedup_keys)
    )
    duplicate_groups = (
        records.groupBy(dedup_keys)
        .agg(
            F.min("address_id").alias("first_address_id"),
            count("*").alias("group_size"),
        )
        .filter("group_size > 1")
    )
    return salted_join(records, duplicate_groups, dedup_keys).drop(*dedup_keys)


def suggest_spellings(
    addresses: DataFrame, postal_areas: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return cities not in the postal directory, with the closest official name within ``max_distance``, if any."""
    known_cities = official_cities(postal_areas)
    unknown_cities = checkpoint(
        count_rows_per_city(addresses).join(known_cities, "city_key", "left_anti")
    )
    suggestions = closest_entries(
        unknown_cities.selectExpr("city_key AS word"),
        known_cities.withColumnRenamed("city_key", "entry"),
        max_distance,
    )
    return unknown_cities.join(
        suggestions.withColumnRenamed("word", "city_key"), "city_key", "left"
    ).selectExpr(
        "city_key", "points AS addresses", "official AS suggestion", "distance"
    )


def sample_cities(addresses: DataFrame, size: int, seed: int) -> DataFrame:
    """Return a stratified sample of up to ``size`` addresses per city, treating blank cities as one group.

    Addresses are ordered by a seeded hash of their id, so the sample does not depend on input order or partitioning.
    """
    keyed = addresses.select(
        coalesce(normalize_name("city"), lit("")).alias("city_key"),
        "address_id",
        "full_address",
    )
    sampled = top_per_group(
        keyed,
        ["city_key"],
        [xxhash64(lit(seed), "address_id"), "address_id"],
        size,
        "draw",
    )
    city_counts = keyed.groupBy("city_key").agg(count("*").alias("city_addresses"))
    return sampled.join(city_counts, "city_key").select(
        "city_key", "draw", "address_id", "full_address", "city_addresses"
    )
