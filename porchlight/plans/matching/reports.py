"""Reports on match outcomes for addresses, buildings and premises."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    exists,
    isnotnull,
    levenshtein,
    struct,
    transform,
    upper,
    when,
)

from porchlight.functions.geo import has_valid_coordinates
from porchlight.functions.text import normalize_name, is_blank, sanitize_address
from porchlight.operators.joins import salted_join
from porchlight.plans.addresses.cities import with_city_key
from porchlight.plans.addresses.seeds import with_search_address
from porchlight.plans.matching.candidates import (
    CITY_JOIN_KEYS,
    CITY_ZIP_JOIN_KEYS,
    premises_with_join_keys,
    get_searchable_addresses,
)
from porchlight.sources.scratch import checkpoint

_STAGES = ("searchable", "answered", "with_candidates", "city_matched", "zip_matched")


def with_match_stage_flags(addresses: DataFrame, responses: DataFrame) -> DataFrame:
    """Add a flag per matching stage indicating whether the address passes it, without exploding the candidates."""
    locations = transform(
        "items",
        lambda item: struct(
            upper(item["city"]).alias("city"), item["zip"].alias("zip")
        ),
    )
    candidate_locations = responses.select(
        "search_address", array_distinct(locations).alias("places")
    )
    city = upper("city")
    zip_code = col("zip_code")
    flags = (
        isnotnull("search_address"),
        isnotnull("places"),
        array_size("places") > 0,
        array_contains("places.city", city),
        exists(
            "places",
            lambda location: (location["zip"] == zip_code) & (location["city"] == city),
        ),
    )
    joined = salted_join(
        with_search_address(addresses), candidate_locations, ["search_address"], "left"
    )
    return joined.withColumns(
        {stage: flag.eqNullSafe(True) for stage, flag in zip(_STAGES, flags)}
    ).drop("places")


def find_unmatched(addresses: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the addresses that produce no account, each with the first ``reason`` that applies."""
    reason = (
        when(is_blank("city"), "blank_city")
        .when(~col("searchable"), "no_search_address")
        .when(~col("answered"), "no_valid_response")
        .when(~col("with_candidates"), "no_candidates")
        .when(~col("city_matched"), "other_city")
    )
    return (
        with_match_stage_flags(addresses, responses)
        .select(
            "address_id",
            "city",
            "full_address",
            "search_address",
            reason.alias("reason"),
        )
        .filter("reason IS NOT NULL")
    )


def funnel_by_city(addresses: DataFrame, responses: DataFrame) -> DataFrame:
    """Count the addresses that pass each matching stage, per city."""
    return (
        with_match_stage_flags(with_city_key(addresses), responses)
        .groupBy("city_key")
        .agg(
            count("*").alias("addresses"),
            *(count_if(stage).alias(stage) for stage in _STAGES)
        )
        .withColumn("match_rate", col("city_matched") / col("addresses"))
    )


def find_extra_units(addresses: DataFrame, responses: DataFrame) -> DataFrame:
    """Find buildings for which the utility reports more distinct addresses than the master table has rows.

    Only candidates with the building's street number are counted, which excludes neighbors returned by the search.
    """
    house_keys = [*CITY_JOIN_KEYS, "street_number"]
    building_keys = [normalize_name("match_city").alias("city_key"), "search_address"]
    house_counts = checkpoint(
        get_searchable_addresses(addresses).groupBy(house_keys).count()
    )
    master_counts = house_counts.groupBy(*building_keys).agg(
        F.sum("count").alias("listed")
    )
    utility_counts = (
        premises_with_join_keys(responses)
        .join(house_counts, house_keys, "left_semi")
        .groupBy(*building_keys)
        .agg(
            count_distinct("address").alias("units"),
            count_distinct("premise_id").alias("premises"),
        )
    )
    return (
        master_counts.join(utility_counts, ["city_key", "search_address"])
        .withColumn("extra_units", col("units") - col("listed"))
        .filter("extra_units > 0")
    )


def find_best_matches(addresses: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each address's closest match by edit distance, breaking ties by matching zip, then response position.

    Addresses are deduplicated before scoring, and each is compared only with the premises of a single response.
    """
    match_columns = [*CITY_ZIP_JOIN_KEYS, "own_text"]
    normalized_address = upper(sanitize_address("full_address"))
    searchable = get_searchable_addresses(
        addresses.filter("full_address IS NOT NULL")
    ).withColumn("own_text", normalized_address)
    candidates = (
        premises_with_join_keys(responses)
        .filter("premise_id IS NOT NULL AND address IS NOT NULL")
        .groupBy(CITY_JOIN_KEYS)
        .agg(
            collect_list(
                struct("zip", struct("pos", "premise_id", "address").alias("premise"))
            ).alias("offers")
        )
    )

    def build_sort_key(candidate: Column) -> Column:
        distance = levenshtein("own_text", upper(candidate["premise"]["address"]))
        zip_mismatch = ~(candidate["zip"] == col("zip_code")).eqNullSafe(True)
        return struct(
            distance.alias("distance"),
            zip_mismatch.alias("other_zip"),
            candidate["premise"].alias("premise"),
        )

    # A struct join key is null-safe in its fields, so rows with a null zip still match.
    join_key = struct(*match_columns).alias("question")
    best_matches = salted_join(
        checkpoint(searchable.select(match_columns).distinct()),
        candidates,
        CITY_JOIN_KEYS,
    ).select(join_key, array_min(transform("offers", build_sort_key)).alias("best"))
    return salted_join(
        searchable.select("address_id", join_key), best_matches, ["question"]
    ).select("address_id", "best.premise.*", "best.distance")


def geocode_premises(addresses: DataFrame, responses: DataFrame) -> DataFrame:
    """Assign each matched premise the coordinates of a matching address, preferring one with the same street number."""
    house_keys = [*CITY_JOIN_KEYS, "street_number"]
    address_point = when(
        has_valid_coordinates(), struct("address_id", "latitude", "longitude")
    )
    points_by_house = checkpoint(
        get_searchable_addresses(addresses)
        .groupBy(house_keys)
        .agg(F.min(address_point).alias("same_house"))
    )
    points_by_search = points_by_house.groupBy(CITY_JOIN_KEYS).agg(
        F.min("same_house").alias("any_house")
    )
    return (
        premises_with_join_keys(responses)
        .filter("premise_id IS NOT NULL")
        .join(points_by_search, CITY_JOIN_KEYS)
        .join(points_by_house, house_keys, "left")
        .groupBy("premise_id")
        .agg(
            F.min("same_house").alias("same_house"),
            F.min("any_house").alias("any_house"),
        )
        .withColumn("finder", coalesce("same_house", "any_house"))
        .select(
            "premise_id",
            "finder.*",
            when(isnotnull("finder"), isnotnull("same_house")).alias("same_number"),
        )
    )
