"""Filter and count rows by city, the unit of work planning."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, when

from porchlight.functions.text import normalize_name, has_text
from porchlight.operators.joins import broadcast_or_salted_join
from porchlight.operators.numbering import number_rows, number_rows_per_group
from porchlight.sources.scratch import checkpoint


def to_city_list(cities: str | Sequence[str]) -> list[str]:
    """Convert one or more city names to a list, dropping blanks."""
    return [
        name
        for name in ([cities] if isinstance(cities, str) else cities)
        if name.strip(" ")
    ]


def filter_by_cities(df: DataFrame, cities: str | Sequence[str] = ()) -> DataFrame:
    """Filter to the given cities, ignoring case and trailing spaces. If none are given, keep all rows with a city."""
    df = df.filter(has_text("city"))
    names = to_city_list(cities)
    return (
        df.filter(
            normalize_name("city").isin([normalize_name(lit(name)) for name in names])
        )
        if names
        else df
    )


def filter_by_city_table(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Keep the rows whose city appears in ``reference_df``."""
    city_keys = checkpoint(count_rows_per_city(reference_df).select("city_key"))
    return broadcast_or_salted_join(
        with_city_key(df), city_keys, ["city_key"], "left_semi"
    ).drop("city_key")


def with_city_key(df: DataFrame) -> DataFrame:
    """Add the normalized ``city_key`` used for grouping, dropping rows without a city."""
    return filter_by_cities(df).withColumn("city_key", normalize_name("city"))


def count_rows_per_city(df: DataFrame) -> DataFrame:
    """Return the row count for each ``city_key`` as ``points``."""
    return with_city_key(df).groupBy("city_key").agg(count("*").alias("points"))


def rank_cities(counts: DataFrame, largest_first: bool) -> DataFrame:
    """Add a ``position`` column that ranks cities by descending row count or by name."""
    return number_rows(
        counts,
        "position",
        [desc("points"), "city_key"] if largest_first else ["city_key"],
    )


def build_work_list(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return each source table's cities with their row counts, ranked by count and by name.

    Each misspelling counts as a distinct city, so cardinality may be high. Both rankings share a single sort.
    """
    counts = reduce(
        DataFrame.unionByName,
        (
            count_rows_per_city(df).select(lit(name).alias("source"), "*")
            for name, df in sources.items()
        ),
    )
    rankings = ["size_rank", "name_rank"]
    exploded = counts.withColumn("ranking", explode(lit(rankings)))
    largest_first = when(col("ranking") == "size_rank", col("points")).desc()
    ranked = number_rows_per_group(
        exploded, "rank", ["source", "ranking"], [largest_first, "city_key"]
    )
    rank_columns = (
        F.max(when(col("ranking") == name, col("rank"))).alias(name)
        for name in rankings
    )
    return ranked.groupBy(counts.columns).agg(*rank_columns)


def running_count(worklist: DataFrame) -> DataFrame:
    """Return the row number within each city, ordered by ``object_id``, as ``reviewed``."""
    df = with_city_key(worklist).select("object_id", "city_key")
    return number_rows_per_group(df, "reviewed", ["city_key"], ["object_id"]).select(
        "object_id", "city_key", "reviewed"
    )
