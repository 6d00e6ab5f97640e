"""Entry points for queries on the master address table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from porchlight.functions.geo import to_degrees
from porchlight.functions.text import normalize_name
from porchlight.plans.addresses import deliveries, quality
from porchlight.plans.addresses.cities import (
    count_rows_per_city,
    filter_by_cities,
    rank_cities,
    running_count,
    build_work_list,
)
from porchlight.plans.addresses.seeds import (
    build_seeds,
    assign_object_ids,
    with_search_address,
)
from porchlight.plans.defaults import CITY_LIST, REBUILD_CITY, RUN_TIME
from porchlight.schemas import (
    MASTER_ADDRESSES_SCHEMA,
    BOOLEAN,
    SEEDS_SCHEMA,
    TEXT,
    build_schema,
)
from porchlight.sources.dataset import Dataset
from porchlight.sources.scratch import checkpoint
from porchlight.sources.store import Store


def address_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the master table as the jobs do, selecting the declared columns by name."""
    return Dataset(spark, data_dir).addresses


def compose_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each row's search address, assuming missing street components are blank."""
    return with_search_address(Dataset(spark, data_dir).addresses).select(
        "address_id", "search_address"
    )


def compose_address_null_aware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each row's search address, allowing missing street components to be null."""
    return with_search_address(
        Dataset(spark, data_dir).addresses, null_aware=True
    ).select("address_id", "search_address")


def seed_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each master address to its seed's ``object_id``, for tracing a seed back to its source row."""
    addresses = Dataset(spark, data_dir).addresses.select("address_id", "full_address")
    return assign_object_ids(addresses).select("address_id", "object_id")


def seed_projection(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Preview the seed table without writing it."""
    return build_seeds(Dataset(spark, data_dir).addresses, run_time)


def seed_table_overwrite(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Overwrite the seed table with the numbered master rows and their search addresses."""
    return (
        Store.open(spark, output)
        .seeds.overwrite(seed_projection(spark, data_dir, run_time))
        .read()
    )


def city_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address's city and its normalized grouping key."""
    return Dataset(spark, data_dir).addresses.select(
        "address_id", "city", normalize_name("city").alias("city_key")
    )


def nonblank_city_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses processed by a run over all cities."""
    return filter_by_cities(Dataset(spark, data_dir).addresses)


def single_city_filter(
    spark: SparkSession, data_dir: str, city: str = REBUILD_CITY
) -> DataFrame:
    """Return the addresses processed by a run over one city."""
    return filter_by_cities(Dataset(spark, data_dir).addresses, city)


def city_list_filter(
    spark: SparkSession, data_dir: str, cities: Sequence[str] = CITY_LIST
) -> DataFrame:
    """Return the addresses processed by a run over a list of cities."""
    return filter_by_cities(Dataset(spark, data_dir).addresses, cities)


def city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the addresses in each city."""
    return count_rows_per_city(Dataset(spark, data_dir).addresses)


def cities_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the master table's cities by address count, largest first."""
    return rank_cities(city_counts(spark, data_dir), largest_first=True)


def cities_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the master table's cities alphabetically."""
    return rank_cities(city_counts(spark, data_dir), largest_first=False)


def city_work_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cities that a rebuild and a refresh would cover, with their row counts and ranks by size and name."""
    data = Dataset(spark, data_dir)
    return build_work_list(
        {"addresses": data.addresses, "account_cache": data.account_cache}
    )


def city_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running count of the work list's addresses within each city."""
    return running_count(Dataset(spark, data_dir).worklist)


def address_quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data quality issues that would cause a master address to be dropped or mislocated."""
    data = Dataset(spark, data_dir)
    return quality.find_issues(data.addresses, data.postal_areas)


def address_shape_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searchable addresses with and without null handling, by combination of street components."""
    return quality.shape_coverage(Dataset(spark, data_dir).addresses)


def address_null_repair(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a copy of the master table with empty strings for null street components, flagging newly searchable rows."""
    schema = build_schema(
        MASTER_ADDRESSES_SCHEMA, search_address=TEXT, recovered=BOOLEAN
    )
    repaired = quality.fill_null_street_components(Dataset(spark, data_dir).addresses)
    return (
        Store.open(spark, output)
        .table("repaired_addresses", schema)
        .overwrite(repaired)
        .read()
    )


def duplicate_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate addresses in the master table."""
    return quality.find_duplicates(Dataset(spark, data_dir).addresses)


def city_spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest official names for misspelled cities, whose addresses can never match."""
    data = Dataset(spark, data_dir)
    return quality.suggest_spellings(data.addresses, data.postal_areas)


def spot_check_sample(
    spark: SparkSession, data_dir: str, size: int = 25, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample from every city for manual review."""
    return quality.sample_cities(Dataset(spark, data_dir).addresses, size, seed)


def coordinate_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the coordinates of each well-formed CSV line to the stored precision. Non-numeric values become null."""
    lines = deliveries.split_lines(
        Dataset(spark, data_dir).table("address_file_lines")
    ).filter("well_formed")
    return lines.select(
        "line_id",
        *(to_degrees(col(name)).alias(name) for name in ("latitude", "longitude"))
    )


def address_file_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the delivered CSV lines as addresses, quarantining invalid lines."""
    return deliveries.load_deliveries(
        Dataset(spark, data_dir).table("address_file_lines"), Store.open(spark, output)
    )


def address_file_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the delivered CSV lines into a stored copy of the master table."""
    data = Dataset(spark, data_dir)
    store = Store.open(spark, output)
    store.addresses.create(data.addresses)
    return deliveries.merge_deliveries(data.table("address_file_lines"), store)
