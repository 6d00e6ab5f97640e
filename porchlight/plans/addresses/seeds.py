"""Build the seed table: the numbered master rows and their search addresses, which are the input to every run."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from porchlight.functions.address import search_address
from porchlight.functions.clock import timestamp_literal
from porchlight.operators.numbering import number_rows
from porchlight.schemas import SEEDS_SCHEMA


def with_search_address(addresses: DataFrame, null_aware: bool = False) -> DataFrame:
    """Add a ``search_address`` column built from the street components."""
    return addresses.withColumn("search_address", search_address(null_aware))


def assign_object_ids(addresses: DataFrame) -> DataFrame:
    """Add ``object_id``: the row number ordered by ``full_address``, nulls first, with ties broken by ``address_id``."""
    return number_rows(addresses, "object_id", ["full_address", "address_id"])


def build_seeds(
    addresses: DataFrame, run_time: datetime, null_aware: bool = False
) -> DataFrame:
    """Build one unresolved seed per master address. Rows without a search address are kept but never looked up."""
    seeds = with_search_address(assign_object_ids(addresses), null_aware)
    return seeds.withColumns(
        {"status": lit(""), "changed_at": timestamp_literal(run_time)}
    ).select(SEEDS_SCHEMA.names)
