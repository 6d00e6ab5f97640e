"""Consecutive row numbers without shuffling a whole table or group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from porchlight.operators.joins import broadcast_or_salted_join
from porchlight.sources.scratch import checkpoint


def number_rows(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str] = (),
    after: int = 0,
) -> DataFrame:
    """Add consecutive row numbers in ``output_col``, starting at ``after + 1``.

    Rows are numbered within each partition, then offset by the row count of the preceding partitions. With
    ``order_by`` the data is range-partitioned and sorted; without it, nothing is shuffled and the order is arbitrary.
    """
    if order_by:
        df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # Range bounds are sampled, so checkpoint to keep the partitioning stable across the two reads.
    indexed_df = checkpoint(
        df.withColumns(
            {"_slice": spark_partition_id(), output_col: monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        indexed_df.groupBy("_slice").agg(F.min(output_col), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, min_id, row_count in partition_stats:
        offsets[partition_id] = after + 1 - min_id
        after += row_count
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})[_slice]")
    return indexed_df.withColumn(output_col, col(output_col) + offset).drop("_slice")


def number_rows_per_group(
    df: DataFrame,
    output_col: str,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add row numbers in ``output_col``, starting at 1 in each group of non-null ``keys``, regardless of group size."""
    numbered_df = number_rows(df, output_col, [*keys, *order_by])
    group_starts_df = numbered_df.groupBy(*keys).agg(F.min(output_col).alias("_start"))
    return (
        broadcast_or_salted_join(numbered_df, group_starts_df, keys)
        .withColumn(output_col, col(output_col) - col("_start") + 1)
        .drop("_start")
    )


def get_max_id(df: DataFrame, id_col: str) -> int:
    """Return the maximum of ``id_col`` to continue numbering from, or 0 for an empty table."""
    return df.agg(F.max(id_col)).first()[0] or 0
