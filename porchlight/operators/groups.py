"""Select the first, last or top N rows per group, reducing rows map-side before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, max_by, min_by, struct


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the lowest ``order_by`` in each group. Null keys form one group."""
    return _pick(df, keys, order_by, min_by)


def last_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` in each group. Null keys form one group."""
    return _pick(df, keys, order_by, max_by)


def _pick(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    aggregated_df = df.groupBy(*keys).agg(
        agg_func(struct(*value_cols), struct(*order_by)).alias("_row")
    )
    return aggregated_df.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies a limit of up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000) before the shuffle too.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def collect_buckets(
    df: DataFrame, key: str, order_by: Sequence[Column | str], capacity: int
) -> DataFrame:
    """Return one row per key, with a ``members`` array and a ``crowded`` flag for buckets that exceed ``capacity``.

    A bucket within capacity lists all its rows. An oversized one is truncated to its first ``capacity + 1`` rows, and
    the caller must split it.
    """
    member = struct(*(name for name in df.columns if name != key))
    return (
        top_per_group(df, [key], order_by, capacity + 1, "_rank")
        .groupBy(key)
        .agg(
            collect_list(member).alias("members"),
            (count("*") > capacity).alias("crowded"),
        )
    )
