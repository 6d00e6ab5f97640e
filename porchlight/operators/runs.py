"""Find runs of equal values (gaps and islands) in ordered groups of any size.

A window partitioned by key would sort a hot key in one task. Instead the table is evenly range-partitioned, runs are
found within each partition, and only the two runs at a partition's boundaries are compared with their neighbours.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    first,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from porchlight.sources.scratch import checkpoint

_RUN_COLUMNS = ("run", "value", "first", "last", "rows", "previous", "following")


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with the same value in ``value_col``.

    ``keys`` must be non-null and, together with ``order_by``, uniquely identify a row. The result has the keys and:

    - ``run``: the run's 1-based number in its group; ``value``: its value; ``rows``: its length;
    - ``first``, ``last``: the ``order_by`` and ``carry`` columns of its first and last rows, as structs;
    - ``previous``: the value of the previous run, null for the first run;
    - ``following``: ``first`` of the next run, null for the last run.
    """
    partitioned_df = (
        df.select(*keys, *order_by, *carry, col(value_col).alias("value"))
        .repartitionByRange(*keys, *order_by)
        .withColumn("_slice", spark_partition_id())
    )
    segments_df = checkpoint(
        _runs_within_slices(partitioned_df, keys, order_by, struct(*order_by, *carry))
    )
    boundary_df = _link_boundary_runs(segments_df, keys)

    merged_df = boundary_df.groupBy(*keys, "run").agg(
        first("value").alias("value"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("rows").alias("rows"),
        min_by("previous", "_slice").alias("previous"),
        max_by("following", "_slice").alias("following"),
    )
    offsets_df = boundary_df.groupBy("_slice", *keys).agg(
        F.max(col("run") - col("_piece")).alias("_shift"),
        collect_list("_piece").alias("_edges"),
    )
    # Safe to broadcast: there are at most two offsets per shuffle partition, regardless of table size.
    interior_df = (
        segments_df.join(broadcast(offsets_df), ["_slice", *keys], "left")
        .filter("_edges IS NULL OR NOT array_contains(_edges, _piece)")
        .withColumn("run", expr("_piece + coalesce(_shift, 0)"))
    )
    return interior_df.select(*keys, *_RUN_COLUMNS).unionByName(merged_df)


def _runs_within_slices(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    record: Column,
) -> DataFrame:
    """Return the run segments within each partition, numbered from 1 per partition and group."""
    window = Window.partitionBy("_slice", *keys).orderBy(*order_by)
    value = col("value")
    row_number = F.row_number().over(window)
    next_record = lead(record).over(window)
    is_start = (row_number == 1) | ~lag(value).over(window).eqNullSafe(value)
    is_end = next_record.isNull() | ~lead(value).over(window).eqNullSafe(value)
    end_struct = struct(
        row_number.alias("row"), record.alias("last"), next_record.alias("following")
    )
    marker_cols = {
        "_row": row_number,
        "_opens": is_start,
        "_end": when(is_end, end_struct),
        "previous": lag(value).over(window),
    }
    # Once interior rows are filtered out, a segment's start row is either also its end row or directly precedes it.
    return (
        partitioned_df.withColumns(marker_cols)
        .filter("_opens OR _end IS NOT NULL")
        .withColumns(
            {
                "_end": coalesce("_end", lead("_end").over(window)),
                "_piece": count_if("_opens").over(
                    window.rowsBetween(Window.unboundedPreceding, 0)
                ),
                "first": record,
            }
        )
        .filter("_opens")
        .withColumn("rows", col("_end.row") - col("_row") + lit(1).cast("long"))
        .select(
            "_slice",
            *keys,
            "_piece",
            "value",
            "first",
            "_end.last",
            "rows",
            "previous",
            "_end.following"
        )
    )


def _link_boundary_runs(segments_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the first and last segment of each partition, with run numbers and neighbours across partitions."""
    segment = struct(*keys, "_piece", *_RUN_COLUMNS[1:])
    sort_key = struct(*keys, "_piece")
    boundary_df = (
        segments_df.filter("_piece = 1 OR following IS NULL")
        .groupBy("_slice")
        .agg(array(min_by(segment, sort_key), max_by(segment, sort_key)).alias("_ends"))
        .select("_slice", inline(array_distinct("_ends")))
    )
    window = Window.partitionBy(*keys).orderBy("_slice", "_piece")
    previous_value = lag("value").over(window)
    crosses_partition = lag("_slice").over(window) != col("_slice")
    run_increment = when(
        crosses_partition, (~previous_value.eqNullSafe(col("value"))).cast("long")
    ).otherwise(col("_piece") - lag("_piece", default=0).over(window))
    return boundary_df.withColumns(
        {
            "_advance": run_increment,
            "previous": when(crosses_partition, previous_value).otherwise(
                col("previous")
            ),
            "following": coalesce("following", lead("first").over(window)),
        }
    ).withColumn(
        "run", F.sum("_advance").over(window.rowsBetween(Window.unboundedPreceding, 0))
    )
