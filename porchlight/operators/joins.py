"""Skew-tolerant joins, for when one key may account for most of the left side.

Spark's adaptive skew handling needs a shuffle directly below both sides of a join. The usual right side here is an
aggregate on the join key, which has none, so hot keys are salted explicitly.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    try_element_at,
    when,
    xxhash64,
)

from porchlight.session import get_shuffle_partitions

MIN_SLICE_ROWS = 5_000
MAX_BROADCAST_BYTES = 32 * 2**20

_SLICES_PER_PARTITION = 4
_BUCKETS_PER_SLICE = 8


@dataclass(frozen=True)
class KeyDistribution:
    """The distribution of a table's rows across hash buckets of its key.

    Attributes:
        rows: The table's row count.
        buckets: The number of hash buckets.
        slices: The number of salt values for each bucket that is too large for one task.
    """

    rows: int
    buckets: int
    slices: dict[int, int]

    def slices_for(self, keys: Sequence[str]) -> Column:
        """Return the number of salt values for a row's key, or 1 if its bucket is not skewed."""
        map_entries = ", ".join(
            f"{bucket}L, {count}" for bucket, count in self.slices.items()
        )
        return coalesce(
            try_element_at(
                expr(f"map({map_entries})"), _hash_bucket(keys, self.buckets)
            ),
            lit(1),
        )


def _hash_bucket(keys: Sequence[str], buckets: int) -> Column:
    return pmod(xxhash64(*keys), lit(buckets))


def measure_key_distribution(df: DataFrame, keys: Sequence[str]) -> KeyDistribution:
    """Count rows per hash bucket. The histogram scales with the number of shuffle partitions, not the data size."""
    num_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    num_buckets = _BUCKETS_PER_SLICE * num_slices
    counts = dict(df.groupBy(_hash_bucket(keys, num_buckets)).count().collect())
    total_rows = sum(counts.values())
    target_rows = max(MIN_SLICE_ROWS, total_rows / num_slices)
    return KeyDistribution(
        total_rows,
        num_buckets,
        {
            bucket: math.ceil(n / target_rows)
            for bucket, n in counts.items()
            if n > target_rows
        },
    )


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread: KeyDistribution | None = None,
) -> DataFrame:
    """Compute ``left_df.join(right_df, on, how)``, salting hot keys to distribute their rows across tasks.

    Args:
        left_df: The skewed side. The salt is a hash of the whole row, so its rows should be mostly distinct.
            Unless ``spread`` is given it is read twice, so it should be a scan or a checkpoint.
        right_df: The side with a bounded number of rows per key. Rows of hot keys are replicated for each salt value.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        spread: A precomputed key distribution. A stale one affects load balance but never correctness.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A salted join would repeat the unmatched right rows of a {how} join."
        )
    spread = spread or measure_key_distribution(left_df, on)
    if not spread.slices:
        return left_df.join(right_df, list(on), how)
    num_salts = spread.slices_for(on)
    salt = when(num_salts > 1, pmod(F.hash(*left_df.columns), num_salts)).otherwise(0)
    replicated_df = right_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        left_df.withColumn("_salt", salt)
        .join(replicated_df, [*on, "_salt"], how)
        .drop("_salt")
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a DataFrame is small enough to broadcast, based on its size as JSON."""
    return (
        df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    ) <= MAX_BROADCAST_BYTES


def broadcast_or_salted_join(
    left_df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup table, broadcasting it if it is small enough and falling back to a salted join otherwise."""
    if fits_broadcast(lookup_df):
        return left_df.join(broadcast(lookup_df), list(on), how)
    return salted_join(left_df, lookup_df, on, how)
