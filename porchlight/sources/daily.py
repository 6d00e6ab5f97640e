"""Append-only response storage, partitioned by day."""

import secrets
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from porchlight.sources import files
from porchlight.sources.tables import empty_dataframe

SMALL_BATCH_ROWS = 100_000


@dataclass(frozen=True)
class DailyLog:
    """A Parquet table partitioned by ``day`` and deduplicated on ``key``.

    Duplicates of a response share the same day, so they can be detected from that partition's keys alone, however
    late they arrive. This avoids keeping every key in streaming state.

    Attributes:
        group_by: Additional partition columns, placed above ``day`` in the directory hierarchy.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    group_by: Sequence[str] = ()

    def read(self, days: Callable[[date], bool] = lambda _: True) -> DataFrame:
        """Read the partitions that match the ``days`` predicate. Files in pruned partitions are never listed."""
        partition_dirs = files.glob(
            self.spark,
            "/".join([self.path, *(f"{name}=*" for name in self.group_by), "day=*"]),
        )
        selected_dirs = [
            path
            for path in partition_dirs
            if days(date.fromisoformat(path.rpartition("=")[2]))
        ]
        if not selected_dirs:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.load(
            selected_dirs, "parquet", self.schema, basePath=self.path
        ).select(self.schema.names)

    def unseen(
        self,
        df: DataFrame,
        days: Collection[date] | None = None,
        row_count: int | None = None,
    ) -> DataFrame:
        """Deduplicate ``df`` and return the rows whose keys are not stored yet.

        Unless both ``days`` and ``row_count`` are given, ``df`` is evaluated twice, so it should be checkpointed.
        """
        if days is None or row_count is None:
            counts_by_day = dict(df.groupBy("day").count().collect())
            days, row_count = counts_by_day.keys(), sum(counts_by_day.values())
        key_columns = list(self.key)
        existing_keys = self.read(lambda day: day in days).select(key_columns)
        if row_count <= SMALL_BATCH_ROWS:
            # Semi-join first so Spark can broadcast the small batch instead of shuffling entire day partitions.
            existing_keys = existing_keys.join(
                df.select(key_columns).distinct(), key_columns, "left_semi"
            )
        else:
            # Force a sort-merge join: keys are so small on disk that Spark might otherwise broadcast millions of them.
            existing_keys = existing_keys.hint("merge")
        return df.dropDuplicates(key_columns).join(
            existing_keys, key_columns, "left_anti"
        )

    def append(self, new_rows: DataFrame) -> None:
        """Append the result of ``unseen``. After a partial write, ``unseen`` returns exactly the missing rows."""
        writer = (
            new_rows.select(self.schema.names)
            .write.mode("append")
            .partitionBy(*self.group_by, "day")
        )
        # Use a unique staging directory; with the default, this write would also commit files left by a crashed one.
        writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        ).parquet(self.path)
