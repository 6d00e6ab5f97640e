"""Hash-partitioned storage, so that a join on a few keys can prune most of a table."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from porchlight.sources.scratch import stage

ROWS_PER_FOLDER = 500_000


@dataclass(frozen=True)
class Filing:
    """Hash-partitions rows on the column ``key`` into ``folders`` partitions."""

    key: str
    folders: int

    @classmethod
    def sized_for(cls, df: DataFrame, key: str) -> "Filing":
        """Choose the partition count from the row count, so that partition size does not grow with the table."""
        return cls(key, 1 + df.count() // ROWS_PER_FOLDER)

    def store(self, df: DataFrame) -> DataFrame:
        """Stage the rows, partitioned by a new ``folder`` column. Filter on that column to prune partitions."""
        return stage(
            df.withColumn("folder", self._folder()).hint("rebalance", "folder"),
            partition_by=["folder"],
        )

    def folders_of(self, keys_df: DataFrame) -> list[int]:
        """Return the ids of the partitions that the keys in ``keys_df`` hash to."""
        return [
            partition_id
            for (partition_id,) in keys_df.select(self._folder()).distinct().collect()
        ]

    def _folder(self) -> Column:
        return pmod(xxhash64(self.key), lit(self.folders))
