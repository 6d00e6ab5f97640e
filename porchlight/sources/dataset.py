"""Readers for a job's input tables."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from porchlight.functions.clock import timestamp_literal
from porchlight.kinds import LookupKind
from porchlight.schemas import MASTER_ADDRESSES_SCHEMA, INPUT_TABLE_SCHEMAS


@dataclass(frozen=True)
class Dataset:
    """A folder with one Parquet file or folder, ``NAME.parquet``, per table. Columns are resolved by name.

    Attributes:
        fetched_before: If set, logs are filtered to calls that completed before this time.
        master: Overrides the master address table with one from another source, such as a database or a store.
    """

    spark: SparkSession
    folder: str
    fetched_before: datetime | None = None
    master: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        """Read an input table using its declared schema."""
        return self.spark.read.schema(INPUT_TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    @property
    def addresses(self) -> DataFrame:
        return (
            self.table("addresses")
            if self.master is None
            else self.master.select(MASTER_ADDRESSES_SCHEMA.names).to(
                MASTER_ADDRESSES_SCHEMA
            )
        )

    @property
    def account_cache(self) -> DataFrame:
        return self.table("account_cache")

    @property
    def worklist(self) -> DataFrame:
        return self.table("address_worklist")

    @property
    def postal_areas(self) -> DataFrame:
        return self.table("postal_areas")

    def calls(self, kind: LookupKind) -> DataFrame:
        """Read a lookup log without the response bodies."""
        return self.raw_log(kind).drop("body")

    def log(self, kind: LookupKind) -> DataFrame:
        """Read a lookup log, partitioned for parsing.

        Parsing is far more expensive than reading, so a log whose file splits would use at most half the cores is
        repartitioned across all of them first. A large log is never shuffled here.
        """
        df = self.raw_log(kind)
        num_cores = self.spark.sparkContext.defaultParallelism
        if 2 * df.rdd.getNumPartitions() > num_cores:
            return df
        return df.repartition(num_cores, "response_id", "_metadata.row_index")

    def raw_log(self, kind: LookupKind) -> DataFrame:
        """Read a lookup log without repartitioning, for jobs that filter out most bodies before parsing."""
        df = self.table(kind.log_table)
        return (
            df.filter(col("fetched_at") < timestamp_literal(self.fetched_before))
            if self.fetched_before
            else df
        )
