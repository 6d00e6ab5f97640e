"""Tables that persist across job runs."""

from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from porchlight import schemas
from porchlight.sources.scratch import output_folder
from porchlight.sources.tables import StoredTable


@dataclass(frozen=True)
class Store:
    """A folder of stored tables. Runs that share a store resume from each other's state."""

    spark: SparkSession
    folder: str

    @classmethod
    def open(cls, spark: SparkSession, folder: str | None = None) -> "Store":
        """Open the store in ``folder``, or a new one in the cluster's shared folder."""
        return cls(spark, output_folder(spark, folder))

    def for_run(self, run_time: datetime) -> "Store":
        """Return a nested store scoped to a single run."""
        return Store(self.spark, f"{self.folder}/runs/{run_time:%Y%m%dT%H%M%S}")

    def table(
        self, name: str, schema: StructType, *key_columns: str, **options: Any
    ) -> StoredTable:
        """Return the named table in this store. ``options`` are passed to ``StoredTable``."""
        return StoredTable(
            self.spark, f"{self.folder}/{name}", schema, key_columns, **options
        )

    @property
    def addresses(self) -> StoredTable:
        """A working copy of the master address table."""
        return self.table("addresses", schemas.MASTER_ADDRESSES_SCHEMA, "address_id")

    @property
    def seeds(self) -> StoredTable:
        """Seed addresses with their IDs, search text and, for the per-address job, status."""
        return self.table("seeds", schemas.SEEDS_SCHEMA, "object_id")

    @property
    def accounts(self) -> StoredTable:
        """Discovered premises with their current status."""
        return self.table(
            "accounts",
            schemas.ACCOUNTS_SCHEMA,
            "object_id",
            amendable=("premise_id", "status", "changed_at"),
        )

    @property
    def dead_letters(self) -> StoredTable:
        """Required lookups that never succeeded."""
        return self.table(
            "dead_letters", schemas.DEAD_LETTERS_SCHEMA, "kind", "lookup_key"
        )

    @property
    def run_summaries(self) -> StoredTable:
        """One summary per run of the account job."""
        return self.table(
            "run_summaries", schemas.RUN_SUMMARIES_SCHEMA, "run_time", "mode"
        )
