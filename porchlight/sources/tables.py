"""Versioned Parquet tables with atomic commits.

Plain Parquet supports neither updates nor atomic replacement, so every write goes to a new folder and is committed
by publishing a small versioned manifest that lists the table's folders. An interrupted job leaves the previous
version intact. Writers use optimistic concurrency control: on a conflict, the losing writer retries against the
latest version. Nothing is ever deleted.
"""

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nvl2, struct
from pyspark.sql.types import StructType

from porchlight.operators.groups import last_per_group
from porchlight.operators.joins import salted_join
from porchlight.schemas import BOOLEAN, INT, build_schema
from porchlight.sources import files

_MANIFEST = "manifest.json"
_COMMIT_ATTEMPTS = 10

# Pass rows that depend on the table's contents as a function, so they can be recomputed after a commit conflict.
RowsOrTransform = DataFrame | Callable[[DataFrame], DataFrame]


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.sql(
        f"SELECT inline(CAST(NULL AS array<{schema.simpleString()}>)) WHERE false"
    )


class BatchId(NamedTuple):
    """Idempotency key for a write. Batch numbers must be strictly increasing per source."""

    source: str
    number: int = 0


class ConcurrentWriteError(RuntimeError):
    """Raised when every commit attempt conflicts with a concurrent write."""


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    parts: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)
    amendments: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class StoredTable:
    """A versioned table stored under ``path``. A table that does not exist yet reads as empty.

    Attributes:
        key: Non-null primary key columns, required by ``upsert``.
        max_patches: Number of incremental writes that may accumulate before compaction.
        partition_by: Key columns to partition by, enabling partition pruning.
        amendable: The join key used by ``amend``, followed by the columns it updates.
        combine: A schema-preserving aggregation, such as a sum per key. It is applied on read, so appended rows
            are merged with existing ones without reading the table at write time.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...] = ()
    max_patches: int = 16
    partition_by: tuple[str, ...] = ()
    amendable: tuple[str, ...] = ()
    combine: Callable[[DataFrame], DataFrame] | None = None

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._current().number > 0

    def read(self) -> DataFrame:
        """Return a snapshot of the current version, unaffected by later writes."""
        return self._rows(self._current())

    def folders_in_use(self) -> list[str]:
        """Return the current version's folders. Others under ``data`` are only needed by readers of older versions."""
        version = self._current()
        return self._paths(version.parts + version.patches + version.amendments)

    def create(self, df: DataFrame | None = None) -> "StoredTable":
        """Create the table if it does not exist, optionally with initial rows."""

        def initialize(version: _TableVersion) -> _TableVersion | None:
            return (
                None
                if version.number
                else replace(version, parts=[] if df is None else [self._write(df)])
            )

        return self._commit(initialize)

    def overwrite(self, df: DataFrame) -> "StoredTable":
        """Replace the table's contents."""
        part = self._write(df)
        return self._commit(lambda _: _TableVersion(parts=[part]))

    def update(self, transform: Callable[[DataFrame], DataFrame]) -> "StoredTable":
        """Rewrite the table by applying ``transform`` to its current contents."""
        return self._commit(
            lambda version: self._rewritten(version, transform(self._rows(version)))
        )

    def append(
        self, rows: RowsOrTransform, batch_id: BatchId | None = None
    ) -> "StoredTable":
        """Append rows without rewriting existing ones."""

        def apply_append(version: _TableVersion) -> _TableVersion:
            version = self._without_amendments(version)
            parts = [*version.parts, self._write(self._resolve(rows, version))]
            return replace(
                version,
                parts=self._compact(parts, self._base) if self.combine else parts,
            )

        return self._commit(apply_append, batch_id)

    def upsert(
        self,
        rows: RowsOrTransform,
        removed: DataFrame | None = None,
        batch_id: BatchId | None = None,
    ) -> "StoredTable":
        """Delete the keys in ``removed``, then insert or replace ``rows``, which must be unique by key.

        Only the delta is written. The table is rewritten once the accumulated patches are as large as the base data.
        """

        def apply_upsert(version: _TableVersion) -> _TableVersion:
            version = self._without_amendments(version)
            source_df = self._resolve(rows, version)
            if not version.parts:
                return replace(version, parts=[self._write(source_df)])
            patch_df = self._conform(source_df).withColumn("_present", lit(True))
            if removed is not None:
                tombstones = removed.select(*self.key, lit(False).alias("_present"))
                patch_df = patch_df.unionByName(tombstones, allowMissingColumns=True)
            patches = [
                *version.patches,
                self._store(patch_df.withColumn("_patch", lit(version.number))),
            ]
            if len(patches) > self.max_patches and sum(self._sizes(patches)) >= sum(
                self._sizes(version.parts)
            ):
                return self._rewritten(
                    version, self._rows(replace(version, patches=patches))
                )
            return replace(
                version, patches=self._compact(patches, self._newest_patches)
            )

        return self._commit(apply_upsert, batch_id)

    def amend(self, updates: DataFrame) -> "StoredTable":
        """Update the ``amendable`` columns of all rows that match ``updates``, without reading the existing rows."""

        def apply_amendment(version: _TableVersion) -> _TableVersion:
            folder_name = self._store(
                updates.select(*self.amendable, lit(version.number).alias("_patch"))
            )
            return replace(
                version,
                amendments=self._compact(
                    [*version.amendments, folder_name], self._newest_amendments
                ),
            )

        return self._commit(apply_amendment)

    def _commit(
        self,
        build_version: Callable[[_TableVersion], _TableVersion | None],
        batch_id: BatchId | None = None,
    ) -> "StoredTable":
        for _ in range(_COMMIT_ATTEMPTS):
            current = self._current()
            already_committed = (
                batch_id is not None
                and current.batches.get(batch_id.source, -1) >= batch_id.number
            )
            version = None if already_committed else build_version(current)
            if version is None:
                return self
            batches = (
                {**version.batches, batch_id.source: batch_id.number}
                if batch_id
                else version.batches
            )
            version = replace(version, number=current.number + 1, batches=batches)
            folder = self._version_folder(version.number)
            manifest = json.dumps(asdict(version))
            if files.try_create_folder_atomically(
                self.spark, folder, _MANIFEST, manifest, drafts=f"{self.path}/drafts"
            ):
                return self
        raise ConcurrentWriteError(
            f"{self.path} changed during each of {_COMMIT_ATTEMPTS} attempts to write it."
        )

    def _current(self) -> _TableVersion:
        return self._newest_under(f"{self.path}/versions") or _TableVersion()

    def _newest_under(self, folder: str) -> _TableVersion | None:
        entry_names = files.list_entry_names(self.spark, folder)
        if _MANIFEST in entry_names:
            return _TableVersion(
                **json.loads(files.read_text(self.spark, f"{folder}/{_MANIFEST}"))
            )
        version_folders = sorted(
            filter(str.isdecimal, entry_names), key=int, reverse=True
        )
        return next(
            filter(
                None,
                (self._newest_under(f"{folder}/{name}") for name in version_folders),
            ),
            None,
        )

    def _rewritten(self, version: _TableVersion, df: DataFrame) -> _TableVersion:
        return _TableVersion(
            version.number, parts=[self._write(df)], batches=version.batches
        )

    def _without_amendments(self, version: _TableVersion) -> _TableVersion:
        """Materialize pending amendments so they do not apply to rows written later."""
        return (
            self._rewritten(version, self._rows(version))
            if version.amendments
            else version
        )

    def _compact(
        self, folder_names: list[str], merge: Callable[[list[str]], DataFrame]
    ) -> list[str]:
        """Merge the newest folders when over ``max_patches``, skipping older ones larger than all later ones combined."""
        if len(folder_names) <= self.max_patches:
            return folder_names
        sizes = self._sizes(folder_names)
        start = next(
            (
                index
                for index, size in enumerate(sizes[:-1])
                if size <= sum(sizes[index + 1 :])
            ),
            -2,
        )
        return [*folder_names[:start], self._store(merge(folder_names[start:]))]

    def _rows(self, version: _TableVersion) -> DataFrame:
        df = self._base(version.parts)
        if version.patches:
            unchanged_df = df.join(
                self._load(version.patches, self.schema), list(self.key), "left_anti"
            )
            df = (
                self._newest_patches(version.patches)
                .filter("_present")
                .select(df.columns)
                .unionByName(unchanged_df)
            )
        if version.amendments:
            join_key, *update_columns = self.amendable
            updates = self._newest_amendments(version.amendments).select(
                join_key, struct(*update_columns).alias("_new")
            )
            update_exprs = {
                name: nvl2("_new", f"_new.{name}", name) for name in update_columns
            }
            df = (
                salted_join(df, updates, [join_key], "left")
                .withColumns(update_exprs)
                .select(self.schema.names)
            )
        return df

    def _base(self, folder_names: list[str]) -> DataFrame:
        df = self._load(folder_names, self.schema)
        return self._conform(self.combine(df)) if self.combine else df

    def _newest_patches(self, folder_names: list[str]) -> DataFrame:
        patches = self._load(
            folder_names, build_schema(self.schema, _present=BOOLEAN, _patch=INT)
        )
        return (
            patches
            if len(folder_names) == 1
            else last_per_group(patches, self.key, ["_patch", "_present"])
        )

    def _newest_amendments(self, folder_names: list[str]) -> DataFrame:
        amendments = self._load(
            folder_names, build_schema(self.schema, _patch=INT)
        ).select(*self.amendable, "_patch")
        return last_per_group(amendments, self.amendable[:1], ["_patch"])

    def _resolve(self, rows: RowsOrTransform, version: _TableVersion) -> DataFrame:
        return rows(self._rows(version)) if callable(rows) else rows

    def _load(self, folder_names: list[str], schema: StructType) -> DataFrame:
        if not folder_names:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema)
        paths = self._paths(folder_names)
        if not self.partition_by:
            return reader.parquet(*paths)
        # Spark's partition discovery supports only one root path at a time.
        return reduce(
            DataFrame.union,
            (reader.parquet(path).select(schema.names) for path in paths),
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(self.schema.names).to(self.schema)

    def _write(self, df: DataFrame) -> str:
        return self._store(self._conform(df))

    def _store(self, df: DataFrame) -> str:
        folder_name = uuid4().hex
        df.write.partitionBy(*self.partition_by).parquet(*self._paths([folder_name]))
        return folder_name

    def _sizes(self, folder_names: list[str]) -> list[int]:
        return [files.size(self.spark, path) for path in self._paths(folder_names)]

    def _paths(self, folder_names: list[str]) -> list[str]:
        return [f"{self.path}/data/{name}" for name in folder_names]

    def _version_folder(self, number: int) -> str:
        """Return a version's path. Folders nest by hundreds, named by their upper bound, to keep listings small."""
        upper_bounds = (number - number % span + span - 1 for span in (10_000, 100, 1))
        return "/".join(
            [self.path, "versions", *(f"{bound:09d}" for bound in upper_bounds)]
        )
