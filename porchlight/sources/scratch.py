"""Scratch storage for intermediate results, kept in the cluster's shared folder to survive executor loss."""

import atexit
import shutil
import tempfile
from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from porchlight.session import is_local
from porchlight.sources import files

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may go without that setting. It gets a new folder, which is removed when the application ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
            )
        folder = tempfile.mkdtemp(prefix="porchlight-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def output_folder(spark: SparkSession, folder: str | None = None) -> str:
    """Return a job's output location: ``folder`` if given, otherwise a new path under the shared folder."""
    return folder or f"{shared_folder(spark)}/porchlight-{uuid4().hex}"


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique temporary path whose contents are deleted when the application exits."""
    return f"{_scratch_root(spark, shared_folder(spark))}/{uuid4().hex}"


def working_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Create a temporary folder scoped to a ``with`` block, for large results that no returned DataFrame reads."""
    return files.passing_folder(spark, _scratch_root(spark, shared_folder(spark)))


@cache
def _scratch_root(spark: SparkSession, parent: str) -> str:
    return files.make_temporary_folder(spark, parent)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so it can be reused without recomputation."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(
    df: DataFrame, partition_by: Sequence[str] = (), within: str | None = None
) -> DataFrame:
    """Materialize as Parquet. Unlike ``checkpoint``, this gives column and partition pruning and accurate size stats.

    Iterative self-joins need accurate sizes because estimates compound with each iteration.
    Data staged ``within`` a working folder is deleted along with that folder.
    """
    path = f"{within}/{uuid4().hex}" if within else scratch_folder(df.sparkSession)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
