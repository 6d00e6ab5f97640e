"""SparkSession configuration tuned for these jobs. The jobs also run in externally created sessions."""

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# JSON allows duplicate object keys, and the last value is used. Spark only exposes this as a session-level setting.
ALLOW_DUPLICATE_JSON_KEYS = "spark.sql.variant.allowDuplicateKeys"
ROWS_PER_TASK = 500_000

# Hash partitioning is slightly uneven, so leave headroom in each task.
_TASK_FILL_FACTOR = 0.9
_SETTINGS = {
    ALLOW_DUPLICATE_JSON_KEYS: "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    # A job compiles a few hundred stages, which loops and streams reuse. The default codegen cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to spark-submit.

    Local sessions default to one shuffle partition per core, because every streaming state partition writes files in
    every micro-batch.
    """
    builder = SparkSession.builder.appName("porchlight").config(
        map={**_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session on the same SparkContext with SQL config overrides, leaving the caller's session unchanged."""
    isolated_session = spark.newSession()
    for name, value in {**spark.conf.getAll, **settings}.items():
        if spark.conf.isModifiable(name):
            isolated_session.conf.set(name, value)
    return isolated_session


def session_for_row_count(spark: SparkSession, row_count: int) -> SparkSession:
    """Return a session sized to split ``row_count`` rows into partitions of fewer than ``ROWS_PER_TASK`` rows.

    This applies to scans, shuffles and streaming state. By default, Spark targets one task per core and sizes
    partitions by compressed bytes, so the rows sorted per task would grow with the table. If ``spark`` already has
    enough parallelism, it is returned unchanged.
    """
    num_tasks = math.ceil(row_count / (_TASK_FILL_FACTOR * ROWS_PER_TASK))
    num_cores = spark.sparkContext.defaultParallelism
    num_partitions = get_shuffle_partitions(spark)
    if num_tasks <= min(num_cores, num_partitions):
        return spark
    settings = {
        SHUFFLE_PARTITIONS: str(max(num_tasks, num_partitions)),
        "spark.sql.files.minPartitionNum": str(max(num_tasks, num_cores)),
        # At the default of 64 MB, AQE would coalesce shuffle partitions back to millions of rows each.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    }
    return create_isolated_session(spark, settings)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalescing."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def alongside(spark: SparkSession) -> Iterator[Callable[[Callable[[], Any]], None]]:
    """Yield a function that submits actions to a background thread. Actions run in order and are awaited on exit."""
    with ThreadPoolExecutor(1) as pool:
        futures = []
        yield lambda action: futures.append(
            pool.submit(inheritable_thread_target(spark)(action))
        )
        for future in futures:
            future.result()
