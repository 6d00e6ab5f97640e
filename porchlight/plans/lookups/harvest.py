"""Resumable bulk lookups: responses are committed in batches, and keys that succeeded are not requested again."""

import math
import time
from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from porchlight.kinds import LookupKind
from porchlight.schemas import TEXT, build_schema
from porchlight.sources.scratch import checkpoint, stage
from porchlight.sources.service import (
    CallPolicy,
    Lookup,
    answer_schema,
    call_service,
    build_requests,
)
from porchlight.sources.store import Store
from porchlight.sources.tables import StoredTable


def distinct_keys(df: DataFrame, kind: LookupKind) -> DataFrame:
    """Return the distinct non-null lookup keys, each with its row count as ``rows_served``."""
    return (
        df.filter(isnotnull(kind.key))
        .groupBy(kind.key)
        .agg(count("*").alias("rows_served"))
    )


def fetch_responses(
    df: DataFrame, kind: LookupKind, lookup: Lookup, store: Store, policy: CallPolicy
) -> DataFrame:
    """Look up each distinct key in ``df`` with no successful response stored, and return the results for all its keys.

    Failed keys are retried on each subsequent pass the policy allows. Those that still fail are also written to the
    store's dead-letter table for the lookup kind, and retried on the next run.
    """
    response_table = _answers(store, kind)
    keys = distinct_keys(df, kind).select(kind.key)
    for pass_index in range(policy.passes):
        pass_id = uuid4().hex
        pending = checkpoint(
            keys.join(
                response_table.read().filter("error IS NULL"), kind.key, "left_anti"
            )
        )
        num_batches = math.ceil(
            pending.count() / (policy.workers * policy.keys_per_commit)
        )
        if not num_batches:
            break
        if pass_index:
            time.sleep(policy.pass_wait)
        for batch in _partition_requests(
            build_requests(pending, kind, lookup, policy), kind.key, num_batches
        ):
            response_table.append(
                call_service(batch, kind, lookup, policy).withColumn(
                    "sweep", lit(pass_id)
                )
            )
    # Exclude failures from earlier passes, which have since been retried.
    current = (
        response_table.read()
        .filter(isnull("error") | (col("sweep") == pass_id))
        .drop("sweep")
    )
    store.table(f"{kind.name}_dead_letters", answer_schema(kind)).overwrite(
        current.filter("error IS NOT NULL")
    )
    return current.join(keys, kind.key, "left_semi")


def read_call_log(store: Store, kind: LookupKind) -> DataFrame:
    """Return one row per call attempt in the store, with a ``response_id`` and the time of the call's last attempt."""
    attempts = (
        _answers(store, kind)
        .read()
        .withColumn("attempt", explode(sequence(lit(1), "attempts")))
    )
    return attempts.select(
        kind.key, xxhash64("sweep", "attempt").alias("response_id"), "fetched_at"
    )


def _answers(store: Store, kind: LookupKind) -> StoredTable:
    return store.table(
        f"{kind.name}_answers", build_schema(answer_schema(kind), sweep=TEXT)
    )


def _partition_requests(
    requests: DataFrame, key: str, num_batches: int
) -> Iterator[DataFrame]:
    """Hash-partition the requests into batches. Multiple batches are staged so the requests are computed only once."""
    if num_batches == 1:
        yield requests
        return
    partitioned = requests.withColumn(
        "wave", pmod(F.hash(key), lit(num_batches))
    ).repartition("wave")
    staged = stage(partitioned, partition_by=["wave"])
    for batch_index in range(num_batches):
        yield staged.filter(col("wave") == batch_index).drop("wave")
