"""Call the remote service from Spark tasks. No endpoint is built in; the caller supplies the lookup."""

import json
import logging
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from urllib.error import HTTPError
from urllib.parse import quote_plus
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    dense_rank,
    isnotnull,
    sort_array,
    struct,
    timestamp_micros,
    xxhash64,
)
from pyspark.sql.types import StructType

from porchlight.kinds import LookupKind
from porchlight.schemas import INT, LONG, TEXT, TIMESTAMP, build_schema
from porchlight.sources.shipping import ship_package

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CallPolicy:
    """Concurrency, retry and rate limit settings for service calls.

    Attributes:
        workers: Maximum number of concurrent calls.
        max_attempts: Maximum number of calls per key before giving up.
        retry_wait: Seconds before the first retry; None uses the lookup kind's default.
        backoff: Multiplier applied to the delay on each subsequent retry.
        calls_per_second: Rate limit across all workers; None means unlimited.
        keys_per_commit: Approximate number of keys each worker requests between commits. An interrupted run
            repeats at most these keys; the default amounts to a few minutes of calls.
        passes: Number of passes a run makes over unanswered keys, to recover from temporary service overload.
        pass_wait: Seconds between passes.
    """

    workers: int = 15
    max_attempts: int = 3
    retry_wait: float | None = None
    backoff: float = 1.0
    calls_per_second: float | None = None
    keys_per_commit: int = 100
    passes: int = 1
    pass_wait: float = 600.0

    def __post_init__(self) -> None:
        if min(self.workers, self.max_attempts, self.keys_per_commit, self.passes) < 1:
            raise ValueError(
                "workers, max_attempts, keys_per_commit and passes must each be at least 1."
            )


@dataclass(frozen=True)
class HttpLookup:
    """Requests ``base_url`` plus the URL-encoded key. The body determines success, so error pages are returned too."""

    base_url: str
    timeout: float = 30.0

    def url(self, key: str) -> str:
        """Build the request URL for a key, using the same encoding as ``functions.text.request_url``."""
        return self.base_url + quote_plus(key, safe="*").replace("~", "%7E")

    def __call__(self, key: str) -> str:
        try:
            response = urlopen(self.url(key), timeout=self.timeout)
        except HTTPError as error_response:
            response = error_response
        with response:
            return response.read().decode(errors="replace")


@dataclass(frozen=True)
class RecordedLookup:
    """Replays a log: a key's n-th call returns its n-th logged response, and fails once they are exhausted."""

    log: DataFrame

    def attach(self, keys: DataFrame, key: str, calls: int) -> DataFrame:
        """Join each key to its first ``calls`` response bodies, so a task only needs the log rows for its own keys."""
        # Duplicate rows share a dense rank. Spark also applies the rank limit before the shuffle.
        call_rank = dense_rank().over(
            Window.partitionBy(key).orderBy("fetched_at", "response_id")
        )
        first_calls = (
            self.log.where(isnotnull(key))
            .withColumn("turn", call_rank)
            .where(col("turn") <= calls)
        )
        bodies = sort_array(collect_set(struct("turn", "body")))["body"]
        recorded = first_calls.groupBy(key).agg(bodies.alias("recorded"))
        return keys.join(recorded, key, "left").withColumn(
            "recorded", coalesce("recorded", array())
        )


# A lookup function takes a key and returns the response body; raising or returning None is a transport failure. It
# must be idempotent because Spark retries the tasks of a lost executor.
Lookup = Callable[[str], str | None] | RecordedLookup


def answer_schema(kind: LookupKind) -> StructType:
    """Return the output schema of ``call_service``."""
    return build_schema(
        **{kind.key: TEXT}, body=TEXT, attempts=INT, error=TEXT, fetched_at=TIMESTAMP
    )


def build_requests(
    keys: DataFrame, kind: LookupKind, lookup: Lookup, policy: CallPolicy
) -> DataFrame:
    """Build the ``call_service`` input from distinct keys. Call once for all keys, as it may scan an entire log."""
    keys = keys.select(kind.key)
    return (
        lookup.attach(keys, kind.key, policy.max_attempts)
        if isinstance(lookup, RecordedLookup)
        else keys
    )


def call_service(
    requests: DataFrame, kind: LookupKind, lookup: Lookup, policy: CallPolicy
) -> DataFrame:
    """Call the service for any subset of the rows from ``build_requests``, retrying failures.

    Each key gets the accepted ``body`` or the last call's ``error``: ``transport``, ``not_json`` or ``no_items``.
    ``fetched_at`` is when that call completed. Materialize the result, as every action on it repeats the calls.
    """
    fetch = None if isinstance(lookup, RecordedLookup) else lookup
    schema = build_schema(answer_schema(kind)[:-1], micros=LONG)

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        worker = Worker(kind, policy)
        for batch in batches:
            responses = []
            for key, *recorded in batch.itertuples(index=False):
                call = (
                    partial(next, iter(recorded[0]), None)
                    if recorded
                    else partial(fetch, key)
                )
                responses.append((key, *worker.ask(call), time.time_ns() // 1000))
            yield pd.DataFrame(responses, columns=schema.names)

    ship_package(requests.sparkSession)
    responses_df = requests.repartition(policy.workers, xxhash64(kind.key)).mapInPandas(
        fetch_partition, schema
    )
    return responses_df.withColumn(
        "fetched_at", timestamp_micros("micros").cast(TIMESTAMP)
    ).drop("micros")


class Worker:
    """Makes calls sequentially, throttled to its share of the policy's rate limit."""

    def __init__(self, kind: LookupKind, policy: CallPolicy):
        self._kind = kind
        self._policy = policy
        self._spacing = (
            policy.workers / policy.calls_per_second if policy.calls_per_second else 0.0
        )
        self._free_at = time.monotonic()

    def ask(self, call: Callable[[], str | None]) -> tuple[str | None, int, str | None]:
        """Call with retries and return the accepted body, the attempt count, and the last error if all failed."""
        retry_wait = (
            self._kind.retry_wait
            if self._policy.retry_wait is None
            else self._policy.retry_wait
        )
        for attempt in range(1, self._policy.max_attempts + 1):
            body = self._paced(
                call,
                (
                    retry_wait * self._policy.backoff ** (attempt - 2)
                    if attempt > 1
                    else 0.0
                ),
            )
            error = self._fault(body)
            if error is None:
                return body, attempt, None
        return None, attempt, error

    def _paced(self, call: Callable[[], str | None], min_delay: float) -> str | None:
        delay = max(min_delay, self._free_at - time.monotonic())
        if delay > 0:
            time.sleep(delay)
        self._free_at = time.monotonic() + self._spacing
        try:
            return call()
        except Exception as exc:
            _log.warning("A %s lookup failed: %r", self._kind.name, exc)
            return None

    def _fault(self, body: str | None) -> str | None:
        if body is None:
            return "transport"
        try:
            value = json.loads(body, parse_constant=_reject_constant)
        except (ValueError, RecursionError):
            return "not_json"
        for name in self._kind.items_path:
            value = value.get(name) if isinstance(value, dict) else None
        return (
            "no_items"
            if self._kind.needs_items and not isinstance(value, list)
            else None
        )


def _reject_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON.")
