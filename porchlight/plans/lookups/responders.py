"""Response sources for jobs: previously recorded logs or live service calls."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from porchlight.kinds import KINDS, PREMISE, LookupKind
from porchlight.operators.joins import broadcast_or_salted_join, fits_broadcast
from porchlight.plans.lookups.harvest import read_call_log, fetch_responses
from porchlight.plans.responses.premises import get_latest_answers
from porchlight.plans.responses.statuses import get_latest_statuses
from porchlight.sources.dataset import Dataset
from porchlight.sources.scratch import checkpoint
from porchlight.sources.service import CallPolicy, Lookup
from porchlight.sources.store import Store


class Responder(Protocol):
    """Provides the lookup responses that a job needs."""

    def prepare(self, kind: LookupKind) -> None:
        """Prefetch responses for a job that will need nearly all keys, before the exact keys are known."""

    def latest(self, kind: LookupKind, df: DataFrame) -> DataFrame:
        """Return the latest search response or status for at least the keys in ``df``, materialized for reuse."""

    def calls(self, kind: LookupKind) -> DataFrame:
        """Return the key, ``response_id`` and ``fetched_at`` of every call for at least the unanswered keys."""


def get_prefetch_tasks(
    responder: Responder, cities: Sequence[str]
) -> list[Callable[[], None]]:
    """Return prefetch tasks to run concurrently with the job. City-filtered runs get none, as they need too few keys."""
    return [] if cities else [partial(responder.prepare, kind) for kind in KINDS]


class LoggedResponder:
    """Serves responses from a dataset's logs without calling the service. Fully parsed logs are cached."""

    def __init__(self, data: Dataset):
        self._data = data
        self._parsed: dict[LookupKind, DataFrame] = {}
        self._unanswered_calls: dict[LookupKind, DataFrame] = {}

    def prepare(self, kind: LookupKind) -> None:
        if kind not in self._parsed:
            self._parsed[kind] = _parse_latest_responses(kind, self._log(kind))

    def latest(self, kind: LookupKind, df: DataFrame) -> DataFrame:
        if kind not in self._parsed:
            keys = checkpoint(df.select(kind.key).distinct())
            # Broadcast a small key set to filter the log before parsing. For a large one, parsing the whole log is
            # cheaper than shuffling the response bodies.
            if fits_broadcast(keys):
                return _parse_latest_responses(
                    kind, self._log(kind).join(broadcast(keys), kind.key, "left_semi")
                )
            self.prepare(kind)
        return self._parsed[kind]

    def calls(self, kind: LookupKind) -> DataFrame:
        if kind not in self._parsed:
            return self._data.calls(kind)
        if kind not in self._unanswered_calls:
            # Few keys go unanswered, so a broadcast semi-join can usually drop nearly all calls without a shuffle.
            unanswered = (
                self._parsed[kind].filter("response_id IS NULL").select(kind.key)
            )
            calls = self._data.calls(kind).select(kind.key, "response_id", "fetched_at")
            self._unanswered_calls[kind] = checkpoint(
                broadcast_or_salted_join(calls, unanswered, [kind.key], "left_semi")
            )
        return self._unanswered_calls[kind]

    def _log(self, kind: LookupKind) -> DataFrame:
        """Return the response log for ``kind``.

        Every search response is parsed. Statuses use the raw log, as usually only each premise's latest body is parsed.
        """
        return self._data.log(kind) if kind is PREMISE else self._data.raw_log(kind)


@dataclass(frozen=True)
class LiveResponder:
    """Calls the service for exactly the keys that are needed.

    Responses are cached in ``store``. Pass the same store to resume a run, or a new store to fetch fresh
    responses.
    """

    premise_lookup: Lookup
    status_lookup: Lookup
    store: Store
    policy: CallPolicy = CallPolicy()

    def prepare(self, kind: LookupKind) -> None:
        """No-op: requests cannot be sent until the keys are known."""

    def latest(self, kind: LookupKind, df: DataFrame) -> DataFrame:
        lookup = self.premise_lookup if kind is PREMISE else self.status_lookup
        results = fetch_responses(df, kind, lookup, self.store, self.policy)
        return _parse_latest_responses(
            kind, results.withColumn("response_id", col("attempts"))
        )

    def calls(self, kind: LookupKind) -> DataFrame:
        return read_call_log(self.store, kind)


def _parse_latest_responses(kind: LookupKind, log: DataFrame) -> DataFrame:
    if kind is PREMISE:
        return checkpoint(get_latest_answers(log))
    return get_latest_statuses(log)
