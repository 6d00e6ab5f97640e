"""Dead letters: lookups that a run required but that never received a valid response."""

from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, nvl2, struct

from porchlight.kinds import LookupKind
from porchlight.sources.tables import StoredTable

_KEY_COLUMNS = ["kind", "lookup_key"]
_METRIC_COLUMNS = ["waiting_rows", "calls", "last_call_at"]


class LookupDemand(NamedTuple):
    """The rows that require one kind of lookup in a run, with that lookup's responses and call history.

    Attributes:
        rows: The rows that require a response, including the lookup key column.
        latest: The latest accepted response for each logged key.
        calls: The key, ``response_id`` and ``fetched_at`` of every call for at least the unanswered keys. May contain
            duplicates.
        weight: The column of ``rows`` holding the number of source rows each row represents. If unset, each row
            counts as one.
    """

    kind: LookupKind
    rows: DataFrame
    latest: DataFrame
    calls: DataFrame
    weight: str | None = None


def dead_letters(
    demands: Sequence[LookupDemand], existing: DataFrame | None = None
) -> DataFrame:
    """Return each required key that has no accepted response, with its waiting row count and call metrics.

    Any ``existing`` dead letters that are neither answered nor required again are carried over unchanged.
    """
    waiting, answered, calls = (
        reduce(DataFrame.unionByName, dfs)
        for dfs in zip(*map(_dead_letter_inputs, demands))
    )
    # Deduplicate calls first: a distinct count below would send the rows of all keys through a second shuffle.
    distinct_calls = calls.groupBy(*_KEY_COLUMNS, "response_id").agg(
        F.max("fetched_at").alias("fetched_at")
    )
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [waiting, answered, distinct_calls],
    )
    metrics = (
        combined.filter("lookup_key IS NOT NULL")
        .groupBy(_KEY_COLUMNS)
        .agg(
            F.sum("waiting").alias("waiting_rows"),
            count("response_id").alias("calls"),
            F.max("fetched_at").alias("last_call_at"),
            bool_or("answered").alias("answered"),
        )
    )
    if existing is not None:
        merge_exprs = {
            name: nvl2("waiting_rows", name, f"earlier.{name}")
            for name in _METRIC_COLUMNS
        }
        metrics = metrics.join(
            existing.select(*_KEY_COLUMNS, struct(*_METRIC_COLUMNS).alias("earlier")),
            _KEY_COLUMNS,
            "full",
        ).withColumns(merge_exprs)
    return metrics.filter("waiting_rows IS NOT NULL AND answered IS NULL").select(
        *_KEY_COLUMNS, *_METRIC_COLUMNS
    )


def _dead_letter_inputs(need: LookupDemand) -> list[DataFrame]:
    """Project the waiting rows, answered keys and calls to the columns needed for aggregation."""
    key_exprs = _key_select_exprs(need.kind)
    return [
        need.rows.selectExpr(*key_exprs, f"bigint({need.weight or 1}) AS waiting"),
        need.latest.filter("response_id IS NOT NULL").selectExpr(
            *key_exprs, "true AS answered"
        ),
        need.calls.selectExpr(*key_exprs, "response_id", "fetched_at"),
    ]


def _key_select_exprs(kind: LookupKind) -> list[str]:
    return [f"'{kind.name}' AS kind", f"{kind.key} AS lookup_key"]


def record_dead_letters(
    table: StoredTable, demands: Sequence[LookupDemand], start_over: bool
) -> StoredTable:
    """Write a run's dead letters. Unless ``start_over`` is set, existing ones are kept until they are answered."""
    if start_over:
        return table.overwrite(dead_letters(demands))
    return table.update(lambda existing: dead_letters(demands, existing))
