"""Rule-based quality filtering as a short-circuit cascade.

A document is kept if no rule rejects it, so rule order affects the cost but not which documents are kept. Each rule's
cost and rejections are profiled on a sample. Rules then run in descending order of rejections per unit cost, each only
on the documents that passed all earlier rules.
"""

import time
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from porchlight.llm.batches import add_batch_columns, aggregate_partitions
from porchlight.llm.text_statistics import TextStatistics
from porchlight.llm.words import ByteClass

_CAPITAL = ByteClass(rb"[A-Z]")
_EXCLAMATION = ByteClass(rb"!")
_DIGIT_OR_PUNCTUATION = ByteClass(rb"[!-@\[-`{-~]")
_MAX_RULES = 63


@dataclass(frozen=True)
class Rule:
    """A named quality check. ``rejects`` returns a boolean mask of the texts that fail it."""

    name: str
    rejects: Callable[[TextStatistics], np.ndarray]


TOO_SHORT = Rule("too_short", lambda stats: stats.n_words < 10)
REPEATED_PASSAGES = Rule(
    "repeated_passages", lambda stats: 100 * stats.n_repeat_words > 20 * stats.n_words
)

RULES = (
    TOO_SHORT,
    REPEATED_PASSAGES,
    Rule("repeated_lines", lambda stats: stats.n_dup_lines > 0.3 * stats.n_lines),
    Rule("small_vocabulary", lambda stats: stats.n_distinct_words**2 < stats.n_words),
    Rule("short_words", lambda stats: stats.n_word_chars < 2 * stats.n_words),
    Rule("long_words", lambda stats: stats.n_word_chars > 15 * stats.n_words),
    Rule("symbols", lambda stats: stats.n_symbols > 0.1 * stats.n_words),
    Rule(
        "few_letters",
        lambda stats: stats.count_bytes(_DIGIT_OR_PUNCTUATION)
        > 0.5 * stats.n_word_chars,
    ),
    Rule(
        "capitals", lambda stats: stats.count_bytes(_CAPITAL) > 0.5 * stats.n_word_chars
    ),
    Rule(
        "exclamations",
        lambda stats: stats.count_bytes(_EXCLAMATION) > 0.3 * stats.n_words,
    ),
    Rule(
        "cut_off_lines",
        lambda stats: stats.count_matches(r"(?m)(\.\.\.|…) *$")
        > 0.5 * (stats.n_lines + 1),
    ),
    Rule(
        "broken_encoding",
        lambda stats: stats.count_matches(r"[\x00-\x08\x{FFFD}]")
        > 0.01 * stats.n_word_chars,
    ),
)


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    sample_size: int = 4000,
    seed: int = 0,
) -> list[Rule]:
    """Order the rules by profiling each on about ``sample_size`` documents sampled from the whole corpus.

    Cost is executor CPU time, so rules with similar efficiency may swap places between runs. Rules that reject nothing
    in the sample come last, cheapest first. An empty corpus leaves the order unchanged.
    """
    if len(rules) > _MAX_RULES:
        raise ValueError(f"A cascade has at most {_MAX_RULES} rules.")
    sample = docs.select("text").sample(
        min(1.0, sample_size / max(1, docs.count())), seed
    )
    metrics = aggregate_partitions(
        sample, partial(_profile_rules, rules), "kind string, key long, amount double"
    )
    totals = {"seconds": {}, "documents": {}}
    for kind, key, amount in (
        metrics.groupBy("kind", "key").agg(F.sum("amount")).collect()
    ):
        totals[kind][key] = amount
    costs = [totals["seconds"].get(rule_idx, 0.0) for rule_idx in range(len(rules))]
    return [
        rules[rule_idx]
        for rule_idx in order_by_rejections_per_cost(costs, totals["documents"])
    ]


def order_by_rejections_per_cost(
    costs: Sequence[float], mask_counts: Mapping[int, float]
) -> list[int]:
    """Order rules greedily by rejections per unit cost, counting only documents that passed the earlier rules.

    ``mask_counts`` maps each bitmask of failed rules to its document count.
    """
    order = []
    pending = sorted(range(len(costs)), key=costs.__getitem__)
    while pending:
        ratios = [
            sum(n for mask, n in mask_counts.items() if mask >> idx & 1)
            / (costs[idx] + 1e-9)
            for idx in pending
        ]
        order.append(pending.pop(ratios.index(max(ratios))))
        mask_counts = {
            mask: n for mask, n in mask_counts.items() if not mask >> order[-1] & 1
        }
    return order


def apply_cascade(
    docs: DataFrame, rules: Sequence[Rule], report: Sequence[str] = ()
) -> DataFrame:
    """Apply the rules in order, adding ``kept`` and ``rejected_by``, the name of the first failed rule.

    ``report`` lists ``TextStatistics`` counts to add for every document, including rejected ones. Null and empty texts
    have zero counts and are therefore too short. Rows are evaluated independently and all are returned; existing
    columns with the added names are overwritten. Long texts are not truncated, and empty input returns no rows.
    """
    added_schema = ", ".join(
        [*(f"{name} long" for name in report), "kept boolean", "rejected_by string"]
    )
    return add_batch_columns(docs, partial(_run_cascade, rules, report), added_schema)


def _profile_rules(
    rules: Sequence[Rule], slices: Iterator[pa.Array]
) -> dict[str, list]:
    totals = Counter()
    for texts in slices:
        masks = np.zeros(len(texts), np.int64)
        for rule_idx, rule in enumerate(rules):
            start_time = time.thread_time()
            masks[rule.rejects(TextStatistics(texts))] |= 1 << rule_idx
            totals["seconds", rule_idx] += time.thread_time() - start_time
        totals.update(("documents", mask) for mask in masks.tolist())
    return {
        "kind": [kind for kind, _ in totals],
        "key": [key for _, key in totals],
        "amount": list(totals.values()),
    }


def _run_cascade(
    rules: Sequence[Rule], report: Sequence[str], texts: pa.Array
) -> dict[str, np.ndarray]:
    stats, active_rows = TextStatistics(texts), np.arange(len(texts))
    counts = {name: getattr(stats, name) for name in report}
    rejected_by = np.full(len(texts), None)
    for rule in rules:
        if len(active_rows) and (failed := rule.rejects(stats)).any():
            rejected_by[active_rows[failed]] = rule.name
            stats, active_rows = stats.subset(~failed), active_rows[~failed]
    return {
        **counts,
        "kept": np.isin(np.arange(len(texts)), active_rows),
        "rejected_by": rejected_by,
    }
