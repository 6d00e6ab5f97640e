import math
import re
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import pandas as pd
import pytest
from pyspark.sql.functions import lit

from porchlight.llm import katz, queries, sql
from porchlight.llm.katz import KatzModel, fit_katz, score_katz
from porchlight.llm.katz_smoothing import RESERVED_MASS, good_turing_discounts
from porchlight.llm.routing import ShardRouter
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    collect_by_id,
    run_duckdb_query,
    generate_text,
    create_texts_df,
)

END_TOKEN = b" "


class ReferenceKatz:
    """Reference implementation of the standard Katz backoff recursion using dictionaries."""

    def __init__(self, texts, order):
        self.order = order
        self.following = defaultdict(Counter)
        for text in texts:
            for context, token in self.events(text):
                for start in range(len(context) + 1):
                    self.following[context[start:]][token] += 1
        count_of_counts = Counter(
            (len(context), n)
            for context, counts in self.following.items()
            for n in counts.values()
        )
        self.losses = [
            good_turing_discounts([count_of_counts[length, n] for n in range(1, 7)])
            for length in range(order)
        ]
        self.weights = {}

    def events(self, text):
        tokens = [
            END_TOKEN,
            *re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()),
            END_TOKEN,
        ]
        return [
            (tuple(tokens[max(0, i - self.order + 1) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, context, token):
        counts = self.following.get(context, Counter())
        if token in counts:
            discount = dict(enumerate(self.losses[len(context)], start=1)).get(
                counts[token], RESERVED_MASS
            )
            return (counts[token] - discount) / counts.total()
        if context not in self.weights:
            leftover_mass = 1 - sum(self.probability(context, seen) for seen in counts)
            lower_order_mass = (
                1 - sum(self.probability(context[1:], seen) for seen in counts)
                if context
                else 1
            )
            self.weights[context] = leftover_mass / lower_order_mass
        return self.weights[context] * (
            self.probability(context[1:], token) if context else 1
        )

    def score(self, text):
        return sum(math.log10(self.probability(*ngram)) for ngram in self.events(text))


TRAINING_TEXTS = [
    *(generate_text(seed, 5 + seed % 70, 2000) for seed in range(200)),
    *["Always the same words"] * 9,
    *EDGE_CASE_TEXTS,
]
HELD_OUT_TEXTS = [
    *(generate_text(seed, 30, 9000) for seed in range(900, 930)),
    "always different",
    "ALWAYS THE same END",
    *EDGE_CASE_TEXTS,
]


def test_reference_model_probabilities_sum_to_one():
    reference = ReferenceKatz(TRAINING_TEXTS, 3)
    tokens = [*reference.following[()], b"unknown"]
    for context in [
        (),
        (END_TOKEN,),
        (b"always",),
        (b"always", b"the"),
        (b"de", b"de"),
        (b"new", b"de"),
        (b"new", b"new"),
    ]:
        assert sum(
            reference.probability(context, token) for token in tokens
        ) == pytest.approx(1, abs=1e-9)


@pytest.mark.parametrize(("order", "fan_out"), [(2, 1024), (3, 3), (4, 1024)])
def test_scores_match_reference_model(spark, tmp_path, monkeypatch, order, fan_out):
    monkeypatch.setattr(katz, "KEYS_PER_SHARD", 1500)
    monkeypatch.setattr(katz, "FAN_OUT", fan_out)
    path = str(tmp_path / "model")
    texts = [*TRAINING_TEXTS[::7], *HELD_OUT_TEXTS]
    fit_katz(
        create_texts_df(spark, TRAINING_TEXTS),
        path,
        order,
        parts=order - 1,
        block_bytes=4000,
    )
    actual = collect_by_id(
        score_katz(
            create_texts_df(spark, texts), KatzModel.load(spark, path), block_bytes=1500
        )
    )
    reference = ReferenceKatz(TRAINING_TEXTS, order)
    assert [actual[doc_id].score for doc_id in range(len(texts))] == pytest.approx(
        list(map(reference.score, texts))
    )


@pytest.mark.parametrize("shards", [1, 1024, 1025, 10**7])
def test_shard_router_respects_fan_out_limit(shards):
    spans = ShardRouter(shards, fan_out=1024).spans
    assert spans[-1] == 1 and all(
        outer <= 1024 * inner for outer, inner in pairwise([shards, *spans])
    )


def test_discounts_sum_to_good_turing_unseen_mass():
    count_of_counts = [2000, 500, 220, 120, 75, 50]
    discounts = good_turing_discounts(count_of_counts)
    assert discounts[0] == pytest.approx(
        1 - (2 * 500 / 2000 - 6 * 50 / 2000) / (1 - 6 * 50 / 2000)
    )
    assert sum(
        discount * num_ngrams
        for discount, num_ngrams in zip(discounts, count_of_counts)
    ) == pytest.approx(count_of_counts[0])
    assert len(good_turing_discounts([100, 20, 5, 0, 0, 0])) == 2
    assert good_turing_discounts([0, 9, 0, 0, 0, 0]) == [0.5]


def test_scores_edge_case_rows_with_small_model(spark, monkeypatch):
    model = fit_katz(create_texts_df(spark, ["a b", "a b", "a c", None]))
    monkeypatch.setattr(katz, "KEYS_PER_SHARD", 20_000)
    monkeypatch.setattr(katz, "FAN_OUT", 2)
    rows = [
        (None, "a b"),
        (None, "a b"),
        (1, None),
        (1, ""),
        (2, "a b " * 100_000 + "z"),
    ]
    docs = spark.createDataFrame(rows, TEXTS_SCHEMA).withColumns(
        {"score": lit("mine"), "block": lit(0)}
    )
    actual = sorted(score_katz(docs, model).collect(), key=lambda row: row.n_tokens)
    assert [row[:3] for row in actual] == [
        (1, 1, 1),
        (1, 1, 1),
        (None, 3, 3),
        (None, 3, 3),
        (2, 200_002, 200_001),
    ]
    reference = ReferenceKatz(["a b", "a b", "a c", None], 2)
    assert [row.score for row in actual[1:]] == pytest.approx(
        [reference.score(rows[i][1]) for i in (2, 0, 1, 4)]
    )


def test_model_fit_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    model = fit_katz(spark.createDataFrame([], TEXTS_SCHEMA))
    assert score_katz(create_texts_df(spark, ["a b"]), model).collect() == [
        (0, 3, 0, 0.0, 0.0)
    ]


def test_baseline_matches_sql_and_model_outperforms_baseline(spark, corpus_dir):
    actual = collect_by_id(queries.language_model_scores(spark, corpus_dir))
    folds = pd.DataFrame(
        {
            "doc_id": list(actual),
            "held_out": [zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in actual],
        }
    )
    columns, expected = run_duckdb_query(sql.UNIGRAM_SCORES, corpus_dir, folds=folds)
    assert len(expected) == len(actual)
    for row in expected:
        assert tuple(actual[row[0]][name] for name in columns) == pytest.approx(row)
    held_out = [row for row in actual.values() if row.held_out]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
