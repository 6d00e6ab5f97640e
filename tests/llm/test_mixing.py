import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr, lit

from porchlight.llm import corpus, queries
from porchlight.llm.mixing import MixLevel, MixRecipe, allocate_budgets, mix_corpus
from porchlight.operators import joins
from tests.llm.support import assert_runs_in_the_jvm

DOCS_SCHEMA = "doc_id long, text string, lang string, source string"


def collect_budgets(spark, token_counts, recipe):
    rows = [(list(path), count) for path, count in token_counts.items()]
    leaf_budgets = allocate_budgets(
        spark.createDataFrame(rows, "path array<string>, supply long"), recipe
    )
    return {tuple(row.path): row.budget for row in leaf_budgets.collect()}


def reference_allocation(total_budget, capacities, levels, depth=0):
    """Recursively allocate the budget by weight, capping children at capacity and redistributing the excess."""
    if depth == len(levels):
        return dict.fromkeys(capacities, total_budget)
    children = defaultdict(dict)
    for path, capacity in capacities.items():
        children[path[depth]][path] = capacity
    weights, allocated = {
        name: levels[depth].weights.get(name, 1) for name in children
    }, {}
    while len(allocated) < len(children):
        rate = (total_budget - sum(allocated.values())) / sum(
            weights[name] for name in children if name not in allocated
        )
        targets = {
            name: rate * weights[name] for name in children if name not in allocated
        }
        allocated |= {
            name: limit
            for name in targets
            if (limit := sum(children[name].values())) < targets[name]
        } or targets
    subtrees = (
        reference_allocation(allocated[name], children[name], levels, depth + 1)
        for name in children
    )
    return {path: budget for subtree in subtrees for path, budget in subtree.items()}


@pytest.mark.parametrize(
    ("sibling_supply", "expected"),
    [(1000, [10, 240, 250, 500]), (40, [10, 40, 450, 500])],
    ids=["sibling", "cousin"],
)
def test_unused_budget_is_redistributed_within_nearest_subtree(
    spark, sibling_supply, expected
):
    paths = [
        ("web", "en", "a"),
        ("web", "en", "b"),
        ("web", "de", "a"),
        ("books", "en", "c"),
    ]
    recipe = MixRecipe(
        [MixLevel("domain"), MixLevel("lang"), MixLevel("source")],
        tokens=1000,
        max_epochs=1,
    )
    actual = collect_budgets(
        spark, dict(zip(paths, [10, sibling_supply, 1000, 1000])), recipe
    )
    assert [actual[path] for path in paths] == expected


@pytest.mark.parametrize("share", [0.0, 0.4, 1.7, 5.0])
def test_budgets_match_reference_allocation(spark, share):
    rng = random.Random(0)
    token_counts = {
        tuple(rng.choices(["a", "b", "c", None], k=3)): int(10 ** rng.uniform(0, 5))
        for _ in range(60)
    }
    levels = [MixLevel("x", {"a": 5, "b": 0.1}), MixLevel("y", {"c": 3}), MixLevel("z")]
    actual = collect_budgets(spark, token_counts, MixRecipe(levels, share=share))
    total = round(min(share, 2) * sum(token_counts.values()))
    assert sum(actual.values()) == total
    assert actual == pytest.approx(
        reference_allocation(
            total, {path: 2 * n for path, n in token_counts.items()}, levels
        ),
        abs=3,
    )


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_each_leaf_fills_budget_in_epoch_and_hash_order(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    sources = rng.choices(["hot", "middle", "scarce"], [80, 16, 4], k=500)
    rows = [
        (doc_id, "w " * rng.randint(1, 40), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    docs = spark.createDataFrame(rows, DOCS_SCHEMA).repartition(3)
    recipe = MixRecipe(
        [MixLevel("lang"), MixLevel("source")], share=0.7, max_epochs=3, seed=5
    )

    doc_lengths = {doc_id: len(text.split()) for doc_id, text, _, _ in rows}
    token_counts = Counter()
    for doc_id, source in enumerate(sources):
        token_counts["en", source] += doc_lengths[doc_id]
    epochs = docs.selectExpr("doc_id", "explode(sequence(0L, 2L)) AS epoch")
    remaining_budgets = collect_budgets(spark, token_counts, recipe)
    expected = []
    for doc_id, epoch in epochs.orderBy(
        "epoch", expr("shiftrightunsigned(xxhash64(5, epoch, doc_id), 1)")
    ).collect():
        if remaining_budgets["en", sources[doc_id]] > 0:
            remaining_budgets["en", sources[doc_id]] -= doc_lengths[doc_id]
            expected.append((doc_id, epoch, doc_lengths[doc_id]))

    mixed = mix_corpus(docs, recipe)
    assert_runs_in_the_jvm(mixed)
    assert sorted(mixed.select("doc_id", "epoch", "n_tokens").collect()) == sorted(
        expected
    )
    assert {(sources[doc_id], epoch) for doc_id, epoch, _ in expected} >= {
        ("middle", 1),
        ("scarce", 2),
    }


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "en", "a"),
        (2, " ", "en", "empty"),
        (3, "twice", None, None),
        (3, "twice", None, None),
        (None, "no id", "en", "a"),
        (4, "w " * 500_000, "en", "a"),
        (5, "shut out", "xx", "a"),
    ]
    docs = spark.createDataFrame(rows, DOCS_SCHEMA).withColumns(
        {name: lit("mine") for name in ("epoch", "path", "row")}
    )
    mixed = mix_corpus(
        docs,
        MixRecipe(
            [MixLevel("lang", {"xx": 0}), MixLevel("source")], share=9, max_epochs=1
        ),
    )
    assert Counter(
        map(tuple, mixed.select("doc_id", "epoch", "n_tokens", "path", "row").collect())
    ) == {
        (3, 0, 1, "mine", "mine"): 2,
        (None, 0, 2, "mine", "mine"): 1,
        (4, 0, 500_000, "mine", "mine"): 1,
    }


def test_sample_corpus_mix_matches_domain_weights(spark, corpus_dir):
    token_counts = dict(
        queries.source_mix(spark, corpus_dir)
        .groupBy("domain")
        .sum("n_tokens")
        .collect()
    )
    proportions = {
        domain: count / sum(token_counts.values())
        for domain, count in token_counts.items()
    }
    assert proportions == pytest.approx(corpus.RECIPE.levels[0].weights, abs=0.03)
