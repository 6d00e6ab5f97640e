import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from porchlight.llm import queries, sql
from porchlight.llm.components import link_to_component_min
from porchlight.llm.near_duplicates import (
    ShingleSimilarity,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    assert_equals_sql,
    collect_by_id,
    connected_components,
    generate_text,
    create_texts_df,
)


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(1, len(words) - width + 1))
        }
        if words
        else set()
    )


def brute_force(texts, width):
    shingle_sets = [shingles(text, width) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    labels = connected_components(
        len(shingle_sets),
        [(i, j) for (i, a), (j, b) in pairs if a and 5 * len(a & b) >= 4 * len(a | b)],
    )
    return {
        doc_id: (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    }


def make_numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def make_adversarial_corpus():
    """Build a corpus of near-threshold duplicates, a transitive chain, texts with a shared passage, and unrelated texts."""
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "two WORDS"]
    for variant in range(150):
        words = make_numbered_words(0, 120).split()
        for pos in rng.sample(range(120), rng.randrange(5)):
            words[pos] = f"edit{variant % 40}"
        texts.append(" ".join(words))
    texts += [
        make_numbered_words(1000 + 8 * step, 1100 + 8 * step) for step in range(40)
    ]
    texts += [
        f"{make_numbered_words(5000, 5024)} {generate_text(seed, 1 + seed % 9)}"
        for seed in range(120)
    ]
    texts += [generate_text(seed, 60) for seed in range(40)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "block_size"), [(4, 16), (5, 256)])
def test_clusters_match_brute_force(spark, width, block_size):
    texts = make_adversarial_corpus()
    actual = find_near_duplicates(
        create_texts_df(spark, texts), ShingleSimilarity(words=width), block_size
    )
    assert {
        doc_id: tuple(row) for doc_id, row in collect_by_id(actual).items()
    } == brute_force(texts, width)


def test_sample_corpus_matches_sql(spark, corpus_dir):
    assert_equals_sql(
        queries.near_duplicate_groups(spark, corpus_dir),
        sql.NEAR_DUPLICATE_GROUPS,
        corpus_dir,
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    long_text = make_numbered_words(0, 60_000)
    rows = [
        (1, make_numbered_words(0, 104)),
        (2, make_numbered_words(0, 84)),
        (3, make_numbered_words(500, 604)),
        (4, make_numbered_words(500, 583)),
        (5, "a repeated row"),
        (5, "a repeated row"),
        (6, None),
        (7, None),
        (None, "a repeated row"),
        (8, long_text),
        (9, f"{long_text} end"),
        (
            10,
            f"{make_numbered_words(0, 30_000)} {make_numbered_words(70_000, 100_000)}",
        ),
    ]
    docs = spark.createDataFrame(rows, TEXTS_SCHEMA).withColumns(
        {name: lit("mine") for name in ("kept", "row", "node")}
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    # Doc 2 shares exactly 80 of doc 1's 100 shingles (at the threshold); doc 4 shares only 79 of doc 3's.
    assert sorted((row.doc_id or 0, row.kept) for row in deduplicated.collect()) == [
        (doc_id, "mine") for doc_id in (0, 1, 3, 4, 5, 6, 7, 8, 10)
    ]


def test_shared_passage_does_not_cause_all_pairs_comparison(spark):
    screened_pairs = spark.sparkContext.accumulator(0)

    class CountingSimilarity(ShingleSimilarity):
        def screen(self, signatures, left, right):
            screened_pairs.add(len(left))
            return super().screen(signatures, left, right)

    texts = [
        f"{make_numbered_words(0, 60)} {make_numbered_words(100 * i, 100 * i + 10)}"
        for i in range(1, 2000)
    ]
    actual = find_near_duplicates(
        create_texts_df(spark, [*texts, f"{texts[7]} more"]),
        CountingSimilarity(),
        block_size=64,
    )
    assert actual.filter("NOT kept").select("doc_id", "component_id").collect() == [
        (1999, 7)
    ]
    # Nearly all of the two million pairs share an LSH band.
    assert screened_pairs.value < 100 * len(texts)


def test_screening_prunes_dissimilar_pairs_and_keeps_pairs_at_threshold():
    similarity = ShingleSimilarity(words=1)
    num_pairs = 400
    texts = [
        make_numbered_words(1000 * pair, 1000 * pair + size)
        for pair in range(num_pairs)
        for size in (100, 80, 50)
    ]
    signatures = similarity.sketch(pa.array(texts))["signature"]
    full_text_indices = np.arange(num_pairs) * 3
    at_threshold = similarity.screen(
        signatures, full_text_indices, full_text_indices + 1
    )
    assert at_threshold.min() >= 0
    assert at_threshold.mean() / similarity.hashes == pytest.approx(0.8, abs=0.01)
    assert at_threshold.std() == pytest.approx(
        (similarity.hashes * 0.8 * 0.2) ** 0.5, rel=0.15
    )
    assert (
        similarity.screen(signatures, full_text_indices, full_text_indices + 2).max()
        < 0
    )


def test_pruning_bounds_match_posterior():
    similarity = ShingleSimilarity(miss_probability=1e-3)
    rates = np.linspace(0, 1, 200_001)

    def compute_duplicate_probability(matches, num_hashes):
        density = rates**matches * (1 - rates) ** (num_hashes - matches)
        return density[rates >= 0.8 + 0.2 / 256].sum() / density.sum()

    for num_hashes, min_matches in similarity.least_matches.items():
        assert (
            compute_duplicate_probability(min_matches - 1, num_hashes)
            < 1e-3
            <= compute_duplicate_probability(min_matches, num_hashes)
        )


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(2).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (99, leaf) for leaf in range(60, 99)
    ]
    actual = dict(
        link_to_component_min(
            spark.createDataFrame(edges, "node long, lower long")
        ).collect()
    )
    assert actual == {
        node: label
        for node, label in enumerate(connected_components(100, edges))
        if node != label
    }
