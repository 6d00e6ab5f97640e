import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from porchlight.llm import corpus, queries, word_vectors
from porchlight.llm.network import fit_temperature, fit_network
from porchlight.llm.quality_model import fit_quality_model, score_quality
from porchlight.llm.word_vectors import learn_word_vectors
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    collect_by_id,
    generate_text,
    create_texts_df,
)

LABELS_SCHEMA = "doc_id long, label int"


def pooled(spark, vectors, texts):
    rows = vectors.pool(
        create_texts_df(spark, texts).withColumnRenamed("doc_id", "key")
    ).collect()
    return np.array([row.pooled for row in sorted(rows)])


def test_held_out_accuracy_and_calibration(spark, corpus_dir):
    labels = corpus.read_table(spark, corpus_dir, "labels")
    rows = (
        queries.quality_scores(spark, corpus_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    assert len(rows) > 50
    assert np.mean([row.predicted == row.quality for row in rows]) > 0.95
    assert np.mean([(row.score - row.quality) ** 2 for row in rows]) < 0.03


def test_scores_are_independent_of_held_out_labels_and_partitioning(spark, corpus_dir):
    docs, labels = (
        corpus.read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    flipped = when(corpus.is_quality_holdout(), 1 - col("quality")).otherwise(
        col("quality")
    )
    baseline = corpus.with_quality_score(docs, labels).select("doc_id", "score")
    perturbed = corpus.with_quality_score(
        docs.repartition(5), labels.withColumn("quality", flipped)
    ).select("doc_id", "score")
    assert dict(baseline.collect()) == pytest.approx(
        dict(perturbed.collect()), abs=1e-6
    )


def test_words_with_same_context_have_same_vector(spark):
    texts = [
        "the red car",
        "the blue car",
        "a red door",
        "a blue door",
        "we run home",
        "they run fast",
    ]
    vectors = learn_word_vectors(create_texts_df(spark, texts))
    red, blue, run = pooled(spark, vectors, ["red", "blue", "run"])[
        :, : vectors.dimensions
    ]
    assert red @ blue == pytest.approx(1, abs=1e-6)
    assert abs(red @ run) < 0.6


def test_large_vocabulary_has_no_context_collisions(spark):
    vectors = learn_word_vectors(
        create_texts_df(spark, [f"w{i} beside{i % 2}" for i in range(50_000)])
    )
    words = [
        *(f"w{i}" for i in range(0, 50_000, 100)),
        *(f"unseen{i}" for i in range(50)),
    ]
    contexts = pooled(spark, vectors, words)[:, :48]
    assert contexts[:500] @ contexts[0] == pytest.approx(1, abs=1e-6)
    assert not contexts[500:].any()


def test_vectors_are_independent_of_block_and_pass_size(spark, monkeypatch):
    texts = [
        *(generate_text(seed, 200) for seed in range(30)),
        *["up down " * 10_000] * 3,
        "once down",
        *EDGE_CASE_TEXTS,
    ]
    single_pass = pooled(
        spark, learn_word_vectors(create_texts_df(spark, texts)), ["up", "once", *texts]
    )
    assert single_pass[0, :48] @ single_pass[1, :48] == pytest.approx(1, abs=1e-6)
    monkeypatch.setattr(word_vectors, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(word_vectors, "PASS_BYTES", 100_000)
    assert np.array_equal(
        pooled(
            spark,
            learn_word_vectors(create_texts_df(spark, texts)),
            ["up", "once", *texts],
        ),
        single_pass,
    )


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (features[:, 0] * features[:, 1] > 0).astype(float)
    network = fit_network(features[:2000], labels[:2000], hidden=16, steps=2000, seed=0)
    assert (
        np.mean((network.probabilities(features[2000:]) > 0.5) == labels[2000:]) > 0.95
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_handles_edge_case_rows_and_labels(spark):
    # Odd-numbered documents contain synthetic spam.
    texts = [
        generate_text(seed, 40).replace(" ", "$$$ " if seed % 2 else " ")
        for seed in range(80)
    ]
    trailing_spam_text = (
        f"{generate_text(0, 300)} {generate_text(1, 200_000).replace(' ', '$$$ ')}"
    )
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (None, texts[0]),
        (90, trailing_spam_text),
        *enumerate(EDGE_CASE_TEXTS, start=100),
    ]
    docs = spark.createDataFrame(rows, TEXTS_SCHEMA).withColumns(
        {"score": lit("mine"), "label": lit(1)}
    )
    labels = [
        *((seed, 1 - seed % 2) for seed in range(80)),
        (0, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    scored = score_quality(
        docs,
        fit_quality_model(
            docs, spark.createDataFrame(labels, LABELS_SCHEMA), max_examples=70
        ),
    )
    actual = scored.select("doc_id", "score").collect()
    scores = dict(actual)
    assert len(actual) == len(rows) and all(0 <= score <= 1 for _, score in actual)
    assert all((scores[seed] > 0.5) == (seed % 2 == 0) for seed in range(80))
    assert (
        scores[None] == scores[0]
        and scores[100] == scores[101] == scores[102]
        and scores[90] < 0.5
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, score):
    docs = create_texts_df(spark, ["some words", "other words", None])
    actual = collect_by_id(
        score_quality(
            docs, fit_quality_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
        )
    )
    assert {row.score for row in actual.values()} == {score}
