import inspect
from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from porchlight.llm import corpus, queries
from porchlight.llm.pieces import decode_pieces, load_vocabulary
from porchlight.sources.scratch import stage
from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, generate_text

REPORTS = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]


def test_each_stage_applies_expected_transformation(spark, corpus_dir):
    tables = [corpus.read_table(spark, corpus_dir, "documents")]
    for _, apply in corpus_pipeline.STAGES:
        assert tables[-1].dtypes == tables[0].dtypes
        tables.append(stage(apply(spark, tables[-1], corpus_dir)))
    _, filtered, deduplicated, redacted, mixed = (
        [(row.doc_id, row.text) for row in table.collect()] for table in tables[:-1]
    )

    labels = dict(corpus.read_table(spark, corpus_dir, "labels").collect())
    counts_before = Counter(labels.values())
    counts_after = Counter(labels.get(doc_id) for doc_id, _ in filtered)
    assert (
        counts_after[1] > 0.98 * counts_before[1]
        and counts_after[0] < 0.1 * counts_before[0]
    )

    non_blank = [text for _, text in deduplicated if text and text.strip()]
    assert set(deduplicated) < set(filtered) and len(set(non_blank)) == len(
        non_blank
    ) > 0.8 * len(filtered)

    changed = set(redacted) - set(deduplicated)
    assert dict(changed).keys() == {
        doc_id for doc_id, text in deduplicated if 'token = "' in (text or "").lower()
    }
    assert (
        len(redacted) == len(deduplicated)
        and changed
        and all("[SECRET]" in text for _, text in changed)
    )
    assert tables[3].filter("n_chars != length(text)").isEmpty()

    assert (
        set(mixed) < set(redacted)
        and max(Counter(mixed).values()) == corpus.RECIPE.max_epochs
    )
    assert sorted(
        decode_pieces(tables[-1], load_vocabulary()).select("doc_id", "text").collect()
    ) == sorted(mixed)


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, empty_corpus_dir, name, apply):
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(20, generate_text(0, 50), "en", "src0", 0)] * 2 + [
        (None, generate_text(1, 100_000), "xx", "new", 0)
    ]
    conflicting_columns = (
        "score",
        "kept",
        "secrets",
        "domain",
        "epoch",
        "token_ids",
        "row",
    )
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).withColumns(
        dict.fromkeys(conflicting_columns, lit("mine"))
    )
    result = apply(spark, docs, empty_corpus_dir)
    assert name == "sentencepiece" or tuple(result.columns) == corpus.DOCUMENT_COLUMNS
    # Without labels, no rows are rejected. Mixing samples each short non-blank text twice and the long text once.
    assert result.count() == {"near_dedup": 9, "source_mix": 13}.get(name, 10)


@pytest.mark.parametrize("report", [*REPORTS, corpus_pipeline.run])
def test_empty_corpus_returns_no_rows(spark, empty_corpus_dir, report):
    assert report(spark, empty_corpus_dir).collect() == []
