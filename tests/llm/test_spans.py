import random

from pyspark.sql.functions import col, length

from porchlight.llm.spans import uncovered_spans, extract_span_texts

TEXT_SPANS_SCHEMA = "text string, spans array<struct<start: long, end: long>>"


def text_outside_spans(text, spans):
    parts, covered_end = [], 0
    for start, end in sorted(spans):
        if start >= covered_end:
            parts.append(text[covered_end:start])
        covered_end = max(covered_end, end)
    return [*parts, text[covered_end:]]


def test_span_and_gap_texts_match_python_slices(spark):
    rng, rows = random.Random(0), [("", [])]
    for _ in range(300):
        text = "".join(rng.choices("ab é😀\n\x00\ufeff\ufffe", k=rng.randrange(1, 30)))
        rows.append(
            (
                text,
                [
                    sorted(rng.sample(range(len(text) + 1), 2))
                    for _ in range(rng.randrange(5))
                ],
            )
        )
    text, spans = col("text"), col("spans")
    gaps = uncovered_spans(spans["start"], spans["end"], length(text))
    actual = (
        spark.createDataFrame(rows, TEXT_SPANS_SCHEMA)
        .select(extract_span_texts(text, spans), extract_span_texts(text, gaps))
        .collect()
    )
    assert actual == [
        ([text[start:end] for start, end in spans], text_outside_spans(text, spans))
        for text, spans in rows
    ]


def test_nulls_and_empty_spans(spark):
    df = spark.createDataFrame(
        [(None, [(0, 1)]), ("a", None), ("a", [(0, 0), (1, 1)])], TEXT_SPANS_SCHEMA
    )
    actual = df.select(extract_span_texts(col("text"), col("spans"))).collect()
    assert [parts for (parts,) in actual] == [[None], None, ["", ""]]


def test_extracts_many_spans_from_long_text(spark):
    span_count = 300_000
    df = spark.range(span_count, span_count + 1).selectExpr(
        "repeat('é word 😀 ', int(id)) AS text",
        "transform(sequence(0L, id - 1), n -> struct(9 * n + 2 AS start, 9 * n + 8 AS end)) AS spans",
    )
    assert (
        df.select(extract_span_texts(col("text"), col("spans"))).first()[0]
        == ["word 😀"] * span_count
    )
