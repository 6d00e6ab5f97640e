import random
import re

import pytest
from pyspark.sql.functions import lit

from porchlight.llm import queries, sql
from porchlight.llm.license_notices import NOTICES
from porchlight.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    assert_equals_sql,
    collect_by_id,
    generate_text,
    create_texts_df,
)


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())


def brute_force(text, threshold):
    matches, offset = [], 0
    for paragraph in re.split(r"\n[\x20\x09-\x0D]*\n", text or ""):
        words = tokenize(paragraph)
        for template_id, (label, template) in enumerate(NOTICES):
            template_bigrams = set(zip(tokenize(template), tokenize(template)[1:]))
            containment = len(template_bigrams & set(zip(words, words[1:]))) / len(
                template_bigrams
            )
            if containment >= threshold:
                matches.append(
                    (label, template_id, offset, offset + len(words), containment)
                )
        offset += len(words)
    return matches


def make_corrupted_notices():
    """Yield synthetic texts containing license notices with randomly dropped words and inserted separators."""
    rng = random.Random(3)
    for seed in range(200):
        words = " ".join(
            [
                generate_text(seed, 5),
                *(template for _, template in rng.sample(NOTICES, 3)),
            ]
        ).split()
        separators = rng.choices(
            [" ", "\n# ", " x ", "\n \n", "\r\n\r\n"], [60, 8, 3, 1, 1], k=len(words)
        )
        yield "".join(
            word + separator
            for word, separator in zip(words, separators)
            if rng.random() > 0.04
        )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_detected_notices_match_brute_force(spark, threshold):
    texts = [*EDGE_CASE_TEXTS, *make_corrupted_notices()]
    actual = collect_by_id(
        scan_licenses(create_texts_df(spark, texts), threshold=threshold)
    )
    expected = [brute_force(text, threshold) for text in texts]
    assert [
        list(map(tuple, actual[doc_id].notices)) for doc_id in range(len(texts))
    ] == expected
    assert sum(map(len, expected)) > 200


def test_mentions_match_sql(spark, corpus_dir):
    assert_equals_sql(
        queries.license_report(spark, corpus_dir), sql.LICENSE_MENTIONS, corpus_dir
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "ends with the MIT"),
        (2, "License. All rights"),
        (3, "reserved"),
        (None, "MIT-LICENSE, mit license"),
        (None, "MIT-LICENSE, mit license"),
        (4, "x " * 2_000_000 + "All rights reserved."),
    ]
    docs = (
        spark.createDataFrame(rows, TEXTS_SCHEMA)
        .coalesce(1)
        .withColumns({"notices": lit(0), "token": lit(7)})
    )
    actual = (
        scan_licenses(docs)
        .selectExpr("doc_id", "token", "n_words", "mentions.word", "notices.label")
        .collect()
    )
    assert list(map(tuple, actual)) == [
        (1, 7, 4, [], []),
        (2, 7, 3, [], []),
        (3, 7, 1, [], []),
        (None, 7, 4, [0, 2], []),
        (None, 7, 4, [0, 2], []),
        (4, 7, 2_000_003, [], ["all-rights-reserved"]),
    ]


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="at least 2 words"):
        scan_licenses(create_texts_df(spark, ["text"]), templates=[("mit", "MIT")])
