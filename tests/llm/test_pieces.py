import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceProcessor

from porchlight.llm import pieces, queries
from porchlight.llm.pieces import (
    DEFAULT_MODEL,
    WORD_BOUNDARY_MARKER,
    decode_pieces,
    encode_pieces,
    load_vocabulary,
)
from porchlight.llm.trie import BARRIER, DoubleArrayTrie
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    collect_by_id,
    generate_text,
    create_texts_df,
)

SAMPLES = [
    *EDGE_CASE_TEXTS,
    *(generate_text(seed, 30) for seed in range(20)),
    "The quick brown fox isn't jumping over 13 lazy dogs.",
    "def f(x):\r\n\treturn  x" + " " * 40 + "# done ",
    "Größe, l'été, año, привет, 你好世界, \U00013000ༀ 👩‍👩‍👧",
    "<s> </s> <unk> <0x41>",
    f"a literal {WORD_BOUNDARY_MARKER}marker{WORD_BOUNDARY_MARKER}",
    "a" * 700,
    " ",
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


def reference_viterbi_score(text, scores, fallback_score):
    """Return the best segmentation score by running Viterbi over the whole text with dictionary lookups."""
    best_scores = [0.0]
    for end in range(1, len(text) + 1):
        pieces = ((start, text[start:end]) for start in range(max(0, end - 16), end))
        candidates = [
            best_scores[start] + scores[piece]
            for start, piece in pieces
            if piece in scores
        ]
        best_scores.append(
            max(
                [
                    *candidates,
                    best_scores[-1] + scores.get(text[end - 1], fallback_score),
                ]
            )
        )
    return best_scores[-1]


@given(
    st.sets(
        st.binary(min_size=1, max_size=3) | st.text("ab", min_size=1).map(str.encode)
    ),
    st.text("ab"),
)
def test_trie_search_matches_brute_force(keys, suffix):
    entries = {key: i for i, key in enumerate(keys)}
    text = b"".join(keys) + suffix.encode()
    matches = DoubleArrayTrie.build(entries).matches(np.array([*text, BARRIER]))
    actual = {
        (start, length, value)
        for length, starts, values in matches
        for start, value in zip(starts, values)
    }
    positions = range(len(text))
    assert actual == {
        (pos, len(key), entries[key])
        for key in keys
        for pos in positions
        if text.startswith(key, pos)
    }


def test_segmentation_has_optimal_score(spark, vocabulary):
    byte_ids = set(vocabulary.byte_ids.tolist())
    surfaces = vocabulary.surfaces.to_pylist()
    scores = {
        surfaces[i].decode(): score
        for i, score in enumerate(vocabulary.scores)
        if score < 0
    }
    for doc_id, row in collect_by_id(
        encode_pieces(create_texts_df(spark, SAMPLES), vocabulary)
    ).items():
        fallback_bytes = b"".join(surfaces[i] for i in row.token_ids if i in byte_ids)
        total_score = sum(
            vocabulary.scores[row.token_ids]
        ) + vocabulary.fallback_score * len(fallback_bytes.decode())
        prefixed_text = f" {SAMPLES[doc_id]}" if SAMPLES[doc_id] else ""
        assert total_score == pytest.approx(
            reference_viterbi_score(prefixed_text, scores, vocabulary.fallback_score)
        )
        assert (row.n_tokens, row.n_byte_tokens) == (
            len(row.token_ids),
            len(fallback_bytes),
        )


def test_decoding_matches_original_text_and_sentencepiece(spark, vocabulary):
    encoded = encode_pieces(create_texts_df(spark, SAMPLES), vocabulary)
    decoded = collect_by_id(
        decode_pieces(encoded.withColumn("ids", col("token_ids")), vocabulary)
    )
    reference = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    for doc_id, text in enumerate(SAMPLES):
        assert (
            decoded[doc_id].text
            == reference.decode(decoded[doc_id].ids)
            == (text or "")
        )


@pytest.mark.parametrize("window", [5, 64])
def test_segmentation_is_independent_of_window_size(vocabulary, monkeypatch, window):
    texts = pa.array([text or "" for text in SAMPLES])
    expected = pieces._encode(vocabulary, texts)
    monkeypatch.setattr(pieces, "_WINDOW", window)
    assert all(map(np.array_equal, pieces._encode(vocabulary, texts), expected))


def test_encoding_long_whitespace_does_not_materialise_full_lattice(
    vocabulary, monkeypatch
):
    monkeypatch.setattr(pieces, "_WINDOW", 256)
    length = 20_000
    tracemalloc.start()
    try:
        pieces._encode(vocabulary, pa.array([" " * length]))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 100 * length


def test_decodes_edge_case_token_ids(spark, vocabulary):
    letter_id, invalid_utf8_id = (
        int(vocabulary.byte_ids[value]) for value in (ord("A"), 0xFF)
    )
    id_lists = [
        None,
        [],
        [1, letter_id, None, -5, 10**6, 2],
        [invalid_utf8_id, letter_id],
        [letter_id, 0],
    ]
    df = spark.createDataFrame(
        [(ids, 0) for ids in id_lists], "token_ids array<int>, text int"
    )
    assert [row.text for row in decode_pieces(df, vocabulary).collect()] == [
        "",
        "",
        "A",
        "�A",
        "A ⁇ ",
    ]


def test_handles_edge_case_rows(spark, vocabulary):
    rows = [
        (None, "twice"),
        (None, "twice"),
        *enumerate([None, generate_text(0, 500_000), "汉字" * 100_000, "ab" * 10_000]),
    ]
    docs = spark.createDataFrame(rows, TEXTS_SCHEMA).withColumn("n_tokens", lit("mine"))
    actual = (
        encode_pieces(docs, vocabulary, verify=True)
        .selectExpr("doc_id", "n_tokens > 0", "round_trip")
        .collect()
    )
    assert actual == [(doc_id, text is not None, True) for doc_id, text in rows]


def test_sample_corpus_round_trips(spark, corpus_dir):
    assert queries.piece_encoding(spark, corpus_dir).groupBy(
        "round_trip"
    ).count().collect() == [(True, 1014)]
