import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from porchlight.llm.edit_distance import edit_distance
from porchlight.llm.fingerprints import (
    EditEmbedding,
    add_fingerprints,
    find_edited_copies,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    collect_by_id,
    connected_components,
    generate_text,
    create_texts_df,
)

EMBEDDING = EditEmbedding()


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def add_typos(text, num_edits, rng):
    """Apply random single-character deletions, substitutions and insertions to the text."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "x" + text[pos]]) + text[pos + 1 :]
    return text


def plain_fingerprint(text):
    """Compute a reference fingerprint without vectorisation, advancing each random walk one step at a time."""
    symbols = [*(ord(character) % 255 + 1 for character in text), 0]
    positions, digits, step = [0] * EMBEDDING.walks, [], 0
    while not digits or any(symbols[pos] for pos in positions):
        sample = len(digits) // EMBEDDING.walks
        if step == EMBEDDING._step(sample):
            digits += [
                f"{EMBEDDING._digits(sample + 1)[symbols[pos]]:x}" for pos in positions
            ]
        random_bits = EMBEDDING._coins(step, step + 1)[0]
        positions, step = [
            pos + int(random_bits[symbols[pos]] >> walk & 1)
            for walk, pos in enumerate(positions)
        ], step + 1
    return "".join(digits).encode()


@settings(max_examples=400)
@given(st.text("ab😀", max_size=25), st.text("ab😀", max_size=25), st.integers(0, 30))
def test_edit_distance_matches_reference_levenshtein(left, right, limit):
    distance = levenshtein(left, right)
    assert edit_distance(left, right, limit) == (
        distance if distance <= limit else None
    )


def test_evenly_spaced_edits_are_counted_up_to_limit():
    text = "".join(random.Random(3).choices("abcdefgh", k=1000))
    for num_edits, expected in ((20, 20), (21, None)):
        positions = range(20, 20 + 45 * num_edits, 45)
        assert (
            EMBEDDING.distance(
                text, "".join("x" if i in positions else c for i, c in enumerate(text))
            )
            == expected
        )


@settings(max_examples=400)
@given(st.text("ab", max_size=60), st.integers(0, 6), st.randoms(use_true_random=False))
def test_substring_count_filter_has_no_false_negatives(prefix, num_edits, rng):
    embedding = EditEmbedding(max_edit_share=0.1)
    original = prefix + "a" * 7
    edited = add_typos(original, num_edits, rng)
    distance = levenshtein(original, edited)
    limit = int(0.1 * max(len(original), len(edited)))
    assert embedding.distance(original, edited) == (
        distance if distance <= limit else None
    )


def test_skips_edit_distance_for_dissimilar_repetitive_texts(monkeypatch):
    monkeypatch.setattr(
        "porchlight.llm.fingerprints.edit_distance",
        lambda *_: pytest.fail("not ruled out"),
    )
    assert EMBEDDING.distance("a" * 10_000, "a" * 5000 + "b" * 5000) is None


def test_vectorised_fingerprints_match_reference():
    texts = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        generate_text(0, 20),
        generate_text(1, 600),
    ]
    assert EMBEDDING.fingerprints(texts) == list(map(plain_fingerprint, texts))


def test_fingerprint_is_independent_of_batch_size():
    texts = [generate_text(seed, 5 + 7 * seed) for seed in range(40)]
    assert EMBEDDING.fingerprints(texts) == [
        EMBEDDING.fingerprints([text])[0] for text in texts
    ]


def test_similarity_decreases_with_edit_count():
    rng = random.Random(0)
    texts = [generate_text(seed, 200) for seed in range(60)]
    originals = EMBEDDING.fingerprints(texts)
    variants = (
        EMBEDDING.fingerprints([add_typos(text, num_edits, rng) for text in texts])
        for num_edits in (0, 1, 5, 25, 125)
    )
    means = [
        np.mean(list(map(EMBEDDING.likeness, originals, variant)))
        for variant in variants
    ]
    unrelated_mean = np.mean(list(map(EMBEDDING.likeness, originals, originals[1:])))
    assert means == sorted(means, reverse=True)
    assert means[0] == 1 and means[1] > 0.9 and means[-1] > unrelated_mean

    # Walks over unrelated texts emit the same digit if their characters match or collide on one of the 15 digits.
    char_counts = Counter("".join(texts))
    match_prob = sum(
        (count / char_counts.total()) ** 2 for count in char_counts.values()
    )
    assert unrelated_mean == pytest.approx(match_prob + (1 - match_prob) / 15, abs=0.06)


def test_finds_near_duplicates_without_false_positives(spark):
    rng = random.Random(1)
    originals = [generate_text(seed, 60 + 5 * seed) for seed in range(100)]
    copies = [add_typos(text, 1 + seed % 5, rng) for seed, text in enumerate(originals)]
    over_limit = [
        text[: len(text) * 9 // 10] + "y" * (len(text) // 10) for text in originals
    ]
    actual = collect_by_id(
        find_edited_copies(
            create_texts_df(
                spark, [*originals, *copies, *over_limit, originals[0], None, "", ""]
            )
        )
    )
    assert sum(actual[100 + seed].component_id == seed for seed in range(100)) >= 95
    assert all(
        actual[100 + seed].component_id in (seed, 100 + seed) for seed in range(100)
    )
    assert all(
        actual[doc_id].component_id == doc_id
        for doc_id in (*range(100), *range(200, 300), 301, 302, 303)
    )
    assert actual[300].component_id == 0


def make_long_near_duplicates():
    rng = random.Random(4)
    cases = product((30_000, 100_000), (0.01, 0.018, 0.0195))
    texts = [
        (generate_text(seed, length // 3)[:length], int(edit_rate * length))
        for seed, (length, edit_rate) in enumerate(cases)
    ]
    return [(text, add_typos(text, num_edits, rng)) for text, num_edits in texts]


def test_computes_distance_between_long_text_columns(spark):
    pairs = make_long_near_duplicates()
    actual = add_fingerprints(
        spark.createDataFrame(pairs, "text string, other string"), ["other"]
    ).collect()
    expected = [
        edit_distance(original, edited, len(original) // 50)
        for original, edited in pairs
    ]
    assert all(expected) and [row.other_distance for row in actual] == expected


def test_finds_long_near_duplicates(spark):
    texts = [text for pair in make_long_near_duplicates() for text in pair]
    actual = collect_by_id(find_edited_copies(create_texts_df(spark, texts)))
    assert all(
        actual[doc_id].component_id == doc_id - doc_id % 2
        for doc_id in range(len(texts))
    )


@pytest.mark.parametrize("length", [50, 1000, 30_000])
def test_near_duplicates_with_worst_case_edits_share_lsh_band(length):
    for text in (
        "a" * length,
        "ab" * (length // 2),
        *(generate_text(seed, length)[:length] for seed in range(8)),
    ):
        edited = "".join(
            chr(0x4E00 + i // 50) if i % 50 == 25 else c for i, c in enumerate(text)
        )
        original_bands, edited_bands = EMBEDDING.bands(
            pa.array(EMBEDDING.sketch(pa.array([text, edited]))["signature"])
        )
        assert (
            EMBEDDING.confirm(text, edited) and (original_bands == edited_bands).any()
        )


def test_large_near_duplicate_clusters_match_brute_force(spark):
    rng = random.Random(2)
    texts = sorted(
        {add_typos(generate_text(i % 2, 50), rng.randrange(9), rng) for i in range(90)}
    )
    pairs = combinations(range(len(texts)), 2)
    expected = connected_components(
        len(texts), [(i, j) for i, j in pairs if EMBEDDING.confirm(texts[i], texts[j])]
    )
    actual = collect_by_id(
        find_edited_copies(create_texts_df(spark, texts), block_size=8)
    )
    assert [actual[doc_id].component_id for doc_id in range(len(texts))] == expected
    assert 5 < len(set(expected)) < 50


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 30_000)
    rows = [
        (None, ""),
        ("same", "same"),
        ("same", "same"),
        ("ab", "ac"),
        ("text", None),
        (long_text, long_text[:-9] + "x" + long_text[-9:]),
        (long_text, long_text[: len(long_text) * 4 // 5] + generate_text(1, 6000)),
    ]
    df = spark.createDataFrame(rows, "text string, other string").withColumn(
        "fingerprint", lit(0)
    )
    actual = add_fingerprints(df, ["other"]).collect()
    assert [row.other_distance for row in actual] == [0, 0, 0, None, None, 1, None]
    assert [row.fingerprint == row.other_fingerprint for row in actual[:5]] == [
        True,
        True,
        True,
        False,
        False,
    ]
    assert [row.other_likeness for row in actual[:3]] == [1, 1, 1] and actual[
        4
    ].other_likeness == 0
    assert actual[5].other_likeness > 0.95 > actual[6].other_likeness > 0.7


def test_empty_input_returns_no_rows(spark):
    assert add_fingerprints(spark.createDataFrame([], TEXTS_SCHEMA)).collect() == []
    assert find_edited_copies(spark.createDataFrame([], TEXTS_SCHEMA)).collect() == []
