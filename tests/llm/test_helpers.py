import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from porchlight.llm.batches import add_batch_columns, slices
from porchlight.llm.packing import pack, unpack
from porchlight.llm.words import ALPHANUMERIC, split_words
from tests.llm.support import create_texts_df

TEXT_LISTS = st.lists(
    st.text("aB1 \t\n\x0b\x1c-é😀 ", max_size=12), min_size=1, max_size=6
)


def unpack_word_lists(words):
    flat_words = [
        word.decode() for word in words.vocabulary.take(words.codes).to_pylist()
    ]
    return [
        flat_words[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]


@given(TEXT_LISTS)
def test_split_words_matches_regex(texts):
    sliced = pa.array(["before", *texts, "after"]).slice(1, len(texts))
    assert unpack_word_lists(split_words(sliced)) == [
        re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts
    ]
    lowercased = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.replace("B", "b"))
        for text in texts
    ]
    assert (
        unpack_word_lists(split_words(sliced, ALPHANUMERIC, lower=True)) == lowercased
    )


@given(st.lists(st.none() | st.text(max_size=30), max_size=20), st.integers(1, 50))
def test_slices_contain_each_row_exactly_once(texts, size):
    batches = list(
        slices(
            iter([pa.record_batch({"text": pa.array(texts, pa.string())})]),
            ["text"],
            size,
        )
    )
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert all(batch.num_rows for batch in batches)


def test_packing_round_trip():
    arrays = [
        np.array([0, 2**64 - 1], np.uint64),
        np.zeros(0),
        np.array([True, False]),
        np.linspace(0, 1, 70_000)[::2],
    ]
    for original, unpacked in zip(arrays, unpack(pack(*arrays)), strict=True):
        assert original.dtype == unpacked.dtype and np.array_equal(original, unpacked)


def test_add_batch_columns_replaces_conflicting_columns_and_preserves_others(spark):
    extra_columns = {
        "SIZE": lit("old"),
        "nothing": lit(None),
        "nested": expr("map('a', array(1))"),
        "a b": lit(1),
    }
    docs = create_texts_df(spark, ["abc", None]).withColumns(extra_columns)
    result = add_batch_columns(
        docs,
        lambda texts: {"size": [len(text) for text in texts.to_pylist()]},
        "size long",
    )
    assert sorted(result.collect()) == [
        (0, "abc", None, {"a": [1]}, 1, 3),
        (1, None, None, {"a": [1]}, 1, 0),
    ]
