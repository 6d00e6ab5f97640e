"""Word vectors by random indexing (Sahlgren, "An introduction to random indexing", 2005), pooled per document.

Every word and every byte has a fixed, sparse random index vector with a few +1 and -1 entries. A word is represented
by two vectors. Its context vector sums the index vectors of adjacent words over all its occurrences in the corpus. Its
spelling vector sums the index vectors of its own bytes, which gives a signal even for rare or out-of-vocabulary words.

Context vectors are stored in a table with one row per word. Texts are pooled in blocks, each of which joins its
distinct words to that table. Large inputs are processed in several passes, with shuffle files cleaned up after each.
This lowers peak disk usage without affecting the results.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id, pmod, xxhash64

from porchlight.llm.arrays import from_byte_buffers, to_byte_buffers, splitmix64
from porchlight.llm.batches import slices, fill_nulls_with_empty
from porchlight.llm.packing import pack, unpack
from porchlight.llm.words import NOT_SPACE, split_words
from porchlight.session import create_isolated_session
from porchlight.sources.scratch import scratch_folder, working_folder
from porchlight.sources.shipping import ship_package

BLOCK_BYTES = 14 * 2**20
PASS_BYTES = 28 * 2**20

_SIGNS = (1, -1, 1, -1)
_WORD_BATCH_SIZE = 4096
_LEARNING_PASSES = 3
_GROUPS_PER_BLOCK = 8
_INTEGER_BYTES = (1, 2, 4, 8)
_CONTEXTS_SCHEMA = "word long, sums binary"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class WordVectors:
    """The context vectors of a corpus. Each process loads only the vectors needed for one block.

    Attributes:
        path: A Parquet table that lasts until the session ends: each ``word`` as a 64-bit hash, and its ``sums``.
            A word that never occurs next to another has no row, and its context vector is zero.
    """

    path: str
    dimensions: int

    @property
    def pooled_width(self) -> int:
        """The length of a text's pooled feature vector."""
        return 2 * self.dimensions + 3

    def pool(
        self,
        texts_df: DataFrame,
        postprocess: Callable[[np.ndarray], np.ndarray] = np.asarray,
        most_passes: int = 6,
    ) -> DataFrame:
        """Return ``key`` and the feature vector ``pooled`` for each row of ``key`` and ``text``.

        The features are the mean context vector, the spelling vector averaged over bytes, the mean cosine similarity
        of adjacent words, the ratio of distinct words and the log word count. All are zero if the text has no words.

        Args:
            postprocess: Transforms the feature matrix (one row per text) before it is written.
            most_passes: The maximum number of passes. More passes use less disk space, but each rereads the texts
                and the context vectors.
        """
        spark = texts_df.sparkSession
        path = scratch_folder(texts_df.sparkSession)
        texts_df = _with_shuffle_cleanup(texts_df.select("key", "text"))
        total_bytes, passes = _estimate_size_and_passes(texts_df, most_passes)
        key_type = texts_df.schema["key"].dataType.simpleString()
        block_schema = f"keys array<{key_type}>, words array<long>, content binary"
        contexts_df = texts_df.sparkSession.read.schema(_CONTEXTS_SCHEMA).parquet(
            self.path
        )
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(total_bytes / passes / (2 * BLOCK_BYTES)),
        )

        def pool_block(block: pa.Table, block_contexts: pa.Table) -> pa.Table:
            features = postprocess(
                self._pool_block(block["content"][0].as_py(), block_contexts)
            )
            pooled = pa.ListArray.from_arrays(
                np.arange(len(features) + 1) * features.shape[1], features.ravel()
            )
            return pa.table({"key": block["keys"][0].values, "pooled": pooled})

        for pass_index in range(passes):
            with working_folder(spark) as work_dir:
                pass_df = texts_df.filter(
                    pmod(xxhash64("key"), passes) == pass_index
                ).coalesce(num_partitions)
                blocks_df = pass_df.mapInArrow(
                    partial(_text_blocks, self.dimensions, BLOCK_BYTES), block_schema
                )
                blocks_df.withColumn(
                    "block", monotonically_increasing_id()
                ).write.parquet(f"{work_dir}/blocks")
                blocks_df = texts_df.sparkSession.read.schema(
                    f"{block_schema}, block long"
                ).parquet(f"{work_dir}/blocks")
                block_words_df = blocks_df.selectExpr(
                    "block AS wanted_by", "posexplode(words) AS (code, word)"
                )
                block_contexts_df = block_words_df.join(
                    contexts_df.hint("shuffle_hash"), "word"
                ).drop("word")
                cogrouped = (
                    blocks_df.drop("words")
                    .groupBy("block")
                    .cogroup(block_contexts_df.groupBy("wanted_by"))
                )
                pooled_df = cogrouped.applyInArrow(
                    pool_block, f"key {key_type}, pooled array<double>"
                )
                pooled_df.write.mode("append").parquet(path)
        return spark.read.schema(pooled_df.schema).parquet(path)

    def _pool_block(self, content: bytes, block_contexts: pa.Table) -> np.ndarray:
        codes, offsets, spelling_vectors = unpack(content)
        dimensions = self.dimensions
        word_counts = np.diff(offsets)
        sums = _decode(block_contexts["sums"].combine_chunks(), dimensions, np.float32)
        sums /= np.maximum(np.sqrt(np.einsum("ij,ij->i", sums, sums)), 1)[:, None]
        context_vectors = np.zeros((codes.max(initial=0) + 1, dimensions), np.float32)
        context_vectors[block_contexts["code"].to_numpy()] = sums
        pooled = np.zeros((len(word_counts), self.pooled_width))
        for text_index in np.flatnonzero(word_counts):
            text_codes = codes[offsets[text_index] : offsets[text_index + 1]]
            for start in range(0, len(text_codes), _WORD_BATCH_SIZE):
                vectors = context_vectors.take(
                    text_codes[start : start + _WORD_BATCH_SIZE + 1], axis=0
                )
                pooled[text_index, :dimensions] += vectors[:_WORD_BATCH_SIZE].sum(
                    axis=0
                )
                pooled[text_index, -3] += np.vdot(vectors[:-1], vectors[1:])
            pooled[text_index, -2] = 1 + np.count_nonzero(np.diff(np.sort(text_codes)))
        pooled /= np.maximum(word_counts, 1)[:, None]
        pooled[:, dimensions:-3] = spelling_vectors.reshape(-1, dimensions)
        pooled[:, -1] = np.log1p(word_counts)
        return pooled


def learn_word_vectors(docs_df: DataFrame, dimensions: int = 48) -> WordVectors:
    """Compute a context vector for every word in the corpus, pre-aggregating each block before the shuffle."""
    path = scratch_folder(docs_df.sparkSession)
    texts_df = _with_shuffle_cleanup(docs_df.select("text"))
    total_bytes, passes = _estimate_size_and_passes(texts_df, _LEARNING_PASSES)
    num_groups = _GROUPS_PER_BLOCK * math.ceil(total_bytes / passes / BLOCK_BYTES)
    texts_df = texts_df.coalesce(
        max(
            docs_df.sparkSession.sparkContext.defaultParallelism,
            math.ceil(total_bytes / BLOCK_BYTES),
        )
    )

    def merge_partial_sums(table: pa.Table) -> pa.Table:
        words, word_indices = np.unique(table["word"].to_numpy(), return_inverse=True)
        sums = np.zeros(len(words) * dimensions, np.int64)
        flat_indices = (word_indices * dimensions)[:, None] + np.arange(dimensions)
        np.add.at(
            sums,
            flat_indices.ravel(),
            _decode(table["sums"].combine_chunks(), dimensions, np.int64).ravel(),
        )
        return _encode(words, sums.reshape(-1, dimensions))

    for pass_index in range(passes):
        sums_df = texts_df.mapInArrow(
            partial(_sum_contexts, dimensions, BLOCK_BYTES, pass_index, passes),
            _CONTEXTS_SCHEMA,
        )
        grouped = sums_df.withColumn(
            "group", pmod(xxhash64("word"), num_groups)
        ).groupBy("group")
        grouped.applyInArrow(merge_partial_sums, _CONTEXTS_SCHEMA).write.parquet(
            path, mode="append", compression="zstd"
        )
    return WordVectors(path, dimensions)


def _with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Return the DataFrame in an isolated session that deletes a query's shuffle files as soon as it finishes."""
    spark = df.sparkSession
    view_name = f"rows_{uuid4().hex}"
    ship_package(spark)
    df.createGlobalTempView(view_name)
    try:
        return create_isolated_session(spark, _SHUFFLE_CLEANUP_CONF).table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _estimate_size_and_passes(texts_df: DataFrame, most_passes: int) -> tuple[int, int]:
    """Return the approximate size of the texts in bytes and the number of passes to process them in."""
    total_bytes = (
        texts_df.selectExpr("sum(coalesce(octet_length(text), 0) + 1L)").first()[0] or 1
    )
    return total_bytes, min(most_passes, math.ceil(total_bytes / PASS_BYTES))


def _index_entries(
    hashes: np.ndarray, dimensions: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the non-zero entries of the index vectors as pairs of a sign and its dimension in each vector."""
    for sign in _SIGNS:
        hashes = splitmix64(hashes)
        yield sign, (hashes % np.uint64(dimensions)).astype(np.int64)


def _byte_vectors(dimensions: int) -> np.ndarray:
    vectors = np.zeros((256, dimensions))
    for sign, dim_indices in _index_entries(np.arange(256), dimensions):
        vectors[np.arange(256), dim_indices] += sign
    return vectors


def _sum_contexts(
    dimensions: int,
    block_bytes: int,
    turn: int,
    passes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each block's partial context sums for the words that hash to pass number ``turn``."""
    for block in slices(batches, ["text"], block_bytes):
        words = split_words(fill_nulls_with_empty(block["text"]))
        hashes = words.vocabulary_hashes()
        in_pass = hashes % np.uint64(passes) == turn
        has_next = words.remaining[:-1] > 1
        left = words.codes[:-1][has_next]
        right = words.codes[1:][has_next]
        row_offsets = (np.cumsum(in_pass) - 1) * dimensions
        sums = np.zeros(np.count_nonzero(in_pass) * dimensions, np.int64)
        for target_codes, context_codes in ((left, right), (right, left)):
            pair_indices = np.flatnonzero(in_pass[target_codes])
            target_offsets = row_offsets[target_codes[pair_indices]]
            neighbours = context_codes[pair_indices]
            for sign, dim_indices in _index_entries(hashes, dimensions):
                np.add.at(sums, target_offsets + dim_indices[neighbours], sign)
        yield from _encode(
            hashes[in_pass].view(np.int64), sums.reshape(-1, dimensions)
        ).to_batches()


def _text_blocks(
    dimensions: int, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block: its keys, vocabulary hashes, and dictionary-encoded texts with spelling vectors."""
    for block in slices(batches, ["text"], block_bytes):
        texts = fill_nulls_with_empty(block["text"])
        words, (data, offsets) = split_words(texts), to_byte_buffers(texts)
        byte_counts = np.zeros((len(texts), 256))
        for text_index in np.flatnonzero(words.per_text):
            byte_counts[text_index] = np.bincount(
                data[offsets[text_index] : offsets[text_index + 1]], minlength=256
            )
        byte_counts *= NOT_SPACE(np.arange(256, dtype=np.uint8))
        spelling_vectors = (
            byte_counts
            @ _byte_vectors(dimensions)
            / np.maximum(byte_counts.sum(axis=1), 1)[:, None]
        )
        list_columns = {
            "keys": block["key"],
            "words": words.vocabulary_hashes().view(np.int64),
        }
        row = {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in list_columns.items()
        }
        yield pa.record_batch(
            {
                **row,
                "content": [pack(words.codes, words.offsets, spelling_vectors.ravel())],
            }
        )


def _encode(words: np.ndarray, sums: np.ndarray) -> pa.Table:
    """Encode each word's sums in the narrowest integer type that fits, dropping words whose sums are all zero."""
    max_abs = np.abs(sums).max(axis=1)
    tables = []
    previous_limit = 0
    for width in _INTEGER_BYTES:
        dtype = np.dtype(f"<i{width}")
        indices = np.flatnonzero(
            (max_abs > previous_limit) & (max_abs <= np.iinfo(dtype).max)
        )
        data = sums[indices].astype(dtype).ravel()
        offsets = np.arange(len(indices) + 1) * width * sums.shape[1]
        tables.append(
            pa.table(
                {
                    "word": words[indices],
                    "sums": from_byte_buffers(data, offsets).cast(pa.binary()),
                }
            )
        )
        previous_limit = np.iinfo(dtype).max
    return pa.concat_tables(tables).combine_chunks()


def _decode(encoded: pa.Array, dimensions: int, kind: type) -> np.ndarray:
    sums = np.zeros((len(encoded), dimensions), kind)
    lengths = np.diff(to_byte_buffers(encoded)[1])
    for width in _INTEGER_BYTES:
        if len(indices := np.flatnonzero(lengths == width * dimensions)):
            sums[indices] = (
                to_byte_buffers(encoded.take(indices))[0]
                .view(f"<i{width}")
                .reshape(-1, dimensions)
            )
    return sums
