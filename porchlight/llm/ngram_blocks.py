"""Group documents into token blocks, and represent each block's n-grams as sorted 64-bit keys.

A block holds a few megabytes of text. N-grams are deduplicated within each block, so a frequent n-gram costs no more
to shuffle than any other.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from porchlight.llm.arrays import extend_hash, lengths_to_offsets, splitmix64
from porchlight.llm.batches import slices, fill_nulls_with_empty
from porchlight.llm.packing import delta_encode, pack, unpack
from porchlight.llm.words import split_words
from porchlight.sources.shipping import ship_package

# The lowest three bits of a key store the n-gram order. Key 0 marks an n-gram that would start before its text.
MAX_ORDER = 7

_END_TOKEN = 0


def build_token_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Group documents into blocks with ``doc_ids``, a ``tokens`` count, packed ``content`` and a ``block`` id.

    Each text is tokenized into words, with ASCII letters lowercased, followed by an end token. Materialize the result
    to keep the block ids stable.
    """

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, ["text"], block_bytes):
            words = split_words(fill_nulls_with_empty(batch["text"]), lower=True)
            hashes = words.vocabulary_hashes()
            # Assign codes by descending word frequency so most are small, which halves their packed size.
            frequency_order = np.lexsort((hashes, -np.bincount(words.codes)))
            code_mapping = np.argsort(frequency_order).astype(np.uint32) + 1
            codes = np.insert(code_mapping[words.codes], words.offsets[1:], _END_TOKEN)
            content = pack(
                delta_encode(np.insert(hashes[frequency_order], _END_TOKEN, 1)), codes
            )
            doc_ids = pa.ListArray.from_arrays([0, batch.num_rows], batch["doc_id"])
            yield pa.record_batch(
                {"doc_ids": doc_ids, "tokens": [len(codes)], "content": [content]}
            )

    ship_package(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), "text")
    blocks = texts.mapInArrow(
        tokenize_partition, "doc_ids array<long>, tokens long, content binary"
    )
    return blocks.withColumn("block", monotonically_increasing_id())


def ngram_order(keys: np.ndarray) -> np.ndarray:
    """Extract the n-gram order from each key."""
    return keys.astype(np.uint8) & MAX_ORDER


class BlockNgrams:
    """The n-grams of one block, up to a given order. A text's first token has the end token as its only context.

    Attributes:
        keys: The sorted, distinct n-gram keys of all orders.
        ending_at: For each order, the index in ``keys`` of the n-gram that ends at each token.
        offsets: The start offset of each text's tokens, followed by the total token count.
    """

    def __init__(self, content: bytes, order: int):
        hash_deltas, codes = unpack(content)
        hashes = np.cumsum(hash_deltas)
        self.offsets = np.append(0, np.flatnonzero(codes == _END_TOKEN) + 1)
        keys = [_build_ngram_keys(hashes, 1)]
        token_hashes = hashes[codes]
        ngram_hashes = token_hashes
        is_complete = np.ones(len(codes), bool)
        for length in range(2, order + 1):
            ngram_hashes = extend_hash(np.roll(ngram_hashes, 1), token_hashes)
            keys.append(_build_ngram_keys(ngram_hashes, length) * is_complete)
            is_complete = np.roll(is_complete & (codes != _END_TOKEN), 1)
        order_offsets = lengths_to_offsets([len(order_keys) for order_keys in keys])
        self.keys, key_indices = _unique_with_inverse(np.concatenate(keys))
        self.ending_at = dict(
            enumerate(np.split(key_indices, order_offsets[1:-1]), start=1)
        )
        self.ending_at[1] = self.ending_at[1][codes]

    def occurrences(self) -> np.ndarray:
        """Count the occurrences of each key in the block."""
        counts = sum(
            np.bincount(key_indices, minlength=len(self.keys))
            for key_indices in self.ending_at.values()
        )
        return counts * (self.keys != 0)


def _build_ngram_keys(hashes: np.ndarray, order: int) -> np.ndarray:
    return splitmix64(hashes) & ~np.uint64(MAX_ORDER) | np.uint64(order)


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``np.unique(keys, return_inverse=True)`` using half the memory."""
    sort_indices = np.argsort(keys)
    keys = keys[sort_indices]
    is_first = np.append(True, keys[1:] != keys[:-1])
    inverse = np.empty(len(keys), np.int32)
    inverse[sort_indices] = np.cumsum(is_first, dtype=np.int32) - 1
    return keys[is_first], inverse
