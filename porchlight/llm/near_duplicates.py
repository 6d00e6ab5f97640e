"""Near-duplicate detection using MinHash LSH with sequential Bayesian verification.

Documents that share a signature band are candidates. Their signatures are compared one batch of hashes at a time, and
a pair is pruned as soon as the posterior probability that it meets the threshold falls below the miss probability. The
remaining pairs are verified on their full shingle sets, so there are no false positives (BayesLSH-Lite: Satuluri and
Parthasarathy, "Bayesian locality sensitive hashing for fast similarity search", 2012).
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate
from typing import ClassVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, greatest, lit, struct, to_json

from porchlight.llm.arrays import (
    from_byte_buffers,
    extend_hash,
    to_byte_buffers,
    splitmix64,
    sorted_unique,
)
from porchlight.llm.linking import cluster_duplicates
from porchlight.llm.words import split_words
from porchlight.operators.groups import top_per_group
from porchlight.sources.scratch import stage

_SHINGLE_BATCH_SIZE = 1024
_BYTE_VALUES = 256


@dataclass(frozen=True)
class ShingleSimilarity:
    """Jaccard similarity over sets of word shingles, stored as 64-bit hashes. ASCII letters are lowercased first.

    With the defaults, the probability that a pair shares no band is 2 in 100,000 exactly at the threshold, and
    4 in 100 million at a similarity of 0.85.

    Attributes:
        words: The number of words per shingle. A shorter text is a single shingle.
        band_count: The number of bands.
        band_width: The number of hashes per band, at most 7. One byte of each hash is kept.
        batch: The number of hashes compared before each pruning decision.
        miss_probability: The posterior probability of a true match below which a candidate is pruned.
    """

    words: int = 5
    threshold: float = 0.8
    band_count: int = 36
    band_width: int = 6
    batch: int = 24
    miss_probability: float = 1e-5
    seed: int = 0

    size_per_seat: ClassVar[int] = 2000

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.band_width < 8
            and 0 < self.band_count <= _BYTE_VALUES
        ):
            raise ValueError(
                "Use a threshold in (0, 1], 1 to 7 hashes a band and 1 to 256 bands."
            )

    @property
    def hashes(self) -> int:
        """The number of hashes in a signature."""
        return self.band_count * self.band_width

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """The minimum matches a pair needs to remain a candidate, keyed by the number of hashes compared.

        Under a uniform prior, m matches in n hashes give the match rate the posterior Beta(m + 1, n - m + 1). Its mass
        above a rate p equals the probability of at most m successes in n + 1 trials with success probability p.
        """
        match_rate = self.threshold + (1 - self.threshold) / _BYTE_VALUES
        bounds = {}
        for n in (*range(self.batch, self.hashes, self.batch), self.hashes):
            pmf = (
                math.comb(n + 1, m) * match_rate**m * (1 - match_rate) ** (n + 1 - m)
                for m in range(n)
            )
            bounds[n] = sum(mass < self.miss_probability for mass in accumulate(pmf))
        return bounds

    @cached_property
    def _exact_threshold(self) -> tuple[int, int]:
        return Fraction(str(self.threshold)).as_integer_ratio()

    def contents(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text."""
        words = split_words(texts, lower=True)
        hashes = np.append(
            words.vocabulary_hashes()[words.codes], np.zeros(self.words, np.uint64)
        )
        starts = np.flatnonzero(
            words.remaining
            >= np.repeat(np.minimum(words.per_text, self.words), words.per_text)
        )
        shingles, remaining = np.zeros(len(starts), np.uint64), words.remaining[starts]
        for offset in range(self.words):
            shingles = extend_hash(
                shingles, hashes[offset:][starts] * (remaining > offset)
            )
        return [
            sorted_unique(doc_shingles)
            for doc_shingles in np.split(
                shingles, np.searchsorted(starts, words.offsets[1:-1])
            )
        ]

    def sketch(self, texts: pa.Array) -> dict[str, object]:
        """Compute the size, 128-bit digest and MinHash signature of each text's shingle set."""
        shingle_sets = self.contents(texts)
        multipliers = splitmix64(
            splitmix64(np.array([self.seed])) + np.arange(self.hashes, dtype=np.uint64)
        )
        multipliers = multipliers.astype(np.uint32)[:, None] | 1
        min_hashes = np.full(
            (len(shingle_sets), self.hashes), np.iinfo(np.uint32).max, np.uint32
        )
        for shingles, row in zip(shingle_sets, min_hashes):
            hashes32 = (shingles >> np.uint64(32)).astype(np.uint32) | 1
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                np.minimum(
                    row,
                    (multipliers * hashes32[start : start + _SHINGLE_BATCH_SIZE]).min(
                        axis=1
                    ),
                    out=row,
                )
        signatures = splitmix64(min_hashes.ravel()).astype(np.uint8)
        return {
            "size": [len(shingles) for shingles in shingle_sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            "signature": from_byte_buffers(
                signatures, np.arange(len(shingle_sets) + 1) * self.hashes
            ),
        }

    def bands(self, signatures: pa.Array) -> np.ndarray:
        """Build a bucket key for each band from its bytes and its index."""
        keys = np.zeros((len(signatures), self.band_count, 8), np.uint8)
        keys[:, :, : self.band_width] = to_byte_buffers(signatures)[0].reshape(
            -1, self.band_count, self.band_width
        )
        keys[:, :, -1] = np.arange(self.band_count)
        return keys.view(np.uint64)[:, :, 0]

    def screen(
        self, signatures: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the number of matching hashes for each pair that passes every batch, or -1 for pruned pairs."""
        signature_matrix = to_byte_buffers(signatures)[0].reshape(-1, self.hashes)
        candidates = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        start = 0
        for stop, min_matches in self.least_matches.items():
            matches += (
                signature_matrix[left[candidates], start:stop]
                == signature_matrix[right[candidates], start:stop]
            ).sum(axis=1)
            passed = matches >= min_matches
            candidates = candidates[passed]
            matches = matches[passed]
            start = stop
        scores = np.full(len(left), -1)
        scores[candidates] = matches
        return scores

    def confirm(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether two shingle sets meet the Jaccard threshold, using integer arithmetic."""
        if not len(left) or not len(right):
            return False
        overlap = int(
            np.count_nonzero(
                right.take(np.searchsorted(right, left), mode="clip") == left
            )
        )
        numerator, denominator = self._exact_threshold
        return denominator * overlap >= numerator * (len(left) + len(right) - overlap)

    def features(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle hashes as its features."""
        return self.contents(texts)

    def may_match(
        self,
        length: Column,
        n_features: Column,
        max_overlap: Column,
        min_features: Column,
    ) -> Column:
        """Check whether the Jaccard upper bound (maximum intersection over minimum union) meets the threshold."""
        numerator, denominator = self._exact_threshold
        return denominator * max_overlap >= numerator * (
            n_features + greatest(min_features - max_overlap, lit(0))
        )


def find_near_duplicates(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    block_size: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the lowest id in the document's connected component; the document with that id is ``kept``.
    Null, empty or blank texts have no shingles, so they are never linked and are kept. Rows with a null id are also
    unlinked and kept, with a null component. Rows that share an id are treated as one document. Long texts are not
    truncated, and other columns are ignored. Empty input returns no rows.
    """
    return cluster_duplicates(docs, similarity, block_size).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "component_id",
        "doc_id <=> component_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: ShingleSimilarity = ShingleSimilarity()
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, preserving all input columns regardless of name.

    Rows that share an id are deduplicated to the one with the longest text; ties go to the row that sorts first.
    """
    clusters = find_near_duplicates(docs, similarity).filter("doc_id IS NOT NULL")
    doc_status = clusters.groupBy("doc_id").agg(
        bool_and("kept").alias("kept"), count("*").alias("rows")
    )
    affected_ids = stage(doc_status.filter("NOT kept OR rows > 1"))
    wrapped_docs = docs.select("doc_id", struct("*").alias("row"))
    retained_docs = wrapped_docs.join(
        affected_ids.hint("shuffle_hash"), "doc_id", "left_anti"
    )
    if not (duplicate_ids := affected_ids.filter("kept")).isEmpty():
        longest_first = [F.length("row.text").desc(), col("row.text"), to_json("row")]
        longest_per_id = top_per_group(
            wrapped_docs.join(duplicate_ids, "doc_id", "left_semi"),
            ["doc_id"],
            longest_first,
            1,
        )
        retained_docs = retained_docs.unionByName(longest_per_id.drop("rank"))
    return retained_docs.select("row.*")
