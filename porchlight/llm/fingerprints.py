"""Text fingerprints whose Hamming distance approximates edit distance.

At each step, a random walk emits the current character, then stays or advances based on a random bit that depends only
on the step and that character. All texts use the same random bits. After an insertion or deletion, two walks diverge
until they realign, and then emit the same output (Chakraborty, Goldenberg and Koucký, "Streaming
algorithms for embedding and computing edit distance in the low distance regime", 2016).

A fingerprint samples the output of several walks at fixed steps. Each sample is a four-bit hash, stored as a hex digit
that is 0 once the walk has passed the end of the text. The sampling interval grows geometrically, so a fingerprint
covers the whole text in logarithmic space. Locality-sensitive hashing (LSH) over bands of digits generates candidate
pairs, which are verified by exact edit distance.

Walk divergence is quadratic in the number of edits, so these bands have low recall on long near-duplicates. The search
therefore also uses MinHash bands of character n-grams. The allowed edits change at most a third of the n-grams,
regardless of text length or edit position, so near-duplicates have a Jaccard similarity of at least 0.5.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, cached_property, partial, reduce
from typing import ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil

from porchlight.llm.arrays import (
    extend_hash,
    lengths_to_offsets,
    splitmix64,
    intersection_size,
    sorted_unique,
)
from porchlight.llm.batches import add_batch_columns
from porchlight.llm.edit_distance import code_points, edit_distance
from porchlight.llm.linking import cluster_duplicates

_HEX_DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)
_ALPHABET_SIZE = 256
_PADDING_SYMBOL = 0
_STEP_BATCH_SIZE = 256
# Up to this many walks, a scalar loop is faster than vectorized operations.
_SMALL_WALK_BATCH_THRESHOLD = 64
_MAX_GRAM_LENGTH = 16
# Near-duplicates share no band with probability at most (1 - 2**-4) ** 180, which is below 1 in 100,000.
_GRAM_BANDS = 180
_GRAM_BAND_WIDTH = 4
_GRAM_KEY_BYTES = 8 * _GRAM_BANDS
_GRAM_BATCH_SIZE = 256
# Walks in a slice advance in lockstep, so the longest text sets the step count. Large slices amortize that cost.
_SLICE_SIZE = 48 * 2**20


@dataclass(frozen=True)
class EditEmbedding:
    """A random-walk embedding of edit distance. Fingerprints are comparable only if built with the same settings.

    The false negative rate of a near-duplicate search is below 1 in 100,000, regardless of text length or settings.

    Attributes:
        walks: The number of independent walks, at most 8.
        samples: The number of samples taken each time the step count doubles.
        band_count: The number of LSH bands per fingerprint.
        band_width: The number of digits per band, at most 16.
        max_edit_share: The maximum edit distance between near-duplicates, as a fraction of the longer text's length.
    """

    walks: int = 4
    samples: int = 16
    band_count: int = 48
    band_width: int = 12
    max_edit_share: float = 0.02
    seed: int = 0

    size_per_seat: ClassVar[int] = 12_000

    def __post_init__(self) -> None:
        if not (
            0 < self.walks <= 8
            and 0 < self.band_width <= 16
            and min(self.samples, self.band_count) > 0
        ):
            raise ValueError(
                "Use 1 to 8 walks, 1 to 16 digits a band, and at least one sample and band."
            )
        if not 0 < self.max_edit_share <= 0.25:
            raise ValueError(
                "The share of edits must be above 0 and at most a quarter."
            )

    def fingerprints(self, texts: Sequence[str]) -> list[bytes]:
        """Compute fingerprints for a batch of texts. An empty text yields one zero digit per walk."""
        offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        symbols = np.full(offsets[-1], _PADDING_SYMBOL, np.uint8)
        for start, text in zip(offsets.tolist(), texts):
            symbols[start : start + len(text)] = (
                code_points(text) % (_ALPHABET_SIZE - 1) + 1
            )
        walk_ids = np.arange(len(texts) * self.walks)
        positions = np.repeat(offsets[:-1], self.walks)
        rows = []
        while len(walk_ids):
            rows.append(np.zeros(len(texts) * self.walks, np.uint8))
            rows[-1][walk_ids] = self._digits(len(rows))[symbols[positions]]
            start_step = self._step(len(rows) - 1)
            end_step = self._step(len(rows))
            for step in range(start_step, end_step, _STEP_BATCH_SIZE):
                active = symbols[positions] != _PADDING_SYMBOL
                walk_ids = walk_ids[active]
                positions = positions[active]
                bitmasks = (1 << walk_ids % self.walks).astype(np.uint8)
                _advance_walks(
                    symbols,
                    positions,
                    bitmasks,
                    self._coins(step, min(end_step, step + _STEP_BATCH_SIZE)),
                )
        digits = np.reshape(rows, (len(rows), len(texts), self.walks)).swapaxes(0, 1)
        lengths = np.maximum(digits.any(axis=2).sum(axis=1), 1)
        return [
            _HEX_DIGITS[text_digits[:length]].tobytes()
            for text_digits, length in zip(digits, lengths)
        ]

    def likeness(self, left: bytes, right: bytes) -> float:
        """Estimate the fraction of steps at which two texts' walks agree, excluding steps after both have ended."""
        if left == right:
            return 1.0
        width = max(len(left), len(right))
        left_digits, right_digits = (
            np.frombuffer(digits.ljust(width, b"0"), np.uint8)
            for digits in (left, right)
        )
        weights = self._weights(width) * (
            np.maximum(left_digits, right_digits) != _HEX_DIGITS[0]
        )
        return float(weights @ (left_digits == right_digits) / weights.sum())

    def band_keys(self, fingerprint: bytes) -> np.ndarray:
        """Return a fingerprint's LSH bucket keys at two adjacent scales, so texts of similar length share a scale."""
        digits = np.searchsorted(
            _HEX_DIGITS, np.frombuffer(fingerprint + b"0", np.uint8)
        ).astype(np.uint64)
        indices, salts = self._band_layout(
            len(fingerprint) // (self.walks * self.samples)
        )
        return (
            digits.take(indices, mode="clip")
            @ 16 ** np.arange(self.band_width, dtype=np.uint64)
            ^ salts
        )

    def distance(self, left: str, right: str) -> int | None:
        """Return the exact edit distance if the texts are near-duplicates, otherwise None."""
        max_edits = int(self.max_edit_share * max(len(left), len(right)))
        if abs(len(left) - len(right)) > max_edits:
            return None
        # An n-gram count filter rejects most dissimilar pairs in linear time.
        left_ngrams = np.sort(self._substrings(left))
        right_ngrams = np.sort(self._substrings(right))
        n_unmatched = max(len(left_ngrams), len(right_ngrams)) - intersection_size(
            left_ngrams, right_ngrams
        )
        return (
            edit_distance(left, right, max_edits)
            if n_unmatched <= self._gram_length * max_edits
            else None
        )

    def sketch(self, texts: pa.Array) -> dict[str, object]:
        """Return each text's length, 128-bit digest and signature (MinHash band keys followed by the fingerprint)."""
        strings = self.contents(texts)
        digests = [xxhash.xxh3_128_digest(text.encode()) for text in strings]
        signatures = [
            self._gram_keys(text).tobytes() + fp
            for text, fp in zip(strings, self.fingerprints(strings))
        ]
        return {
            "size": pc.utf8_length(texts),
            "digest": digests,
            "signature": signatures,
        }

    def bands(self, signatures: pa.Array) -> np.ndarray:
        """Return each text's MinHash band keys followed by the ``band_keys`` of its fingerprint."""
        parts = (
            (sig[:_GRAM_KEY_BYTES], sig[_GRAM_KEY_BYTES:])
            for sig in signatures.to_pylist()
        )
        return np.stack(
            [
                np.append(np.frombuffer(keys, "<u8"), self.band_keys(digits))
                for keys, digits in parts
            ]
        )

    def screen(
        self, signatures: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Score candidate pairs so that the most similar are verified first. No pair is filtered out."""
        fingerprints = [sig[_GRAM_KEY_BYTES:] for sig in signatures.to_pylist()]
        return np.array(
            [
                self.likeness(fingerprints[i], fingerprints[j])
                for i, j in zip(left, right)
            ]
        )

    def contents(self, texts: pa.Array) -> list[str]:
        """Return the texts as Python strings."""
        return texts.to_pylist()

    def confirm(self, left: str, right: str) -> bool:
        """Return whether two texts are near-duplicates."""
        return self.distance(left, right) is not None

    def features(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct n-gram hashes, with n chosen so allowed edits change at most about a third."""
        return [sorted_unique(self._substrings(text)) for text in self.contents(texts)]

    def may_match(
        self,
        length: Column,
        n_features: Column,
        max_shared: Column,
        min_features: Column,
    ) -> Column:
        """Build a count filter predicate, using the fact that each edit changes at most n of the n-grams."""
        max_edits = ceil(length * self.max_edit_share / (1 - self.max_edit_share))
        return n_features - max_shared <= self._gram_length * max_edits

    @property
    def _gram_length(self) -> int:
        return min(_MAX_GRAM_LENGTH, int(1 / (3 * self.max_edit_share)))

    def _substrings(self, text: str) -> np.ndarray:
        """Hash the n-gram at each position by combining the hashes of two shorter n-grams that cover it."""
        ngrams = code_points(text).astype(np.uint64)
        length = 1
        while shift := min(length, self._gram_length - length):
            ngrams = extend_hash(ngrams[:-shift], ngrams[shift:])
            length = length + shift
        return ngrams

    def _gram_keys(self, text: str) -> np.ndarray:
        """Compute MinHash band keys. Padding and numbering repeats give short or repetitive texts enough n-grams."""
        padding = "\0" * (self._gram_length - 1)
        ngrams = np.sort(self._substrings(padding + text + padding))
        repeat_indices = (
            np.arange(len(ngrams)) - np.searchsorted(ngrams, ngrams)
        ).astype(np.uint64)
        hashes = (
            splitmix64(extend_hash(ngrams, repeat_indices)).astype(np.uint32)[:, None]
            | 1
        )
        minhash = np.full(len(self._factors), np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(hashes), _GRAM_BATCH_SIZE):
            np.minimum(
                minhash,
                (hashes[start : start + _GRAM_BATCH_SIZE] * self._factors).min(axis=0),
                out=minhash,
            )
        return reduce(
            extend_hash, splitmix64(minhash).reshape(_GRAM_BAND_WIDTH, _GRAM_BANDS)
        ).astype("<u8")

    @cached_property
    def _factors(self) -> np.ndarray:
        return (
            splitmix64(self._random(3, 0, _GRAM_BANDS * _GRAM_BAND_WIDTH)).astype(
                np.uint32
            )
            | 1
        )

    def _step(self, sample: int) -> int:
        """Return the step at which a sample is taken. The sampling interval doubles every ``samples`` samples."""
        doublings, remainder = divmod(sample, self.samples)
        return ((self.samples + remainder) << doublings) - self.samples

    def _random(self, stream_id: int, start: int, stop: int) -> np.ndarray:
        return splitmix64(
            splitmix64(np.array([4 * self.seed + stream_id]))
            + np.arange(start, stop, dtype=np.uint64)
        )

    def _coins(self, start: int, stop: int) -> np.ndarray:
        """Return a byte per step and symbol, with one random bit per walk. Walks never advance on padding."""
        words = _ALPHABET_SIZE // 8
        bits = (
            self._random(0, start * words, stop * words)
            .astype("<u8")
            .view(np.uint8)
            .reshape(-1, _ALPHABET_SIZE)
        )
        bits[:, _PADDING_SYMBOL] = 0
        return bits

    def _digits(self, sample: int) -> np.ndarray:
        digits = (
            self._random(1, sample * _ALPHABET_SIZE, (sample + 1) * _ALPHABET_SIZE)
            % np.uint64(len(_HEX_DIGITS) - 1)
            + 1
        )
        digits[_PADDING_SYMBOL] = 0
        return digits

    @cache
    def _weights(self, width: int) -> np.ndarray:
        """Return the number of steps that each digit represents."""
        return 2.0 ** (np.arange(width) // (self.walks * self.samples))

    @cache
    def _band_layout(self, doublings: int) -> tuple[np.ndarray, np.ndarray]:
        """Return digit indices and salts. Each band samples one walk without replacement, weighted by step count."""
        indices, salts = [], []
        for scale in (doublings, doublings + 1):
            n_rows = max(self.band_width, (2 * scale - 1) * self.samples // 2)
            uniform = (
                self._random(2, 0, self.band_count * n_rows).reshape(-1, n_rows) + 1.0
            ) / 2**64
            order = np.argsort(
                -np.log(uniform) / self._weights(n_rows * self.walks)[:: self.walks],
                kind="stable",
            )
            indices.append(
                order[:, : self.band_width] * self.walks
                + np.arange(self.band_count)[:, None] % self.walks
            )
            salts.append(
                self._random(3, scale * self.band_count, (scale + 1) * self.band_count)
            )
        return np.concatenate(indices), np.concatenate(salts)


def add_fingerprints(
    df: DataFrame,
    compare_cols: Sequence[str] = (),
    embedding: EditEmbedding = EditEmbedding(),
) -> DataFrame:
    """Replace ``text`` with its ``fingerprint``, and each column in ``compare_cols`` with its comparison to ``text``.

    Each compared column NAME yields ``NAME_fingerprint``; ``NAME_likeness``, a similarity from 0 to 1 (about 0.1 for
    unrelated prose); and ``NAME_distance``, the exact edit distance for near-duplicates and null otherwise.

    Identical texts have identical fingerprints and a similarity of 1. Null text is treated as empty, and long text is
    not truncated. All rows are preserved, including duplicates, and existing columns with the output names are
    overwritten. Empty input returns no rows.
    """
    fields = (
        f"`{name}_fingerprint` string, `{name}_likeness` double, `{name}_distance` long"
        for name in compare_cols
    )
    schema = ", ".join(["fingerprint string", *fields])
    batch_fn = partial(_fingerprint_and_compare, embedding, compare_cols)
    return add_batch_columns(
        df,
        batch_fn,
        schema,
        ["text", *compare_cols],
        keep_inputs=False,
        slice_size=_SLICE_SIZE,
    )


def find_edited_copies(
    docs: DataFrame, embedding: EditEmbedding = EditEmbedding(), block_size: int = 256
) -> DataFrame:
    """Cluster near-duplicates by edit distance, returning ``doc_id``, ``n_chars`` and ``component_id`` per input row.

    ``component_id`` is the minimum id in the document's connected component. Rows with null or empty text, or a null
    id, are never linked. Rows that share an id are treated as one document. Long text is not truncated, and other
    columns are ignored. Empty input returns no rows.
    """
    return cluster_duplicates(docs, embedding, block_size).withColumnRenamed(
        "size", "n_chars"
    )


def _advance_walks(
    symbols: np.ndarray,
    positions: np.ndarray,
    bitmasks: np.ndarray,
    random_bits: np.ndarray,
) -> None:
    """Update ``positions`` in place, running one step per row of ``random_bits``. Each walk reads its own bit."""
    if len(positions) > _SMALL_WALK_BATCH_THRESHOLD:
        for step_bits in random_bits:
            positions += (step_bits.take(symbols.take(positions)) & bitmasks).astype(
                bool
            )
        return
    rows = random_bits.view(f"V{_ALPHABET_SIZE}").ravel().tolist()
    for i, (position, bitmask) in enumerate(zip(positions.tolist(), bitmasks.tolist())):
        window = symbols[position : position + len(rows)].tolist()
        offset = 0
        for step_bits in rows:
            if step_bits[window[offset]] & bitmask:
                offset += 1
        positions[i] = position + offset


def _fingerprint_and_compare(
    embedding: EditEmbedding, names: Sequence[str], *columns: pa.Array
) -> dict[str, list]:
    text_ids: dict[str, int] = {}
    base_ids, *other_ids = (
        [text_ids.setdefault(text.as_py(), len(text_ids)) for text in col]
        for col in columns
    )
    texts = list(text_ids)
    fps = embedding.fingerprints(texts)
    result = {"fingerprint": [fps[i].decode() for i in base_ids]}
    for name, ids in zip(names, other_ids):
        result[f"{name}_fingerprint"] = [fps[i].decode() for i in ids]
        result[f"{name}_likeness"] = [
            embedding.likeness(fps[i], fps[j]) for i, j in zip(base_ids, ids)
        ]
        result[f"{name}_distance"] = [
            embedding.distance(texts[i], texts[j]) for i, j in zip(base_ids, ids)
        ]
    return result
