"""Text statistics for quality filtering. Words are split on ASCII whitespace and are case-sensitive."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from porchlight.llm.arrays import (
    count_per_row,
    extend_hash,
    to_byte_buffers,
    splitmix64,
    sorted_unique,
)
from porchlight.llm.words import NOT_NEWLINE, NOT_SPACE, ByteClass, Words, split_words

REPEAT_WINDOW = 5

_SYMBOL = ByteClass(rb"[#*$%&|<>]")


class TextStatistics:
    """Per-text counts for a batch of texts. Each statistic is computed lazily and cached."""

    def __init__(self, texts: pa.Array):
        self.texts = texts

    def subset(self, mask: np.ndarray) -> "TextStatistics":
        """Return statistics for the texts selected by ``mask``, reusing any cached counts."""
        subset = TextStatistics(self.texts.filter(mask))
        vars(subset).update(
            {
                name: cached[mask]
                for name, cached in vars(self).items()
                if name.startswith("n_")
            }
        )
        return subset

    def count_bytes(self, byte_class: ByteClass) -> np.ndarray:
        """Count the bytes in each text that belong to ``byte_class``."""
        data, offsets = to_byte_buffers(self.texts)
        return count_per_row(byte_class(data), offsets)

    def count_matches(self, pattern: str) -> np.ndarray:
        """Count the matches of an RE2 pattern in each text."""
        return pc.count_substring_regex(self.texts, pattern).to_numpy()

    @cached_property
    def _words(self) -> Words:
        return split_words(self.texts)

    @cached_property
    def _lines(self) -> tuple[Words, np.ndarray]:
        lines = split_words(self.texts, NOT_NEWLINE)
        data, offsets = to_byte_buffers(lines.vocabulary)
        return lines, np.logical_or.reduceat(NOT_SPACE(data), offsets[:-1])[lines.codes]

    @cached_property
    def n_words(self) -> np.ndarray:
        return self._words.per_text

    @cached_property
    def n_distinct_words(self) -> np.ndarray:
        return self._distinct(self._words.text_numbers, self._words.codes)

    @cached_property
    def n_word_chars(self) -> np.ndarray:
        """Number of code points in words."""
        data, offsets = to_byte_buffers(self.texts)
        return pc.utf8_length(self.texts).to_numpy() - count_per_row(
            ~NOT_SPACE(data), offsets
        )

    @cached_property
    def n_symbols(self) -> np.ndarray:
        """Number of symbol characters typical of markup and spam."""
        return self.count_bytes(_SYMBOL)

    @cached_property
    def n_lines(self) -> np.ndarray:
        """Number of non-blank lines."""
        lines, is_non_blank = self._lines
        return count_per_row(is_non_blank, lines.offsets)

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Number of non-blank lines that duplicate an earlier line."""
        lines, is_non_blank = self._lines
        return self.n_lines - self._distinct(
            lines.text_numbers[is_non_blank], lines.codes[is_non_blank]
        )

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words covered by ``REPEAT_WINDOW``-grams repeated within the text, including first occurrences."""
        words = self._words
        starts = np.flatnonzero(words.remaining >= REPEAT_WINDOW)
        word_hashes = splitmix64(np.arange(len(words.vocabulary)))[words.codes]
        ngram_hashes = words.text_numbers[starts].astype(np.uint64)
        for offset in range(REPEAT_WINDOW):
            ngram_hashes = extend_hash(ngram_hashes, word_hashes[starts + offset])
        order = np.argsort(ngram_hashes)
        duplicate_idx = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
        duplicate_starts = starts[
            order[np.concatenate([duplicate_idx, duplicate_idx + 1])]
        ]
        is_covered = np.zeros(len(words.codes), bool)
        for offset in range(REPEAT_WINDOW):
            is_covered[duplicate_starts + offset] = True
        return count_per_row(is_covered, words.offsets)

    def _distinct(self, text_indices: np.ndarray, codes: np.ndarray) -> np.ndarray:
        return np.bincount(
            sorted_unique(text_indices << 32 | codes) >> 32, minlength=len(self.texts)
        )
