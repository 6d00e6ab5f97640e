"""Vectorized tokenization of a batch of texts, without creating a Python object per word."""

import re
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from porchlight.llm.arrays import (
    from_byte_buffers,
    to_byte_buffers,
    offsets_to_row_indices,
)


class ByteClass:
    """A set of bytes defined by a regular expression. Calling it on a byte array returns a boolean membership mask.

    No byte of a multi-byte UTF-8 character is ASCII, so splitting at ASCII bytes never breaks a character.
    """

    def __init__(self, pattern: bytes):
        self._table = bytes(
            re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
        )

    def __call__(self, data: np.ndarray) -> np.ndarray:
        return np.frombuffer(data.tobytes().translate(self._table), bool)


NOT_SPACE = ByteClass(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = ByteClass(rb"[0-9A-Za-z\x80-\xFF]")
NOT_NEWLINE = ByteClass(rb"[^\n]")


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, in reading order.

    Attributes:
        vocabulary: The distinct words, as UTF-8.
        codes: Each word's index in the vocabulary.
        offsets: The index of each text's first word, followed by the total word count.
        starts: Each word's byte offset in the concatenated texts.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray

    @cached_property
    def per_text(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    @cached_property
    def text_numbers(self) -> np.ndarray:
        """For each word, the index of the text that contains it."""
        return offsets_to_row_indices(self.offsets)

    @cached_property
    def remaining(self) -> np.ndarray:
        """For each word, the number of words left in its text, including itself."""
        return np.repeat(self.offsets[1:], self.per_text) - np.arange(len(self.codes))

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word. Unlike the codes, hashes are stable across batches."""
        tokens = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens)
        )


def split_words(
    texts: pa.Array, word_class: ByteClass = NOT_SPACE, lower: bool = False
) -> Words:
    """Tokenize texts into maximal runs of bytes in ``word_class``. With ``lower``, A to Z are lower-cased first."""
    data, offsets = to_byte_buffers(pc.ascii_lower(texts) if lower else texts)
    in_word = word_class(data)
    is_start = in_word.copy()
    is_start[1:] &= ~in_word[:-1]
    text_starts = offsets[offsets < len(data)]
    is_start[text_starts] = in_word[text_starts]
    word_starts = np.flatnonzero(is_start)
    word_bytes = data[in_word]
    encoded = from_byte_buffers(
        word_bytes, np.append(np.flatnonzero(is_start[in_word]), len(word_bytes))
    ).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(word_starts, offsets),
        word_starts,
    )
