"""SentencePiece encoding (using the unigram Viterbi algorithm) and decoding.

Each text is prefixed with a space and segmented into the pieces with the highest total log score. Out-of-vocabulary
characters fall back to their UTF-8 bytes. Pieces are stored with a space in place of the U+2581 marker, so a literal
marker in the text also uses byte fallback, and decoding is lossless.
"""

import os
import re
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from porchlight.llm.arrays import (
    from_byte_buffers,
    count_per_row,
    to_byte_buffers,
    lengths_to_offsets,
    concat_ranges,
)
from porchlight.llm.batches import add_batch_columns
from porchlight.llm.trie import BARRIER, DoubleArrayTrie
from porchlight.llm.viterbi import BestPaths

DEFAULT_MODEL = "piece_bpe_32k.model"
WORD_BOUNDARY_MARKER = "\u2581"

_SPACE = ord(" ")
_FALLBACK_PENALTY = 10.0
_MAX_UTF8_CHAR_BYTES = 4
_WINDOW = 2**15


@dataclass(frozen=True)
class PieceVocabulary:
    """The vocabulary of a SentencePiece model. Its size is fixed by the model file, so it is safe to broadcast.

    Attributes:
        surfaces: The bytes that each id decodes to; empty for control pieces.
        scores: The log probability of each id.
        byte_ids: The ids of the 256 byte fallback pieces.
        fallback_score: The score of a character encoded with byte fallback.
    """

    trie: DoubleArrayTrie
    surfaces: pa.Array
    scores: np.ndarray
    byte_ids: np.ndarray
    fallback_score: float


@cache
def load_vocabulary(path: str | None = None) -> PieceVocabulary:
    """Load a model file, defaulting to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.

    The model must support byte fallback, split on spaces and leave text unnormalized. Unigram scores are used as is.
    A BPE model stores merge ranks instead, which are converted to log probabilities using Zipf's law; its ids keep
    their meaning, but the segmentation may differ from standard BPE merging.
    """
    model = SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    ids = range(model.get_piece_size())
    byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    pieces = {
        model.id_to_piece(i).replace(WORD_BOUNDARY_MARKER, " ").encode(): i
        for i in ids
        if not any(check(i) for check in special_checks)
    }
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError("The model has no byte fallback.")
    if (
        model.normalize("A  \ufb01")
        != f"{WORD_BOUNDARY_MARKER}A{WORD_BOUNDARY_MARKER}{WORD_BOUNDARY_MARKER}\ufb01"
    ):
        raise ValueError("The model must add a leading space and change nothing else.")
    if any(re.search(rb"[^ ] ", piece) for piece in pieces):
        raise ValueError("The model has pieces that run on into the next word.")

    regular_ids = list(pieces.values())
    scores = np.array([model.get_score(i) for i in ids])
    if np.all(scores == np.round(scores)):
        zipf_weights = 1 / (
            1 + np.argsort(np.argsort(-scores[regular_ids], kind="stable"))
        )
        scores[regular_ids] = np.log(zipf_weights / zipf_weights.sum())
    surfaces = {i: piece for piece, i in pieces.items()} | {
        i: bytes([value]) for value, i in enumerate(byte_ids)
    }
    surfaces[model.unk_id()] = " \u2047 ".encode()
    return PieceVocabulary(
        trie=DoubleArrayTrie.build(pieces),
        surfaces=pa.array([surfaces.get(i, b"") for i in ids], pa.large_binary()),
        scores=scores,
        byte_ids=np.array(byte_ids, np.int32),
        fallback_score=scores[regular_ids].min() - _FALLBACK_PENALTY,
    )


def encode_pieces(
    docs: DataFrame, vocabulary: PieceVocabulary, verify: bool = False
) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``n_byte_tokens``, the number of byte fallback pieces.

    If ``verify`` is set, the ids are decoded and ``round_trip`` reports whether they reproduce the text. Null or empty
    texts have no ids, and long texts are not truncated. Ties between segmentations go to the longer last piece. All rows
    are kept, including duplicates, and existing output columns are overwritten. Empty input returns no rows.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(texts: pa.Array) -> dict[str, object]:
        ids, offsets = _encode(broadcast_vocab.value, texts)
        encoded = pa.ListArray.from_arrays(offsets, ids)
        return {
            "token_ids": encoded,
            "n_tokens": np.diff(offsets),
            "n_byte_tokens": count_per_row(
                np.isin(ids, broadcast_vocab.value.byte_ids), offsets
            ),
            "round_trip": (
                pc.equal(_decode(broadcast_vocab.value, encoded), texts)
                if verify
                else None
            ),
        }

    output_schema = "token_ids array<int>, n_tokens long, n_byte_tokens long" + (
        ", round_trip boolean" if verify else ""
    )
    return add_batch_columns(docs, encode_batch, output_schema, keep_inputs=False)


def decode_pieces(df: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Replace ``token_ids`` with the decoded ``text``.

    A null or empty list decodes to an empty string. Control, null and out-of-vocabulary ids are skipped, and fallback
    bytes that are not valid UTF-8 become U+FFFD. All rows are kept, and an existing ``text`` column is overwritten.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)
    return add_batch_columns(
        df,
        lambda ids: {"text": _decode(broadcast_vocab.value, ids)},
        "text string",
        ["token_ids"],
        keep_inputs=False,
    )


def _encode(
    vocabulary: PieceVocabulary, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts by segmenting each distinct word once, with its leading spaces, since pieces never span words."""
    data, offsets = to_byte_buffers(texts)
    is_nonempty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][is_nonempty], _SPACE)
    offsets = offsets + lengths_to_offsets(is_nonempty)
    is_word_start = data == _SPACE
    is_word_start[1:] &= data[:-1] != _SPACE
    is_word_start[offsets[:-1][is_nonempty]] = True
    starts = np.flatnonzero(is_word_start)
    words = from_byte_buffers(data, np.append(starts, len(data))).dictionary_encode()
    ids, word_offsets = _viterbi_segment(vocabulary, words.dictionary)
    codes = words.indices.to_numpy()
    lengths = np.diff(word_offsets)[codes]
    return (
        ids[concat_ranges(word_offsets[codes], lengths)],
        lengths_to_offsets(lengths)[np.searchsorted(starts, offsets)],
    )


def _build_lattice(
    vocabulary: PieceVocabulary, symbols: np.ndarray
) -> list[np.ndarray]:
    """Return the start, end, id and score of every candidate piece."""
    is_lead_byte = symbols & 0xC0 != 0x80
    char_indices = np.cumsum(is_lead_byte, dtype=np.int32)
    char_in_vocab = np.zeros(char_indices[-1] + 1, bool)
    edges = []
    for length, starts, ids in vocabulary.trie.matches(symbols):
        starts = starts.astype(np.int32)
        edges.append((starts, starts + length, ids, vocabulary.scores[ids]))
        first_chars = char_indices[starts]
        char_in_vocab[first_chars[first_chars == char_indices[starts + length - 1]]] = (
            True
        )
    fallback_starts = np.flatnonzero(
        ~char_in_vocab[char_indices] & (symbols != BARRIER)
    ).astype(np.int32)
    edges.append(
        (
            fallback_starts,
            fallback_starts + 1,
            vocabulary.byte_ids[symbols[fallback_starts]],
            vocabulary.fallback_score * is_lead_byte[fallback_starts],
        )
    )
    return [np.concatenate(column) for column in zip(*edges)]


def _viterbi_segment(
    vocabulary: PieceVocabulary, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Run Viterbi segmentation on a batch of words. Return the token ids and each word's offset into them.

    A dozen pieces can start at the same byte, so the lattice is built one window of bytes at a time to limit memory.
    """
    data, offsets = to_byte_buffers(words)
    symbols = np.insert(data.astype(np.int16), offsets, BARRIER)
    margin = max(
        _MAX_UTF8_CHAR_BYTES, pc.max(pc.binary_length(vocabulary.surfaces)).as_py()
    )
    paths = BestPaths(len(symbols))
    for window_start in range(0, len(symbols), _WINDOW):
        padded_start = max(0, window_start - margin)
        window = symbols[padded_start : window_start + _WINDOW + margin]
        starts, ends, ids, scores = _build_lattice(
            vocabulary, np.pad(window, (0, 1), constant_values=BARRIER)
        )
        in_window = (starts >= window_start - padded_start) & (
            starts < window_start - padded_start + _WINDOW
        )
        paths.extend(
            starts[in_window] + padded_start,
            ends[in_window] + padded_start,
            ids[in_window],
            scores[in_window],
        )
    starts, ids = paths.trace()
    return ids, np.searchsorted(starts, offsets + np.arange(len(offsets)))


def _decode(vocabulary: PieceVocabulary, encoded: pa.Array) -> pa.Array:
    ids = encoded.flatten().fill_null(-1).to_numpy()
    valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.surfaces)))
    data, offsets = to_byte_buffers(vocabulary.surfaces.take(valid_ids).fill_null(b""))
    text_bytes = from_byte_buffers(
        data, offsets[lengths_to_offsets(pc.list_value_length(encoded).to_numpy())]
    )
    return pa.array(
        [
            text.removeprefix(b" ").decode(errors="replace")
            for text in text_bytes.to_pylist()
        ],
        pa.string(),
    )
