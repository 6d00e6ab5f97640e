"""License notice detection using an exact set-similarity join between text blocks and templates.

A block is a paragraph, delimited by blank lines rather than single line breaks so that wrapped headers stay together.
Its tokens are word bigrams, ignoring case and punctuation. A block matches a template if it contains at least a
``threshold`` fraction of the template's tokens. Tokens are ordered by block frequency across the corpus, and prefix,
length and positional filters prune pairs that cannot match (Xiao et al., "Efficient similarity joins for near duplicate
detection", 2008). The templates are small enough to ship in the task closure, so no text is shuffled.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from porchlight.llm.arrays import (
    to_byte_buffers,
    lengths_to_offsets,
    lookup_indices,
    concat_ranges,
    sorted_unique,
)
from porchlight.llm.batches import add_batch_columns, aggregate_partitions
from porchlight.llm.license_notices import NOTICES, PHRASES
from porchlight.llm.words import ALPHANUMERIC, NOT_SPACE, Words, split_words

LabeledTexts = Sequence[tuple[str, str]]

_FINDINGS_SCHEMA = """
    n_words long,
    mentions array<struct<label: string, word: long>>,
    notices array<struct<label: string, template: long, first_word: long, end_word: long, containment: double>>
"""


def scan_licenses(
    docs: DataFrame,
    templates: LabeledTexts = NOTICES,
    phrases: LabeledTexts = PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Add ``n_words``, ``mentions`` and ``notices`` to each document. Word positions are zero-based.

    ``notices`` lists every matching (block, template) pair, with the block's word range. ``mentions`` lists every
    phrase occurrence. Both are sorted by position, and are empty for null or empty text. All rows are preserved,
    including duplicates, and existing columns with the output names are overwritten. Long text is not truncated.
    Empty input returns no rows.

    Args:
        templates: (label, notice text) pairs. Each text must have at least two words.
        phrases: (label, license name) pairs. Each name must have at least one word.
        threshold: The minimum fraction of a template's tokens that a block must contain, in (0, 1].
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    tokens = _TemplateTokens(templates)
    partial_counts = aggregate_partitions(
        docs, tokens.count_blocks, "token long, blocks long"
    )
    frequencies = np.zeros(len(tokens.pairs), np.int64)
    for token_id, n_blocks in (
        partial_counts.groupBy("token").agg(F.sum("blocks")).collect()
    ):
        frequencies[token_id] = n_blocks
    index = _PrefixIndex(tokens, frequencies, threshold)
    return add_batch_columns(
        docs,
        partial(_scan_batch, tokens, index, _PhraseMatcher(phrases)),
        _FINDINGS_SCHEMA,
    )


def _words(texts: pa.Array) -> Words:
    return split_words(texts, ALPHANUMERIC, lower=True)


def _tokenize_labeled_texts(
    labeled_texts: LabeledTexts, least_words: int
) -> tuple[pa.Array, Words]:
    words = _words(pa.array([text for _, text in labeled_texts], pa.string()))
    if np.any(words.per_text < least_words):
        raise ValueError(
            f"Each of these wordings needs at least {least_words} words: {labeled_texts}"
        )
    return pa.array([label for label, _ in labeled_texts], pa.string()), words


def _map_to_vocabulary(reference: Words, words: Words) -> np.ndarray:
    return (
        pc.index_in(words.vocabulary, reference.vocabulary)
        .fill_null(-1)
        .to_numpy()[words.codes]
    )


def _block_offsets(texts: pa.Array, words: Words) -> np.ndarray:
    """Return the starting word offset of each non-empty block, followed by the total word count."""
    data, _ = to_byte_buffers(texts)
    newlines = np.flatnonzero(data == ord("\n"))
    blank_lines = newlines[~np.logical_or.reduceat(NOT_SPACE(data), newlines)]
    return sorted_unique(
        np.concatenate([words.offsets, np.searchsorted(words.starts, blank_lines)])
    )


class _TemplateTokens:
    """Assigns token ids to the word bigrams in templates. Other bigrams cannot affect containment and are ignored."""

    def __init__(self, templates: LabeledTexts):
        self.labels, self._words = _tokenize_labeled_texts(templates, least_words=2)
        self.pairs = sorted_unique(self._pairs(self._words, self._words.offsets)[1])
        self.of_templates = self.of_blocks(self._words, self._words.offsets)

    def _pairs(
        self, words: Words, block_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        codes = _map_to_vocabulary(self._words, words)
        starts = np.flatnonzero((codes[:-1] >= 0) & (codes[1:] >= 0))
        block_ids = np.searchsorted(block_offsets, starts, side="right") - 1
        within_block = starts + 1 < block_offsets[block_ids + 1]
        bigrams = (
            codes[starts].astype(np.int64) * len(self._words.vocabulary)
            + codes[starts + 1]
        )
        return block_ids[within_block], bigrams[within_block]

    def of_blocks(
        self, words: Words, block_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (block id, token id) pairs as two parallel arrays."""
        block_ids, bigrams = self._pairs(words, block_offsets)
        token_ids = lookup_indices(self.pairs, bigrams)
        return np.divmod(
            sorted_unique((block_ids * len(self.pairs) + token_ids)[token_ids >= 0]),
            len(self.pairs),
        )

    def count_blocks(self, slices: Iterator[pa.Array]) -> dict[str, np.ndarray]:
        """Count the blocks that contain each token."""
        counts = np.zeros(len(self.pairs), np.int64)
        for texts in slices:
            words = _words(texts)
            counts += np.bincount(
                self.of_blocks(words, _block_offsets(texts, words))[1],
                minlength=len(counts),
            )
        return {"token": np.flatnonzero(counts), "blocks": counts[counts > 0]}


class _PrefixIndex:
    """An inverted index on each template's rarest tokens, enough that any matching block must contain at least one."""

    def __init__(
        self, tokens: _TemplateTokens, frequencies: np.ndarray, threshold: float
    ):
        self._ranks = np.argsort(np.argsort(frequencies, kind="stable"))
        template_ids, self._tokens = np.divmod(
            self._ordered(*tokens.of_templates), len(self._ranks)
        )
        self._sizes = np.bincount(template_ids)
        self._offsets = lengths_to_offsets(self._sizes)
        self._needed = np.ceil(np.round(threshold * self._sizes, 9)).astype(np.int64)
        suffix_lengths = self._offsets[template_ids + 1] - np.arange(len(template_ids))
        prefix = np.flatnonzero(suffix_lengths >= self._needed[template_ids])
        self._postings = template_ids[
            prefix[np.argsort(self._tokens[prefix], kind="stable")]
        ]
        self._posting_offsets = lengths_to_offsets(
            np.bincount(self._tokens[prefix], minlength=len(self._ranks))
        )

    def _ordered(self, set_ids: np.ndarray, token_ids: np.ndarray) -> np.ndarray:
        return np.sort(set_ids * len(self._ranks) + self._ranks[token_ids])

    def join(
        self, block_ids: np.ndarray, token_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the block id, template id and containment of each match, sorted by block and then template."""
        block_keys = self._ordered(block_ids, token_ids)
        block_ids, template_ids = self._candidates(
            *np.divmod(block_keys, len(self._ranks))
        )
        sizes = self._sizes[template_ids]
        pair_ids = np.repeat(np.arange(len(block_ids)), sizes)
        probe_keys = (
            block_ids[pair_ids] * len(self._ranks)
            + self._tokens[concat_ranges(self._offsets[template_ids], sizes)]
        )
        overlap = np.bincount(
            pair_ids[lookup_indices(block_keys, probe_keys) >= 0],
            minlength=len(block_ids),
        )
        is_match = overlap >= self._needed[template_ids]
        return block_ids[is_match], template_ids[is_match], (overlap / sizes)[is_match]

    def _candidates(
        self, block_ids: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.bincount(block_ids)
        n_postings = np.diff(self._posting_offsets)[ranks]
        probe = np.repeat(np.arange(len(block_ids)), n_postings)
        block_ids = block_ids[probe]
        template_ids = self._postings[
            concat_ranges(self._posting_offsets[ranks], n_postings)
        ]
        length_mask = lengths[block_ids] >= self._needed[template_ids]
        # Positional filter: from the first shared token onward, the block needs enough tokens for the minimum overlap.
        position_mask = (
            lengths_to_offsets(lengths)[block_ids + 1] - probe
            >= self._needed[template_ids]
        )
        pairs = (block_ids * len(self._sizes) + template_ids)[
            length_mask & position_mask
        ]
        return np.divmod(sorted_unique(pairs), len(self._sizes))


class _PhraseMatcher:
    def __init__(self, phrases: LabeledTexts):
        self.labels, self._words = _tokenize_labeled_texts(phrases, least_words=1)

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word position and phrase id of each match, sorted by position."""
        codes = _map_to_vocabulary(self._words, words)
        matches = [np.zeros(0, np.int64)]
        for phrase_id, phrase in enumerate(
            np.split(self._words.codes, self._words.offsets[1:])[:-1]
        ):
            positions = np.flatnonzero(codes == phrase[0])
            positions = positions[words.remaining[positions] >= len(phrase)]
            is_match = np.all(
                codes[positions[:, None] + np.arange(len(phrase))] == phrase, axis=1
            )
            matches.append(positions[is_match] * len(self.labels) + phrase_id)
        return np.divmod(np.sort(np.concatenate(matches)), len(self.labels))


def _scan_batch(
    tokens: _TemplateTokens,
    index: _PrefixIndex,
    phrases: _PhraseMatcher,
    texts: pa.Array,
) -> dict[str, object]:
    words = _words(texts)

    def group_by_doc(positions: np.ndarray, **fields: object) -> pa.Array:
        entries = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return pa.ListArray.from_arrays(
            np.searchsorted(positions, words.offsets), entries
        )

    def get_doc_offsets(positions: np.ndarray) -> np.ndarray:
        return words.offsets[words.text_numbers[positions]]

    block_offsets = _block_offsets(texts, words)
    block_ids, template_ids, containment = index.join(
        *tokens.of_blocks(words, block_offsets)
    )
    starts = block_offsets[block_ids]
    ends = block_offsets[block_ids + 1]
    positions, phrase_ids = phrases.find(words)
    return {
        "n_words": words.per_text,
        "mentions": group_by_doc(
            positions,
            label=phrases.labels.take(phrase_ids),
            word=positions - get_doc_offsets(positions),
        ),
        "notices": group_by_doc(
            starts,
            label=tokens.labels.take(template_ids),
            template=template_ids,
            first_word=starts - get_doc_offsets(starts),
            end_word=ends - get_doc_offsets(starts),
            containment=containment,
        ),
    }
