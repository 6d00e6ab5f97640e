"""Slice text by any number of spans in linear time. Uses only Spark SQL.

A span is a struct of ``start`` and exclusive ``end``, both zero-based code point offsets.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    concat,
    decode,
    encode,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

_FIXED_WIDTH, _BYTES_PER_CHARACTER = "UTF-32", 4
# The decoder strips a leading byte order mark. Prepending one preserves a U+FEFF that is part of the text.
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def extract_span_texts(text: Column, spans: Column) -> Column:
    """Return the substring of ``text`` covered by each span.

    ``substring`` scans from the start of the string on every call. A fixed-width encoding allows random access instead.
    """

    def decode_span(encoded: Column, span: Column) -> Column:
        start = span["start"] * _BYTES_PER_CHARACTER
        length = (span["end"] - span["start"]) * _BYTES_PER_CHARACTER
        return decode(
            concat(lit(_BYTE_ORDER_MARK), substring(encoded, start + 1, length)),
            _FIXED_WIDTH,
        )

    # Wrap in a single-element array so the text is encoded once rather than once per span.
    encoded_array = array(encode(text, _FIXED_WIDTH))
    return transform(
        encoded_array,
        lambda encoded: transform(spans, lambda span: decode_span(encoded, span)),
    )[0]


def uncovered_spans(starts: Column, ends: Column, text_length: Column) -> Column:
    """Return the gaps before, between and after the given spans, which must be non-empty but may overlap.

    Adjacent spans produce an empty gap. A position is uncovered when as many spans have ended as have started, so
    starts and ends can be sorted independently.
    """
    gaps = zip_with(
        array_prepend(sort_array(ends), 0),
        array_append(sort_array(starts), text_length),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    return F.filter(gaps, lambda gap: gap["start"] <= gap["end"])
