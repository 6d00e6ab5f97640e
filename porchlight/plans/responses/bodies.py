"""Strict parsing of response bodies and selection of the latest accepted response per key."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    isnotnull,
    lit,
    max_by,
    regexp_replace,
    struct,
    try_parse_json,
    try_variant_get,
    when,
)

from porchlight.kinds import LookupKind
from porchlight.session import ALLOW_DUPLICATE_JSON_KEYS

# Sort order of a key's responses. Two calls can finish at the same time, so response_id breaks ties.
RESPONSE_ORDER_COLUMNS = ("fetched_at", "response_id")

# Spark stops parsing after the first JSON value. To detect trailing text, each body is wrapped in a two-element array
# whose second element is a sentinel object with this key.
_END_SENTINEL = "porchlight_end"

_SURROGATE = r"\\u[dD][89a-fA-F]\p{XDigit}{2}"
_SURROGATE_PAIR = r"\\u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"
# Consume whole escapes from the end of the previous match, so an escaped backslash is not read as starting an escape.
_UP_TO_LONE_SURROGATE = (
    rf"\G((?:[^\\]++|{_SURROGATE_PAIR}|(?!{_SURROGATE})\\.)*+){_SURROGATE}"
)
# Matches numeric field values that Spark would reformat: those with a sign, a fraction, an exponent or more digits than
# the maximum decimal precision. A quote after a letter is unescaped, so this cannot match inside a string.
_NON_ROUND_TRIP_NUMBER = (
    r'"(?<=\w")(\s*+:\s*+)(?=-|\d++[.eE]|\d{39})'
    r"(-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+[,}])"
)


def parse_bodies(
    log: DataFrame, kind: LookupKind, item_type: str | None = None
) -> DataFrame:
    """Parse each ``body`` once, regardless of HTTP status. Supports streaming DataFrames. Adds:

    - ``is_json``: whether the body is well-formed JSON;
    - ``items``: the item array, or null if absent; elements that cannot be cast to ``item_type`` are null;
    - ``accepted``: true if the call does not need a retry.

    Lone surrogates are replaced with U+FFFD. If an externally created session leaves ``ALLOW_DUPLICATE_JSON_KEYS``
    unset, this function enables it on that session, matching ``build_session``.
    """
    if log.sparkSession.conf.get(ALLOW_DUPLICATE_JSON_KEYS, None) is None:
        log.sparkSession.conf.set(ALLOW_DUPLICATE_JSON_KEYS, "true")
    body = col("body")
    sanitized_body = _replace_lone_surrogates(body)
    if kind.numbers_as_text and item_type is None:
        sanitized_body = regexp_replace(
            sanitized_body, _NON_ROUND_TRIP_NUMBER, '"$1"$2"'
        )
    # The empty result is by far the most common body. As a literal, it is constant-folded and parsed only once.
    pair = when(body == kind.empty_body, _parse_with_sentinel(lit(kind.empty_body)))
    pair = pair.when(looks_like_json(body), _parse_with_sentinel(sanitized_body))
    is_json = try_variant_get("_pair", f"$[1].{_END_SENTINEL}", "variant").isNotNull()
    path = ".".join(("$[0]", *kind.items_path))
    items = when(
        is_json,
        try_variant_get(
            "_pair", path, f"array<{item_type or kind.item_schema.simpleString()}>"
        ),
    )
    # Use a generator instead of a projection so predicate pushdown cannot copy the parse expression into later filters.
    parsed = inline(array(struct(is_json.alias("is_json"), items.alias("items"))))
    is_accepted = isnotnull("items") if kind.needs_items else col("is_json")
    return (
        log.withColumn("_pair", pair)
        .select("*", parsed)
        .drop("_pair")
        .withColumn("accepted", is_accepted)
    )


def _replace_lone_surrogates(body: Column) -> Column:
    """Replace lone surrogates with U+FFFD, since Spark would make them indistinguishable from real question marks."""
    may_have_surrogate = body.contains(r"\ud") | body.contains(r"\uD")
    return when(
        may_have_surrogate, regexp_replace(body, _UP_TO_LONE_SURROGATE, "$1\ufffd")
    ).otherwise(body)


def _parse_with_sentinel(body: Column) -> Column:
    return try_parse_json(concat(lit("["), body, lit(f',{{"{_END_SENTINEL}":0}}]')))


def looks_like_json(body: Column) -> Column:
    """Return a cheap pre-filter that matches all valid JSON, with few false positives.

    This avoids an expensive parser exception for each error page or truncated object.
    """
    may_be_closed = reduce(or_, map(body.endswith, "} \t\r\n"))
    return (
        body.isNotNull()
        & (body != "")
        & ~body.startswith("<")
        & (may_be_closed | ~body.startswith("{"))
    )


def get_latest_accepted(
    log: DataFrame, kind: LookupKind, payload_columns: Sequence[str]
) -> DataFrame:
    """Return the latest accepted response for each non-null key. ``log`` must have an ``accepted`` column.

    ``response_id``, ``fetched_at`` and the payload columns are null for keys with no accepted response.
    """
    latest = max_by(
        struct("response_id", "fetched_at", *payload_columns),
        when(col("accepted"), struct(*RESPONSE_ORDER_COLUMNS)),
    )
    return (
        log.filter(isnotnull(kind.key))
        .groupBy(kind.key)
        .agg(latest.alias("newest"))
        .select(kind.key, "newest.*")
    )
