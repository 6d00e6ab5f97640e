"""Unsupervised template mining for notice texts. Every clause of a notice is assigned to a template."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_prepend,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    posexplode,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from porchlight.functions.text import replace_nbsp_escape
from porchlight.operators.groups import first_per_group
from porchlight.operators.joins import salted_join
from porchlight.sources.scratch import checkpoint

# Slot placeholders and the patterns of the variable text they replace, applied in order.
_SLOT_PATTERNS = {
    "<url>": r"https?://\S+",
    "<time>": r"\b\d{1,2}:\d{2}(?::\d{2})?(?: ?[AaPp][Mm])?\b",
    "<date>": r"\b\d{1,4}[/-]\d{1,2}(?:[/-]\d{1,4})?\b",
    "<reference>": r"\b\p{L}+-?\d[\p{L}\d]*\b",
    "<number>": r"\b\d+(?:[.,]\d+)*+\b",
}
_CLAUSE_BREAK_PATTERN = r"(?<=[.!?]) |(?<=[:,\p{So}]|<url>) (?=\p{Lu})|(?<= \p{Pd}) "
_PROPER_NAME_PATTERN = r"(?<=\p{Ll} )\p{Lu}\S*\p{Ll}(?: \p{Lu}\S*\p{Ll})*+"
_ABBREVIATION_DOT_PATTERN = r"(?<=\b\p{Lu}\p{Ll})\.(?= \p{Lu})"
_PLACE_OR_TIME_SLOT_PATTERN = "<(place|time|date)>"
_WILDCARD = "<*>"


def extract_clauses(message: Column | str) -> Column:
    """Split a notice into its distinct clauses, preserving order and replacing variable text with slots."""
    text = trim(regexp_replace(replace_nbsp_escape(message), r"[\p{Z}\p{C}]+", " "))
    text = regexp_replace(text, _ABBREVIATION_DOT_PATTERN, "")
    for slot, pattern in _SLOT_PATTERNS.items():
        text = regexp_replace(text, pattern, slot)
    return array_distinct(
        split(
            regexp_replace(text, _PROPER_NAME_PATTERN, "<place>"), _CLAUSE_BREAK_PATTERN
        )
    )


def assign_templates(
    messages: DataFrame, min_variants: int = 5, min_contexts: int = 3
) -> DataFrame:
    """Return each distinct ``message`` with its ``occurrences``, ``template`` and ``additions``.

    Additions are optional clauses such as greetings and advice. They can accompany any template, so they are
    extracted separately to avoid a combinatorial explosion of templates.

    Args:
        min_variants: Minimum number of texts differing only at one word position for that word to become a wildcard.
        min_contexts: Minimum number of distinct contexts (a notice's place and time clauses) in which a clause must
            appear to count as an addition.
    """
    message_counts = (
        messages.filter("message IS NOT NULL")
        .groupBy("message")
        .agg(count("*").alias("occurrences"))
    )
    message_counts = checkpoint(
        message_counts.withColumn("clauses", extract_clauses("message"))
    )
    base_texts = checkpoint(
        _separate_additions(message_counts.select("clauses").distinct(), min_contexts)
    )
    templates = _with_wildcards(base_texts, min_variants)
    return salted_join(message_counts, templates, ["clauses"]).select(
        "message", "occurrences", "template", "additions"
    )


def summarize_templates(assignments: DataFrame) -> DataFrame:
    """Return the text count, total occurrences and most frequent text per template and ``kind`` (notice or addition)."""
    parts = posexplode(array_prepend("additions", col("template"))).alias(
        "place", "template"
    )
    kind = when(col("place") == 0, "notice").otherwise("addition")
    return (
        assignments.select("message", "occurrences", parts)
        .groupBy(kind.alias("kind"), "template")
        .agg(
            count("*").alias("texts"),
            F.sum("occurrences").alias("occurrences"),
            F.max(struct("occurrences", "message"))["message"].alias("example"),
        )
    )


def _xor_hashes(hashes: Column) -> Column:
    """XOR an array of hashes. XOR is its own inverse, so each leave-one-out hash takes only one row to compute."""
    return aggregate(hashes, lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x))


def _separate_additions(clause_lists: DataFrame, min_contexts: int) -> DataFrame:
    """Split each ``clauses`` array into its ``additions`` and the remaining base text (``wording``).

    A clause is an addition if it has no place or time slot, appears in at least ``min_contexts`` distinct contexts
    and is optional, meaning some notice occurs both with and without it.
    """
    clause_lists = checkpoint(
        clause_lists.withColumns(
            {
                "whole": _xor_hashes(
                    transform("clauses", lambda clause: xxhash64(clause))
                ),
                "host": xxhash64(
                    F.filter(
                        "clauses",
                        lambda clause: clause.rlike(_PLACE_OR_TIME_SLOT_PATTERN),
                    )
                ),
            }
        )
    )
    candidates = clause_lists.select(
        "whole", "host", explode("clauses").alias("clause")
    )
    candidates = candidates.filter(~col("clause").rlike(_PLACE_OR_TIME_SLOT_PATTERN))
    candidates = candidates.withColumn("rest", expr("whole ^ xxhash64(clause)"))
    known_hashes = clause_lists.selectExpr(
        "whole AS rest", "true AS optional"
    ).distinct()
    additions = (
        salted_join(candidates, known_hashes, ["rest"], "left")
        .groupBy("clause")
        .agg(
            (bool_or("optional") & (count_distinct("host") >= min_contexts)).alias(
                "added"
            )
        )
        .filter("added")
    )
    additions_by_hash = (
        salted_join(candidates, additions, ["clause"])
        .groupBy("whole")
        .agg(collect_set("clause").alias("found"))
    )
    added_clauses = coalesce("found", array())
    return clause_lists.join(additions_by_hash, "whole", "left").select(
        "clauses",
        array_intersect("clauses", added_clauses).alias("additions"),
        array_join(array_except("clauses", added_clauses), " ").alias("wording"),
    )


def _with_wildcards(base_texts: DataFrame, min_variants: int) -> DataFrame:
    """Add ``template``, with a wildcard where at least ``min_variants`` texts differ only at one word position.

    This catches variable text that the slot patterns miss.
    """
    words = split("wording", " ")
    base_texts = base_texts.withColumn("wording_id", xxhash64("wording"))
    leave_one_out_hashes = checkpoint(
        base_texts.select("wording_id", "wording")
        .distinct()
        .filter(size(words) > 2)
        .withColumn(
            "hashes", transform(words, lambda word, position: xxhash64(position, word))
        )
        .withColumn("whole", _xor_hashes(col("hashes")))
        .selectExpr("wording_id", "whole", "posexplode(hashes) AS (gap, word)")
        .selectExpr("wording_id", "gap", "whole ^ word AS frame")
    )
    frequent_hashes = (
        leave_one_out_hashes.groupBy("frame")
        .count()
        .filter(col("count") >= min_variants)
    )
    wildcard_positions = first_per_group(
        salted_join(leave_one_out_hashes, frequent_hashes, ["frame"]),
        ["wording_id"],
        [-col("count"), "gap"],
    )
    template = transform(
        words,
        lambda word, position: when(position == col("gap"), _WILDCARD).otherwise(word),
    )
    return salted_join(
        base_texts, wildcard_positions, ["wording_id"], "left"
    ).withColumn("template", array_join(template, " "))
