"""Exact nearest-neighbor text matching by trigram Jaccard similarity, using prefix filtering to avoid a cross join.

Two texts that meet the threshold share most of their n-grams, so under any fixed ordering their first shared n-gram
falls within a short prefix of both. Texts are bucketed by their prefix n-grams, and oversized buckets are recursively
split on the remaining n-grams. Each qualifying pair therefore ends up in a common leaf bucket, regardless of skew.
Ordering n-grams by ascending frequency keeps the buckets small; the ordering never affects the result.

Candidate pairs are filtered, scored and reduced in the task that generates them, so they are never shuffled.
"""

import json
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    from_json,
    get,
    isnotnull,
    least,
    length,
    lit,
    pmod,
    regexp_extract_all,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from porchlight.operators.groups import first_per_group
from porchlight.operators.joins import broadcast_or_salted_join, salted_join
from porchlight.sources.scratch import checkpoint, stage

# Up to this many candidate pairs, filtering a bucket is cheaper than replicating its rows into sub-buckets.
CHEAP_PAIRS = 1_000_000

_NGRAM_SIZE = 3
_NUM_COUNTERS = 2**15
_COMMON_NGRAM_FRACTION = 0.1
_SHORT_TEXT_LENGTH = 100
_MEMBER_COLUMNS = (
    "bucket",
    "block",
    "text",
    "target_id",
    "size",
    "low_bits",
    "high_bits",
)


def most_similar(
    probes: DataFrame, targets: DataFrame, threshold: float, capacity: int = 24
) -> DataFrame:
    """Return a ``target_id`` with the highest ``similarity`` for each distinct ``block`` and ``text`` in ``probes``.

    Args:
        probes, targets: DataFrames with ``block`` and ``text`` columns; targets also have ``target_id``. Texts are
            only compared within the same block.
        threshold: Minimum similarity to return. Must be greater than 0.
        capacity: Maximum number of targets in a bucket with more than ``CHEAP_PAIRS`` pairs before it is split. Affects
            performance, but not similarity scores.
    """
    ngram_groups = stage(_group_by_ngram_set(probes, targets))
    probe_texts = ngram_groups.select(
        "block", explode("asked").alias("text"), "target.target_id"
    )
    exact_matches = probe_texts.filter("target_id IS NOT NULL").withColumn(
        "similarity", lit(1.0)
    )

    texts = (
        ngram_groups.filter("target IS NOT NULL")
        .select("block", "target.*")
        .unionByName(probe_texts.filter("target_id IS NULL"))
    )
    buckets = _iter_leaf_buckets(
        stage(_build_initial_buckets(texts, threshold)), capacity
    )
    members = reduce(
        DataFrame.union, (df.select(*_MEMBER_COLUMNS, "reach") for df in buckets)
    )
    scored_pairs = (
        _generate_candidate_pairs(members, threshold)
        .withColumn("shared", _shared_ngram_count())
        .selectExpr(
            "block",
            "text",
            "target_id",
            "shared / (size + other_size - shared) AS similarity",
        )
    )
    best_matches = first_per_group(
        scored_pairs, ["block", "text"], [-col("similarity"), "target_id"]
    )
    return exact_matches.unionByName(
        best_matches.filter(col("similarity") >= threshold)
    )


def _distinct_ngrams(text_col: str) -> Column:
    """Extract the distinct n-grams of a text column. The lookahead allows overlapping matches."""
    return array_distinct(
        regexp_extract_all(text_col, lit(f"(?s)(?=(.{{{_NGRAM_SIZE}}}))"), 1)
    )


def _shared_ngram_count() -> Column:
    """Count the n-grams a pair shares. For short texts, substring search is faster than intersecting n-gram sets."""
    ngrams_sql = f"transform(sequence(1, length(text) - {_NGRAM_SIZE - 1}), start -> substring(text, start, {_NGRAM_SIZE}))"
    search_count = expr(
        f"size - size(array_distinct(filter({ngrams_sql}, gram -> NOT contains(other_text, gram))))"
    )
    intersection_count = F.size(
        array_intersect(_distinct_ngrams("text"), _distinct_ngrams("other_text"))
    )
    return when(length("text") <= _SHORT_TEXT_LENGTH, search_count).otherwise(
        intersection_count
    )


def _group_by_ngram_set(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Group equivalent texts by block and n-gram set, keeping the first ``target`` and the probe texts (``asked``)."""
    texts = targets.select("block", "text", "target_id").unionByName(
        probes.select("block", "text"), allowMissingColumns=True
    )
    is_target = isnotnull("target_id")
    return (
        texts.filter(isnotnull("block") & (length("text") >= _NGRAM_SIZE))
        .groupBy(
            "block", array_join(sort_array(_distinct_ngrams("text")), "").alias("grams")
        )
        .agg(
            F.min(when(is_target, struct("target_id", "text"))).alias("target"),
            collect_set(when(~is_target, col("text"))).alias("asked"),
        )
        .drop("grams")
    )


def _build_initial_buckets(texts: DataFrame, threshold: float) -> DataFrame:
    """Bucket texts by block, sort their n-grams rarest first and hash them into a 128-bit signature.

    Within a bucket, ``grams`` holds a text's remaining n-grams and ``needed`` is how many of them must match.
    ``reach`` is an upper bound on its overlap, including the n-grams already used as bucket keys.
    """

    def counter_index(gram: Column) -> Column:
        return pmod(F.hash(gram), lit(_NUM_COUNTERS))

    def signature_bits(half: int) -> Column:
        bit_sql = f"shiftleft(bigint(shiftright(hash(gram), 6) & 1 = {half}), hash(gram) & 63)"
        return expr(f"aggregate(grams, 0L, (bits, gram) -> bits | {bit_sql})")

    # Counting by hash gives a fixed-size histogram that fits in every task's memory, regardless of alphabet size.
    ngrams = texts.select(explode(_distinct_ngrams("text")).alias("gram"))
    counts = dict(ngrams.groupBy(counter_index(col("gram"))).count().collect())
    histogram = from_json(
        lit(json.dumps([counts.get(index, 0) for index in range(_NUM_COUNTERS)])),
        "array<bigint>",
    )
    ngram_frequencies = transform(
        _distinct_ngrams("text"),
        lambda gram: struct(get(histogram, counter_index(gram)), gram.alias("gram")),
    )
    size = F.size("grams")
    return texts.withColumn("grams", sort_array(ngram_frequencies)["gram"]).withColumns(
        {
            "bucket": xxhash64("block"),
            "size": size,
            "reach": size,
            "needed": ceil(F.round(size * threshold, 9)).cast("int"),
            "low_bits": signature_bits(0),
            "high_bits": signature_bits(1),
        }
    )


def _iter_leaf_buckets(pending: DataFrame, capacity: int) -> Iterator[DataFrame]:
    """Yield the rows of the leaf buckets, level by level. Only oversized buckets are materialized."""
    while True:
        leaves, pending = _split_by_bucket_size(_split(pending), capacity)
        yield leaves
        if pending is None:
            return
        leaves, pending = _split_by_bucket_size(
            stage(_prune_redundant_targets(pending)), capacity
        )
        yield leaves
        if pending is None:
            return
        pending = stage(_move_common_ngrams_last(pending))
        # Among targets that share no further n-grams with a probe, the shortest is the most similar.
        overlap_met = pending.filter("needed <= 0")
        if not overlap_met.isEmpty():
            yield overlap_met.filter("target_id IS NULL")
            yield first_per_group(
                overlap_met.filter("target_id IS NOT NULL"),
                ["bucket"],
                ["size", "target_id"],
            )


def _split(members: DataFrame) -> DataFrame:
    """Replicate each text into one sub-bucket per prefix n-gram, i.e. each that could be its first match in the bucket."""
    return (
        members.selectExpr(
            "*",
            "posexplode(slice(grams, 1, size(grams) - needed + 1)) AS (skipped, first)",
        )
        .withColumn("bucket", xxhash64("bucket", "first"))
        .withColumn("grams", expr("slice(grams, skipped + 2, size(grams))"))
        .selectExpr(
            *_MEMBER_COLUMNS,
            "reach - skipped AS reach",
            "needed - 1 AS needed",
            "grams",
        )
    )


def _split_by_bucket_size(
    members: DataFrame, capacity: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows in leaf buckets and the rows in oversized buckets (``None`` if there are none)."""
    target_count = count("target_id")
    is_oversized = (target_count > capacity) & (
        target_count.cast("double") * (count("*") - target_count) > CHEAP_PAIRS
    )
    oversized_keys = checkpoint(
        members.groupBy("bucket")
        .agg(is_oversized.alias("crowded"))
        .filter("crowded")
        .select("bucket")
    )
    if oversized_keys.isEmpty():
        return members, None
    leaves, oversized = (
        broadcast_or_salted_join(members, oversized_keys, ["bucket"], how)
        for how in ("left_anti", "left_semi")
    )
    return leaves, oversized


def _prune_redundant_targets(members: DataFrame) -> DataFrame:
    """Prune near-duplicate targets: among those with the same remaining n-grams, only the shortest can match best."""
    targets = first_per_group(
        members.filter("target_id IS NOT NULL"),
        ["bucket", "grams"],
        ["size", "target_id"],
    )
    return targets.unionByName(members.filter("target_id IS NULL"))


def _move_common_ngrams_last(members: DataFrame) -> DataFrame:
    """Move each bucket's frequent n-grams to the end, since they are not selective enough to split on."""
    ngram_counts = (
        members.select("bucket", explode("grams").alias("gram"))
        .groupBy("bucket", "gram")
        .count()
    )
    common_ngrams = (
        ngram_counts.join(
            members.groupBy("bucket").agg(count("*").alias("texts")), "bucket"
        )
        .filter(col("count") > _COMMON_NGRAM_FRACTION * col("texts"))
        .groupBy("bucket")
        .agg(sort_array(collect_list(struct("count", "gram")))["gram"].alias("common"))
    )
    reordered = concat(
        array_except("grams", "common"), array_intersect("common", "grams")
    )
    members = broadcast_or_salted_join(
        members, checkpoint(common_ngrams), ["bucket"], "left"
    )
    return members.withColumn("grams", coalesce(reordered, "grams")).drop("common")


def _generate_candidate_pairs(members: DataFrame, threshold: float) -> DataFrame:
    """Join probes (null ``target_id``) to the targets in their buckets, dropping pairs that cannot meet the threshold.

    Each bit that differs between two signatures implies at least one n-gram present in only one of the texts.
    """
    join_keys = ["bucket", "block"]
    feature_columns = ("text", "size", "reach", "low_bits", "high_bits")
    target_features = (col(name).alias(f"other_{name}") for name in feature_columns)
    targets = members.filter("target_id IS NOT NULL").select(
        *join_keys, "target_id", *target_features
    )
    total_size = col("size") + col("other_size")
    hamming_distance = expr(
        "bit_count(low_bits ^ other_low_bits) + bit_count(high_bits ^ other_high_bits)"
    )
    max_overlap = least(
        "reach", "other_reach", shiftright(total_size - hamming_distance, 1)
    )
    # Force a sort-merge join: Spark's size estimates ignore the replication into buckets, so it would broadcast too much.
    pairs = salted_join(
        members.filter("target_id IS NULL").select(*join_keys, *feature_columns),
        targets.hint("merge"),
        join_keys,
    )
    return pairs.filter(max_overlap / (total_size - max_overlap) >= threshold)
