"""Near-duplicate clustering with locality-sensitive hashing (LSH), without materializing all pairs in a bucket.

Two documents are candidates if they share a bucket. Candidates are compared within *block pairs*, each the union of two
blocks of bounded size, where they are filtered by signature and verified on their texts. A block pair emits only enough
edges to connect its matches, and skips pairs that are already connected.

1. Collapse exact duplicates into a single node.
2. Assign each node its largest bucket as its primary bucket (``home``). Near duplicates mostly share a primary bucket,
   so a text is shuffled once rather than once per band.
3. Split oversized primary buckets into blocks, and compare each block internally and against one anchor from each of
   its oversized buckets. This connects a near-duplicate cluster of any size in linear time.
4. Replace oversized buckets with buckets keyed on rare features, since a shared passage can skew a bucket with texts
   that are not duplicates. Every matching pair of their members still shares a bucket.
5. Compare all remaining candidates, except pairs within the same large component. No connection is missed.
"""

from collections.abc import Mapping, Sequence
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from porchlight.llm.batches import add_batch_columns
from porchlight.llm.components import link_to_component_min
from porchlight.sources.scratch import stage

_SKETCH_SCHEMA = "size long, digest binary, signature binary"
_ROW_BATCH_SIZE = 64


class Similarity(Protocol):
    """Interface for a similarity measure that generates and verifies near-duplicate candidates.

    Attributes:
        size_per_seat: A text takes one block slot (``seats``), plus one for each multiple of this value in its size.
    """

    size_per_seat: int

    def sketch(self, texts: pa.Array) -> Mapping[str, Any]:
        """Return each text's ``size``, ``signature`` and a ``digest`` shared only by texts with identical content."""

    def bands(self, signatures: pa.Array) -> np.ndarray:
        """Return a row of 64-bit bucket keys for each signature."""

    def screen(
        self, signatures: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Score each pair of signatures. Pairs with a negative score are pruned before verification."""

    def contents(self, texts: pa.Array) -> Sequence[Any]:
        """Convert each text to the representation that ``confirm`` expects."""

    def confirm(self, left: Any, right: Any) -> bool:
        """Verify a candidate pair with the exact similarity test."""

    def features(self, texts: pa.Array) -> Sequence[np.ndarray]:
        """Return a set of 64-bit hashes for each text. Two distinct texts that match share at least one."""

    def may_match(
        self,
        length: Column,
        n_features: Column,
        max_overlap: Column,
        min_features: Column,
    ) -> Column:
        """Check whether a text can match one with ``min_features`` or more, sharing at most ``max_overlap``."""


def cluster_duplicates(
    docs: DataFrame, similarity: Similarity, block_size: int = 256
) -> DataFrame:
    """Return ``doc_id``, text ``size`` and ``component_id`` (the lowest id in its component) for each row of ``docs``.

    Texts of size 0 and rows with a null id are never linked. Rows that share an id are treated as one document, linked
    through any of their texts. ``block_size`` bounds the size of a block pair and does not affect the result.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    sketches = stage(
        add_batch_columns(texts, similarity.sketch, _SKETCH_SCHEMA, keep_inputs=False)
    )
    is_linkable = expr("size > 0 AND doc_id IS NOT NULL")
    nodes = stage(
        sketches.filter(is_linkable)
        .groupBy("digest", "size", "signature")
        .agg(F.min("doc_id").alias("node"))
    )

    members = stage(_bucket_members(nodes, similarity))
    primary_buckets = stage(_assign_primary_buckets(members))
    candidates = stage(
        nodes.join(primary_buckets, "node", "left_semi").select("node", "signature")
    )
    payloads = stage(
        texts.withColumnRenamed("doc_id", "node")
        .join(candidates.hint("shuffle_hash"), "node")
        .distinct()
    )

    def find_edges(assignments: DataFrame) -> DataFrame:
        block_pairs = payloads.join(assignments.hint("shuffle_hash"), "node").groupBy(
            "low_block", "high_block"
        )
        return block_pairs.applyInArrow(
            lambda block_pair: _link_cell(similarity, block_pair),
            "node long, lower long",
        )

    is_oversized = _is_oversized_bucket(block_size)
    initial_components = primary_buckets.selectExpr("node", "node AS lower").limit(0)
    if not (skewed_nodes := primary_buckets.filter(is_oversized)).isEmpty():
        initial_components = link_to_component_min(
            find_edges(
                _assign_oversized_bucket_blocks(
                    members.filter(is_oversized), skewed_nodes, block_size
                )
            )
        )
        feature_members = _feature_buckets(
            payloads.join(skewed_nodes, "node").select("node", "seats", "text"),
            similarity,
        )
        members = stage(feature_members).unionByName(
            members.filter(~is_oversized).drop("anchor")
        )
        primary_buckets = _assign_primary_buckets(members)
    components = link_to_component_min(
        initial_components.unionByName(
            find_edges(
                _assign_remaining_blocks(
                    members, primary_buckets, initial_components, block_size
                )
            )
        )
    )
    labels = stage(
        nodes.join(components, "node", "left").selectExpr(
            "digest", "coalesce(lower, node) AS component_id"
        )
    )
    component_id = when(is_linkable, col("component_id")).otherwise(col("doc_id"))
    return sketches.join(labels, "digest", "left").select(
        "doc_id", "size", component_id.alias("component_id")
    )


def _bucket_members(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the members of each multi-node bucket, with its ``load`` and a pseudo-random member as ``anchor``."""

    def compute_bucket_keys(signatures: pa.Array) -> dict[str, pa.Array]:
        keys = similarity.bands(signatures).view(np.int64)
        return {
            "buckets": pa.ListArray.from_arrays(
                np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
            )
        }

    weighted_nodes = nodes.selectExpr(
        "node", f"1 + size div {similarity.size_per_seat} AS seats", "signature"
    )
    members = add_batch_columns(
        weighted_nodes,
        compute_bucket_keys,
        "buckets array<long>",
        ["signature"],
        keep_inputs=False,
    ).select("node", "seats", explode(array_distinct("buckets")).alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        count("*").alias("nodes"),
        F.sum("seats").alias("load"),
        expr("min(node ^ bucket) ^ bucket AS anchor"),
    )
    return members.join(
        stage(bucket_stats.filter("nodes > 1").drop("nodes")).hint("shuffle_hash"),
        "bucket",
    )


def _feature_buckets(skewed_nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Bucket each text by every feature that could be the rarest one it shares with a match (prefix filtering).

    Such a pair can share only that feature and more frequent ones. A text with too many unique features therefore gets
    no bucket, however common its other features are, while every matching pair still shares a bucket.
    """

    def extract_features(texts: pa.Array) -> dict[str, list[np.ndarray]]:
        return {
            "features": [hashes.view(np.int64) for hashes in similarity.features(texts)]
        }

    feature_sets = add_batch_columns(
        skewed_nodes.withColumn("length", F.length("text")),
        extract_features,
        "features array<long>",
        keep_inputs=False,
    )
    members = feature_sets.selectExpr(
        "node",
        "seats",
        "length",
        "bigint(size(features)) AS size",
        "explode(features) AS bucket",
    )
    bucket_stats = members.groupBy("bucket").agg(
        count("*").alias("load"), F.min("size").alias("least_size")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("load"), "bucket")
    return (
        members.join(
            stage(bucket_stats.filter("load > 1")).hint("shuffle_hash"), "bucket"
        )
        .withColumn("most_shared", row_number().over(frequency_window).cast("long"))
        .filter(
            similarity.may_match(
                *map(col, ("length", "size", "most_shared", "least_size"))
            )
        )
        .select("node", "seats", "bucket", "load")
    )


def _assign_primary_buckets(members: DataFrame) -> DataFrame:
    largest_bucket = F.max(struct("load", col("bucket").alias("home"), "seats"))
    return (
        members.groupBy("node")
        .agg(largest_bucket.alias("fullest"))
        .select("node", "fullest.*")
    )


def _is_oversized_bucket(block_size: int) -> Column:
    return col("load") > block_size // 4


def _salted_block_id(group_col: str, n_salts: Column) -> Column:
    return xxhash64(group_col, pmod(xxhash64("node"), n_salts))


def _assign_oversized_bucket_blocks(
    members: DataFrame, skewed_nodes: DataFrame, block_size: int
) -> DataFrame:
    block_id = _salted_block_id("home", ceil(col("load") / block_size))
    block_members = members.join(
        skewed_nodes.select("node", block_id.alias("block")), "node"
    )
    assignments = block_members.selectExpr(
        "explode(array(node, anchor)) AS node", "block"
    ).distinct()
    return assignments.selectExpr(
        "node",
        "node AS component",
        "block",
        "block AS low_block",
        "block AS high_block",
    )


def _assign_remaining_blocks(
    members: DataFrame,
    primary_buckets: DataFrame,
    initial_components: DataFrame,
    block_size: int,
) -> DataFrame:
    """Group nodes by large component, or else by primary bucket, and pair each with every block in its buckets."""
    labeled_nodes = stage(
        primary_buckets.join(initial_components, "node", "left").selectExpr(
            "node", "seats", "home", "coalesce(lower, node) AS component"
        )
    )
    large_components = stage(
        labeled_nodes.groupBy("component")
        .agg(F.sum("seats").alias("load"))
        .filter(_is_oversized_bucket(block_size))
    )
    grouped_nodes = stage(
        labeled_nodes.join(large_components, "component", "left")
        .withColumn("connected", isnotnull("load"))
        .selectExpr(
            "node",
            "seats",
            "component",
            "connected",
            "IF(connected, xxhash64(component), home) AS group",
        )
    )
    salt_counts = stage(
        grouped_nodes.groupBy("group").agg(
            ceil(F.sum("seats") / block_size).alias("slices")
        )
    )
    assignments = (
        grouped_nodes.join(salt_counts, "group")
        .withColumn("block", _salted_block_id("group", col("slices")))
        .drop("seats", "slices")
    )
    block_members = stage(members.select("bucket", "node").join(assignments, "node"))
    bucket_blocks = stage(
        block_members.selectExpr(
            "bucket", "group AS other", "block AS other_block"
        ).distinct()
    )
    # Join on groups first to avoid pairing a large component's members with each of its own blocks.
    return (
        block_members.join(
            stage(bucket_blocks.select("bucket", "other").distinct()), "bucket"
        )
        .filter("NOT (connected AND group = other)")
        .join(bucket_blocks, ["bucket", "other"])
        .withColumns(
            {
                "low_block": least("block", "other_block"),
                "high_block": greatest("block", "other_block"),
            }
        )
        .select("node", "component", "block", "low_block", "high_block")
        .distinct()
    )


def _link_cell(similarity: Similarity, block_pair: pa.Table) -> pa.Table:
    """Merge matching candidates in a block pair. Return an edge from each merged component to its new label."""
    signatures = block_pair["signature"].combine_chunks()
    bands = similarity.bands(signatures)
    blocks = block_pair["block"].to_numpy()
    initial_labels = block_pair["component"].to_numpy()
    labels, contents = initial_labels.copy(), None
    is_single_block = block_pair["low_block"][0] == block_pair["high_block"][0]
    for start in range(0, len(labels), _ROW_BATCH_SIZE):
        stop = start + _ROW_BATCH_SIZE
        left, right = np.nonzero(
            (bands[start:stop, None] == bands[None, :stop]).any(axis=2)
        )
        left += start
        should_compare = (
            (right < left)
            & (labels[left] != labels[right])
            & (is_single_block | (blocks[left] != blocks[right]))
        )
        left = left[should_compare]
        right = right[should_compare]
        scores = similarity.screen(signatures, left, right)
        ranked_pairs = np.argsort(-scores, kind="stable")[
            : np.count_nonzero(scores >= 0)
        ]
        if len(ranked_pairs) and contents is None:
            contents = similarity.contents(
                block_pair["text"].combine_chunks().fill_null("")
            )
        for i, j in zip(left[ranked_pairs].tolist(), right[ranked_pairs].tolist()):
            if labels[i] != labels[j] and similarity.confirm(contents[i], contents[j]):
                low, high = sorted((labels[i], labels[j]))
                labels[labels == high] = low
    merged_labels, first_indices = np.unique(
        initial_labels[initial_labels != labels], return_index=True
    )
    return pa.table(
        {
            "node": merged_labels,
            "lower": labels[initial_labels != labels][first_indices],
        }
    )
