"""A Katz backoff language model over every n-gram of a corpus, stored in partitioned Parquet tables.

The model is unpruned, and no process loads more than one shard at a time. A model directory contains:

- ``counts``: per shard, the sorted n-gram keys and their counts;
- ``backoffs``: per shard, the sorted context keys and their log10 backoff weights;
- ``model.json``: the layout and the discounts. It is written last, so an interrupted run leaves no loadable model.

Both tables are partitioned into a few ``part`` directories. Scoring processes one part at a time and cleans up its
shuffle files, which reduces peak disk usage.
"""

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, posexplode

from porchlight.llm.arrays import count_per_row, lookup_indices
from porchlight.llm.katz_smoothing import CountedBlock, Smoothing, log_backoff
from porchlight.llm.ngram_blocks import (
    MAX_ORDER,
    BlockNgrams,
    ngram_order,
    build_token_blocks,
)
from porchlight.llm.packing import delta_encode, pack
from porchlight.llm.routing import (
    MESSAGE_SCHEMA,
    Inbox,
    ShardRouter,
    concat_replies,
    unpack_payloads,
    build_replies,
)
from porchlight.session import create_isolated_session, get_shuffle_partitions
from porchlight.sources import files
from porchlight.sources.scratch import scratch_folder, working_folder

BLOCK_BYTES = 10 * 2**20
KEYS_PER_SHARD = 3_000_000
FAN_OUT = 1024

_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Rows are large and already packed. Flush row groups every few rows to limit reader and writer memory usage.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 4,
}


@dataclass(frozen=True)
class KatzModel:
    """Metadata for a saved model: its path, partition layout and smoothing parameters."""

    path: str
    shards: int
    parts: int
    smoothing: Smoothing

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        """Load the model that ``fit_katz`` saved to ``path``."""
        metadata = json.loads(files.read_text(spark, f"{path}/model.json"))
        return cls(
            path,
            metadata["shards"],
            metadata["parts"],
            Smoothing(**metadata["smoothing"]),
        )


def fit_katz(
    docs: DataFrame,
    path: str | None = None,
    order: int = 2,
    cutoff: int = 5,
    parts: int = 2,
    block_bytes: int = BLOCK_BYTES,
) -> KatzModel:
    """Fit a Katz backoff model on all n-grams of ``docs`` and save it.

    Null or empty text is treated as a single end-of-sequence (EOS) token, and duplicate rows are each counted. With an
    empty corpus, every token maps to the unknown word, with probability 1.

    Args:
        path: A new directory for the model. Defaults to a scratch directory that lasts until the session ends.
        order: The maximum n-gram order, from 2 to 7.
        cutoff: The maximum count that gets a Good-Turing discount.
        parts: The number of partition directories per table.
        block_bytes: The approximate number of bytes of text that a task processes at once.
    """
    if not 2 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 2 to {MAX_ORDER}.")
    spark = create_isolated_session(docs.sparkSession, _SHUFFLE_CLEANUP_CONF)
    path = path or scratch_folder(docs.sparkSession)
    with working_folder(docs.sparkSession) as work_dir:
        blocks = _store(
            build_token_blocks(docs, block_bytes), f"{work_dir}/blocks", spark
        )
        n_tokens = _count_tokens(blocks)
        routes = ShardRouter(
            max(
                get_shuffle_partitions(spark),
                math.ceil(n_tokens * order / KEYS_PER_SHARD),
            ),
            FAN_OUT,
        )
        output_exprs = (
            "zone AS shard",
            "payload",
            f"zone * {parts} div {routes.shards} AS part",
        )

        occurrences = _map_blocks_to_messages(
            blocks, partial(_send_occurrences, routes, order)
        )
        hops = routes.deliver(occurrences, _make_materializer(work_dir))
        agg_df = _store(
            _aggregate_ngram_counts(hops[-1], order, cutoff),
            f"{work_dir}/tallied",
            spark,
            "kind",
        )
        totals, replies = agg_df.filter("kind = 'total'"), agg_df.filter(
            "kind = 'reply'"
        ).drop("spectra", "kind")
        _store(totals.selectExpr(*output_exprs), f"{path}/counts", spark, "part")

        counts_of_counts = np.zeros(order * (cutoff + 2), np.int64)
        for bin_id, n_grams in (
            totals.select(posexplode("spectra")).groupBy("pos").sum("col").collect()
        ):
            counts_of_counts[bin_id] = n_grams
        smoothing = Smoothing.estimate(n_tokens, counts_of_counts.reshape(order, -1))

        replies = routes.bring_back(replies, hops).withColumn("part", lit(0))
        terms = _map_blocks_with_replies(
            blocks,
            replies,
            partial(_send_backoff_terms, routes, smoothing),
            MESSAGE_SCHEMA,
        )
        backoffs = (
            routes.deliver(terms)[-1]
            .groupBy("zone")
            .applyInArrow(_compute_shard_backoff, "zone long, payload binary")
        )
        _store(backoffs.selectExpr(*output_exprs), f"{path}/backoffs", spark, "part")
    model = KatzModel(path, routes.shards, parts, smoothing)
    files.write_bytes(spark, f"{path}/model.json", json.dumps(asdict(model)).encode())
    return model


def score_katz(
    docs: DataFrame, model: KatzModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities per input row, including duplicates.

    ``score`` is the text's log probability under the model, including the EOS token. ``unigram_score`` is a unigram
    baseline with add-one smoothing over the vocabulary and the unknown word. Null or empty text is treated as a single
    EOS token, long text is not truncated, null ids are preserved, and other columns are ignored. Empty input returns
    no rows.
    """
    spark = create_isolated_session(docs.sparkSession, _SHUFFLE_CLEANUP_CONF)
    scratch_dir = scratch_folder(docs.sparkSession)
    blocks = _store(
        build_token_blocks(docs, block_bytes), f"{scratch_dir}/blocks", spark
    )
    # Replicate the shards so that a corpus much larger than the training corpus does not overload them.
    n_replicas = max(
        1,
        math.ceil(
            _count_tokens(blocks)
            * model.smoothing.order
            / (2 * model.shards * KEYS_PER_SHARD)
        ),
    )
    routes = ShardRouter(model.shards, FAN_OUT, n_replicas)
    for part in range(model.parts):
        model_df = _read_part(spark, model, "counts", part).union(
            _read_part(spark, model, "backoffs", part)
        )
        model_df = model_df.withColumn(
            "copy", expr(f"explode(sequence(0L, {n_replicas - 1}))")
        )
        with working_folder(docs.sparkSession) as work_dir:
            hops = routes.deliver(
                _map_blocks_to_messages(
                    blocks, partial(_send_keys, routes, model, part)
                ),
                _make_materializer(work_dir),
            )
            cogrouped = (
                hops[-1]
                .groupBy("zone", "copy")
                .cogroup(model_df.groupBy("shard", "copy"))
            )
            replies = routes.bring_back(
                cogrouped.applyInArrow(_lookup_shard_keys, MESSAGE_SCHEMA), hops
            )
            _store(replies, f"{scratch_dir}/replies/part={part}", spark)

    blocks = docs.sparkSession.read.schema(blocks.schema).parquet(
        f"{scratch_dir}/blocks"
    )
    replies = docs.sparkSession.read.schema(f"{MESSAGE_SCHEMA}, part int").parquet(
        f"{scratch_dir}/replies"
    )
    return _map_blocks_with_replies(
        blocks, replies, partial(_score_block, model.smoothing), _SCORES_SCHEMA
    )


def _store(
    df: DataFrame, path: str, spark: SparkSession, *partition_by: str
) -> DataFrame:
    df.write.options(**_LARGE_ROW_WRITE_OPTIONS).partitionBy(*partition_by).parquet(
        path
    )
    return spark.read.schema(df.schema).parquet(path)


def _make_materializer(base_dir: str) -> Callable[[DataFrame], DataFrame]:
    return lambda df: _store(df, f"{base_dir}/{uuid4().hex}", df.sparkSession)


def _read_part(
    spark: SparkSession, model: KatzModel, table: str, part: int
) -> DataFrame:
    df = spark.read.schema("shard long, payload binary, part long").parquet(
        f"{model.path}/{table}"
    )
    return df.filter(col("part") == part).select(
        "shard", "payload", lit(table).alias("table")
    )


def _count_tokens(blocks: DataFrame) -> int:
    return blocks.agg(F.sum("tokens")).first()[0] or 0


def _map_blocks_to_messages(
    blocks: DataFrame, build_messages: Callable[[int, bytes], pa.Table]
) -> DataFrame:
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, content in zip(batch["block"], batch["content"]):
                yield from build_messages(block.as_py(), content.as_py()).to_batches()

    return blocks.select("block", "content").mapInArrow(
        process_partition, MESSAGE_SCHEMA
    )


def _map_blocks_with_replies(
    blocks: DataFrame,
    replies: DataFrame,
    func: Callable[[pa.Table, list[np.ndarray]], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block's row and its replies, passed as arrays aligned with the block's keys."""
    cogrouped = blocks.groupBy("block").cogroup(replies.groupBy("sender"))
    return cogrouped.applyInArrow(
        lambda block, received: func(block, concat_replies(received, "part", "zone")),
        schema,
    )


def _send_occurrences(
    routes: ShardRouter, order: int, block: int, content: bytes
) -> pa.Table:
    ngrams = BlockNgrams(content, order)
    return routes.send(block, ngrams.keys, [ngrams.occurrences().astype(np.uint32)])


def _aggregate_ngram_counts(
    occurrences: DataFrame, order: int, cutoff: int
) -> DataFrame:
    """Sum n-gram counts per shard, emitting one ``total`` row per shard and one ``reply`` row per message.

    The ``kind`` column holds the row type. A total row contains the shard's counts and counts of counts (``spectra``).
    Replies contain the total for each key and assign exactly one sender as the owner of each n-gram.
    """
    n_bins = cutoff + 2

    def aggregate_shard(received: pa.Table) -> pa.Table:
        inbox = Inbox(received)
        totals = inbox.sums[0].astype(np.int64)
        bin_ids = (
            (ngram_order(inbox.keys).astype(np.int64) - 1) * n_bins
            + np.minimum(totals, n_bins)
            - 1
        )
        downcast_totals = totals.astype(np.min_scalar_type(totals.max()))
        replies = inbox.reply([downcast_totals, totals > 0])
        counts_of_counts = [
            np.bincount(bin_ids[totals > 0], minlength=order * n_bins),
            *[None] * len(replies),
        ]
        return (
            pa.concat_tables(
                [
                    build_replies(
                        received[:1], [pack(delta_encode(inbox.keys), downcast_totals)]
                    ),
                    replies,
                ]
            )
            .append_column("spectra", pa.array(counts_of_counts, pa.list_(pa.int64())))
            .append_column("kind", pa.array(["total", *["reply"] * len(replies)]))
        )

    return occurrences.groupBy("zone").applyInArrow(
        aggregate_shard, f"{MESSAGE_SCHEMA}, spectra array<long>, kind string"
    )


def _build_counted_block(
    block: pa.Table, counts: np.ndarray, smoothing: Smoothing
) -> CountedBlock:
    return CountedBlock(
        BlockNgrams(block["content"][0].as_py(), smoothing.order),
        counts.astype(np.int64),
        smoothing,
    )


def _send_backoff_terms(
    routes: ShardRouter,
    smoothing: Smoothing,
    block: pa.Table,
    replies: list[np.ndarray],
) -> pa.Table:
    counts, is_owned = replies
    counted = _build_counted_block(block, counts, smoothing)
    leftover_mass, lower_order_mass = counted.backoff_terms(is_owned)
    mask = leftover_mass > 0
    return routes.send(
        block["block"][0].as_py(),
        counted.grams.keys[mask],
        [leftover_mass[mask], lower_order_mass[mask]],
    )


def _compute_shard_backoff(received: pa.Table) -> pa.Table:
    inbox = Inbox(received)
    return pa.table(
        {
            "zone": received["zone"][:1],
            "payload": [pack(delta_encode(inbox.keys), log_backoff(*inbox.sums))],
        }
    )


def _send_keys(
    routes: ShardRouter, model: KatzModel, part: int, block: int, content: bytes
) -> pa.Table:
    keys = BlockNgrams(content, model.smoothing.order).keys
    return routes.send(
        block, keys[routes.shard_of(keys) * model.parts // model.shards == part]
    )


def _lookup_shard_keys(requests: pa.Table, stored: pa.Table) -> pa.Table:
    """Reply with the count and log backoff weight of each key. Missing values default to 0."""
    tables = {
        name: [np.zeros(0, np.uint64), np.zeros(0, np.uint8)]
        for name in ("counts", "backoffs")
    }
    tables.update(zip(stored["table"].to_pylist(), unpack_payloads(stored)))
    lookups = [
        (np.cumsum(key_deltas), np.pad(values, (0, 1)))
        for key_deltas, values in tables.values()
    ]
    queries = (np.cumsum(key_deltas) for (key_deltas,) in unpack_payloads(requests))
    replies = [
        pack(
            *(
                values[lookup_indices(model_keys, keys)]
                for model_keys, values in lookups
            )
        )
        for keys in queries
    ]
    return build_replies(requests, replies)


def _score_block(
    smoothing: Smoothing, block: pa.Table, replies: list[np.ndarray]
) -> pa.Table:
    counts, log_backoffs = replies
    counted = _build_counted_block(block, counts, smoothing)
    offsets = counted.grams.offsets
    word_counts = counted.counts[counted.grams.ending_at[1]]
    unigram_log_probs = np.log10(
        (word_counts + 1) / (smoothing.tokens + smoothing.vocabulary + 1)
    )
    katz_log_probs = counted.log_probabilities(
        log_backoffs, smoothing.order, np.arange(offsets[-1], dtype=np.int32)
    )
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "n_tokens": np.diff(offsets),
            "n_known": count_per_row(word_counts > 0, offsets),
            "unigram_score": np.add.reduceat(unigram_log_probs, offsets[:-1]),
            "score": np.add.reduceat(katz_log_probs, offsets[:-1]),
        }
    )
