"""Learned quality scoring: pooled random-indexing word vectors fed to a small calibrated neural network."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, expr, lit, struct, xxhash64

from porchlight.llm.network import Network, fit_network
from porchlight.llm.word_vectors import WordVectors, learn_word_vectors
from porchlight.sources.scratch import stage


@dataclass(frozen=True)
class QualityModel:
    """Text quality classifier using only word features. Its word vectors are stored in a session-scoped table."""

    vectors: WordVectors
    network: Network


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    hidden: int = 32,
    steps: int = 3000,
    seed: int = 0,
) -> QualityModel:
    """Train word vectors on all of ``docs`` and the network on a bounded sample of labelled documents.

    Labels with a null id, a null value or no matching document are ignored. Multiple labels for one id are averaged,
    and documents sharing an id yield a single training example. With no training examples, every text scores 0.5.

    Args:
        labels: ``doc_id`` and ``label`` columns, where 1 is high quality and 0 is low quality.
        max_examples: Maximum number of labelled ids, sampled by seeded hash. Bounds both the broadcast ids and the
            pooled vectors (800 bytes each) collected to the driver for training.
        hidden: Number of hidden units.
        steps: Number of gradient steps.
    """
    vectors = learn_word_vectors(docs)
    targets = (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    sample = (
        targets.withColumn("draw", xxhash64("doc_id", lit(seed)))
        .orderBy("draw", "doc_id")
        .limit(max_examples)
    )
    sample = broadcast(stage(sample.withColumnRenamed("doc_id", "key")))
    labelled_docs = docs.selectExpr("doc_id AS key", "text").join(
        sample, "key", "left_semi"
    )
    pooled = (
        vectors.pool(labelled_docs, most_passes=1)
        .groupBy("key")
        .agg(F.min("pooled").alias("pooled"))
    )
    examples = pooled.join(sample, "key").toArrow().sort_by("draw")
    features = (
        examples["pooled"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, vectors.pooled_width)
    )
    return QualityModel(
        vectors,
        fit_network(features, examples["label"].to_numpy(), hidden, steps, seed),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the calibrated probability that a document is high quality, rounded to nine decimals.

    Null, empty and blank texts are scored as the zero vector; long texts are not truncated. All rows are preserved,
    including duplicates, and an existing ``score`` column is overwritten. Empty input returns no rows.
    """
    # In the join key, the id spreads identical texts across tasks and the text distinguishes rows that share an id.
    join_key = expr(
        "unhex(md5(coalesce(string(doc_id), '') || ':' || coalesce(text, '')))"
    ).alias("key")
    network = model.network
    # Floating-point error in matrix products depends on the batch shape. Round so identical texts get identical scores.
    pooled = model.vectors.pool(
        docs.select(join_key, "text"),
        lambda x: network.probabilities(x).round(9)[:, None],
    )
    scores = pooled.groupBy("key").agg(F.min(col("pooled")[0]).alias("score"))
    keyed_docs = docs.drop("score").select(join_key, struct("*").alias("row"))
    return keyed_docs.join(scores.hint("shuffle_hash"), "key", "left").select(
        "row.*", "score"
    )
