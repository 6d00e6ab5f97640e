"""Corpus pipeline from raw documents to token ids: quality filter, deduplicate, redact secrets, mix and tokenize.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages process texts
without truncation, drop input columns outside the ``documents`` schema, and return no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from porchlight.llm import corpus
from porchlight.llm.near_duplicates import drop_near_duplicates
from porchlight.llm.pieces import encode_pieces, load_vocabulary
from porchlight.llm.secret_scan import redact_secrets
from porchlight.sources.scratch import stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the ``labels`` table.

    Duplicate rows are kept or dropped together, as are all null, empty and blank texts. With no labels, all rows pass.
    """
    scored = corpus.with_quality_score(
        docs.select(*corpus.DOCUMENT_COLUMNS),
        corpus.read_table(spark, sf_dir, "labels"),
    )
    return scored.filter(col("score") >= corpus.MIN_QUALITY).drop("score")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates (five-word shingles, similarity threshold 0.8), keeping the lowest id in each cluster.

    Duplicate rows are reduced to one. Rows with no id or no words are not clustered and are all kept.
    """
    return drop_near_duplicates(docs.select(*corpus.DOCUMENT_COLUMNS))


def redact_live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials that look live and recompute ``n_chars`` for affected rows. Copied examples are not redacted.

    All rows are kept, including duplicates, and null texts stay null. A null source is not counted as an owner.
    """
    redacted = redact_secrets(
        corpus.with_secrets(docs.select(*corpus.DOCUMENT_COLUMNS))
    )
    n_chars = when(size("secrets") > 0, length("text")).otherwise(col("n_chars"))
    return redacted.withColumn("n_chars", n_chars).drop("secrets")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target domain, language and source weights, emitting one row each time a document is sampled.

    A null language or source forms its own group. Texts with no words are dropped; duplicate rows are sampled together.
    """
    return corpus.build_training_mix(docs.select(*corpus.DOCUMENT_COLUMNS)).select(
        *corpus.DOCUMENT_COLUMNS
    )


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids and verify that they decode back to the original.

    All rows are kept, including duplicates. A null or empty text produces no token ids.
    """
    return encode_pieces(
        docs.select(*corpus.DOCUMENT_COLUMNS), load_vocabulary(), verify=True
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("secret_scan", redact_live_secrets),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet for the next stage to read."""
    docs = corpus.read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
