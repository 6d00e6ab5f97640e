"""Corpus table schemas, plus the settings and helpers shared by the reports and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, when

from porchlight.llm.mixing import MixLevel, MixRecipe, mix_corpus
from porchlight.llm.quality_model import fit_quality_model, score_quality
from porchlight.llm.secret_scan import scan_secrets

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int",
    "conversations": "conv_id long, turn long, role string, text string",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

MIN_QUALITY = 0.3

# Sources in each domain. Unlisted sources default to the web domain.
DOMAINS = {
    "books": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7"),
    "forums": ("src8", "src9", "src10", "src11"),
}
DEFAULT_DOMAIN = "web"

RECIPE = MixRecipe(
    levels=(
        MixLevel("domain", {"web": 0.45, "books": 0.25, "news": 0.2, "forums": 0.1}),
        MixLevel(
            "lang", {"en": 0.5, "de": 0.2, "fr": 0.15, "es": 0.15}, default_weight=0.05
        ),
        MixLevel("source"),
    ),
    share=1.0,
    max_epochs=2,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the ``TABLES`` from the Parquet file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row's ``doc_id`` hashes to the given fold using CRC-32. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def is_quality_holdout() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are excluded from quality model training."""
    return in_fold(0, 5)


def with_quality_score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a quality model on the documents and non-holdout labels, and add its ``score`` column."""
    train_labels = labels.filter(~is_quality_holdout()).selectExpr(
        "doc_id", "quality AS label"
    )
    return score_quality(docs, fit_quality_model(docs, train_labels))


def with_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets``. The tables have no repository column, so each document is a repository owned by its source."""
    return scan_secrets(docs, repository=col("doc_id"), owner=col("source"))


def build_training_mix(docs: DataFrame) -> DataFrame:
    """Resample the documents according to ``RECIPE``, adding ``domain``, ``n_tokens`` and ``epoch``."""
    domain_cases = [
        when(col("source").isin(*sources), domain)
        for domain, sources in DOMAINS.items()
    ]
    return mix_corpus(
        docs.withColumn("domain", coalesce(*domain_cases, lit(DEFAULT_DOMAIN))), RECIPE
    )
