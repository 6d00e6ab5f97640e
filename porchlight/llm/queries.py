"""Entry points that apply one operator to a whole corpus. Each takes a SparkSession and the input table directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from porchlight.llm import corpus
from porchlight.llm.katz import fit_katz, score_katz
from porchlight.llm.licenses import scan_licenses
from porchlight.llm.near_duplicates import ShingleSimilarity, find_near_duplicates
from porchlight.llm.pieces import encode_pieces, load_vocabulary
from porchlight.llm.quality_rules import (
    REPEATED_PASSAGES,
    TOO_SHORT,
    apply_cascade,
    plan_cascade,
)
from porchlight.llm.secret_scan import BASIC_DETECTORS, LIVE, SHARED


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.read_table(spark, folder, "documents").select("doc_id", "text")


def _to_sorted_csv(names: Column) -> Column:
    return array_join(sort_array(array_distinct(names)), ",")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and flag the one to keep in each group."""
    return find_near_duplicates(_read_texts(spark, folder), ShingleSimilarity(words=4))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report licence mentions and notices per document. ``score`` is the highest template containment, or 0."""
    return scan_licenses(_read_texts(spark, folder)).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        _to_sorted_csv(col("mentions.label")).alias("base_labels"),
        _to_sorted_csv(concat("mentions.label", "notices.label")).alias("labels"),
        coalesce(array_max("notices.containment"), lit(0.0)).alias("score"),
        size("notices").cast("long").alias("n_notices"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Build a training mix weighted by domain, language and source, with one row per document occurrence."""
    training_mix = corpus.build_training_mix(
        corpus.read_table(spark, folder, "documents")
    )
    return training_mix.select(
        "doc_id", "domain", "lang", "source", "epoch", "n_tokens"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute document log10 probabilities under a Katz model and an add-one baseline, holding out 1 of 7 folds."""
    docs = _read_texts(spark, folder)
    is_holdout = corpus.in_fold(2, 7)
    model = fit_katz(docs.filter(~is_holdout))
    return score_katz(docs, model).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.smoothing.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def quality_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's text statistics, whether it is too short or repetitive and whether it passes all rules."""
    docs = _read_texts(spark, folder)
    stat_cols = (
        "n_words",
        "n_word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    rule_results = apply_cascade(docs, plan_cascade(docs), report=stat_cols)
    # These two rules use only the reported counts, so they can also be evaluated as Column expressions on the result.
    base_failed = TOO_SHORT.rejects(rule_results) | REPEATED_PASSAGES.rejects(
        rule_results
    )
    report = rule_results.select(
        "doc_id", *stat_cols, base_failed.alias("base_failed"), "kept"
    )
    return report.withColumnRenamed("n_word_chars", "word_chars")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality. Holdout labels are excluded from training."""
    scored = corpus.with_quality_score(
        _read_texts(spark, folder), corpus.read_table(spark, folder, "labels")
    )
    predicted = (col("score") >= corpus.MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id",
        corpus.is_quality_holdout().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def piece_encoding(
    spark: SparkSession, folder: str, model_file: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they round-trip to the original text."""
    return encode_pieces(
        _read_texts(spark, folder), load_vocabulary(model_file), verify=True
    )


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report credential locations per document and how many appear live, without exposing the secret values.

    ``spans`` lists all findings from the basic detectors, plus other findings that are not examples or placeholders.
    Each span covers the full match. ``value_spans`` covers only the secret value, excluding the name it is assigned to.
    """
    kinds = [detector.kind for detector in BASIC_DETECTORS]

    def count_findings(field: str, *values: str) -> Column:
        return size(
            F.filter("secrets", lambda secret: secret[field].isin(*values))
        ).cast("long")

    def format_spans(findings: Column, start_field: str = "start") -> Column:
        spans = transform(
            findings,
            lambda secret: concat_ws(
                ":", secret["kind"], secret[start_field], secret["end"]
            ),
        )
        return array_join(spans, ",")

    basic_findings = F.filter("secrets", lambda secret: secret["kind"].isin(kinds))
    reported = F.filter(
        "secrets",
        lambda secret: secret["kind"].isin(kinds)
        | secret["verdict"].isin(LIVE, SHARED),
    )
    return corpus.with_secrets(
        corpus.read_table(spark, folder, "documents").select("doc_id", "text", "source")
    ).select(
        "doc_id",
        *(count_findings("kind", kind).alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(basic_findings), 256).alias("base_sha256"),
        format_spans(reported).alias("spans"),
        format_spans(reported, "value_start").alias("value_spans"),
        array_join(reported["verdict"], ",").alias("verdicts"),
        count_findings("verdict", LIVE, SHARED).alias("n_live_looking"),
        coalesce(array_max("secrets.owners"), lit(0)).alias("most_owners"),
    )
