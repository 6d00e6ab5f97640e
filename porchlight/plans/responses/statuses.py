"""Extraction of statuses from notice lookup responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    isnotnull,
    lit,
    posexplode,
    when,
)

from porchlight.functions.status import (
    EMPTY,
    ERROR,
    OK,
    RETRIEVAL_ERROR,
    last_message,
    outcome,
    status_text,
)
from porchlight.functions.text import clean_notice
from porchlight.kinds import STATUS
from porchlight.operators.joins import fits_broadcast, salted_join
from porchlight.plans.responses.bodies import (
    get_latest_accepted,
    looks_like_json,
    parse_bodies,
)
from porchlight.sources.scratch import checkpoint

_UNANSWERED_DEFAULTS = {"outcome": ERROR, "status": RETRIEVAL_ERROR}


def classify_responses(log: DataFrame) -> DataFrame:
    """Add each response's ``outcome`` and last raw ``message``. Supports streaming DataFrames."""
    messages = col("items.message")
    return parse_bodies(log, STATUS).withColumns(
        {"outcome": outcome(messages), "message": last_message(messages)}
    )


def get_latest_statuses(log: DataFrame) -> DataFrame:
    """Return one row per logged premise, with the ``outcome`` and ``status`` of its latest valid JSON response.

    Premises are polled repeatedly, so only the latest body that passes ``looks_like_json`` is parsed. In the rare
    case of a false positive, all bodies for that premise are parsed as a fallback. The result is checkpointed.
    """
    prechecked = log.withColumn("accepted", looks_like_json(col("body")))
    latest_unparsed = get_latest_accepted(prechecked, STATUS, ["body"])
    latest = checkpoint(
        _with_status_text(
            classify_responses(latest_unparsed).drop("body", "items", "accepted")
        )
    )
    is_false_positive = isnotnull("response_id") & ~col("is_json")
    ids_to_reparse = latest.filter(is_false_positive).select("premise_id")
    if ids_to_reparse.isEmpty():
        return latest.drop("is_json")
    if not fits_broadcast(ids_to_reparse):
        return _latest_statuses_full_parse(log)
    reparsed = _latest_statuses_full_parse(
        log.join(broadcast(ids_to_reparse), "premise_id", "left_semi")
    )
    return latest.filter(~is_false_positive).drop("is_json").unionByName(reparsed)


def _latest_statuses_full_parse(log: DataFrame) -> DataFrame:
    return checkpoint(
        _with_status_text(
            get_latest_accepted(classify_responses(log), STATUS, ["outcome", "message"])
        )
    )


def _with_status_text(latest: DataFrame) -> DataFrame:
    outcome_col = coalesce("outcome", lit(ERROR))
    return latest.withColumns(
        {"outcome": outcome_col, "status": status_text(outcome_col, col("message"))}
    ).drop("message")


def replace_empty_status_text(statuses: DataFrame, replacement: str) -> DataFrame:
    """Replace the status text of premises that have no notices."""
    return statuses.withColumn(
        "status", when(col("outcome") == EMPTY, replacement).otherwise(col("status"))
    )


def with_status(df: DataFrame, statuses: DataFrame) -> DataFrame:
    """Add the ``outcome`` and ``status`` of each row's premise. Null or unmatched premise IDs count as failed lookups.

    ``df`` is evaluated twice, so it should be a scan or a checkpoint.
    """
    return salted_join(
        df, statuses.select("premise_id", *_UNANSWERED_DEFAULTS), ["premise_id"], "left"
    ).fillna(_UNANSWERED_DEFAULTS)


def with_status_for_unique_premises(
    premises: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Add the same columns as ``with_status`` without salting, since one row per premise rules out key skew."""
    return premises.join(
        statuses.select("premise_id", *_UNANSWERED_DEFAULTS), "premise_id", "left"
    ).fillna(_UNANSWERED_DEFAULTS)


def readings(log: DataFrame) -> DataFrame:
    """Return the ``status`` of every successful response, without deduplicating. Supports streaming DataFrames."""
    outcome_col = col("outcome")
    return (
        classify_responses(log.filter("premise_id IS NOT NULL"))
        .filter(outcome_col.isin(OK, EMPTY))
        .select(
            "premise_id",
            "fetched_at",
            "response_id",
            status_text(outcome_col, col("message")).alias("status"),
        )
    )


def extract_raw_messages(log: DataFrame) -> DataFrame:
    """Explode each distinct response into its raw messages, with their ``pos`` and an ``is_last`` flag."""
    call_columns = ("response_id", "premise_id", "fetched_at")
    return (
        parse_bodies(log, STATUS)
        .filter(array_size("items") > 0)
        .select(
            *call_columns, col("items.message").cast("array<string>").alias("messages")
        )
        .distinct()
        .select(
            *call_columns,
            array_size("messages").alias("size"),
            posexplode("messages").alias("pos", "message")
        )
        .selectExpr(
            "response_id",
            "pos",
            "premise_id",
            "fetched_at",
            "message",
            "pos = size - 1 AS is_last",
        )
    )


def extract_cleaned_messages(log: DataFrame) -> DataFrame:
    """Return the output of ``extract_raw_messages`` with each message cleaned."""
    return extract_raw_messages(log).withColumn("message", clean_notice("message"))
