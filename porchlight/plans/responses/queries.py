"""Entry points that flatten, clean and validate logged responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from porchlight.functions import text
from porchlight.kinds import PREMISE, STATUS
from porchlight.plans.responses.premises import (
    DETAIL_COLUMNS,
    get_latest_answers,
    explode_premises,
)
from porchlight.plans.responses.statuses import (
    extract_cleaned_messages,
    classify_responses,
    get_latest_statuses,
)
from porchlight.plans.responses.validation import find_invalid_candidate_fields
from porchlight.sources.dataset import Dataset


def parse_premises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed, cleaned premises from the latest valid response to each search."""
    premises = explode_premises(
        get_latest_answers(Dataset(spark, data_dir).log(PREMISE))
    )
    return premises.select(
        "search_address",
        "pos",
        "response_id",
        "fetched_at",
        "premise_id",
        *DETAIL_COLUMNS
    )


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and clean every logged notice, including earlier ones that are never used as a status."""
    return extract_cleaned_messages(Dataset(spark, data_dir).log(STATUS))


def classify_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each premise's current outcome and status text."""
    statuses = get_latest_statuses(Dataset(spark, data_dir).raw_log(STATUS))
    return statuses.select("premise_id", "fetched_at", "outcome", "status")


def candidate_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate premises with missing or oversized fields that would fail a database load."""
    data = Dataset(spark, data_dir)
    return find_invalid_candidate_fields(
        get_latest_answers(data.log(PREMISE)), get_latest_statuses(data.raw_log(STATUS))
    )


def last_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last raw message of each logged notice list."""
    classified = classify_responses(Dataset(spark, data_dir).log(STATUS)).filter(
        "items IS NOT NULL"
    )
    return classified.select(
        "response_id", "premise_id", "outcome", "message"
    ).distinct()


def scrub_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw address in the latest responses with the sanitized form used for storage."""
    responses = get_latest_answers(Dataset(spark, data_dir).log(PREMISE))
    raw_addresses = responses.select(
        "search_address", posexplode("items.address").alias("pos", "returned")
    )
    return raw_addresses.withColumn("address", text.sanitize_address("returned"))


def replace_nbsp_escape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the first cleaning step to the labelled notices, replacing double-escaped non-breaking spaces."""
    labels = Dataset(spark, data_dir).table("message_labels")
    return labels.select(
        "label_id", text.replace_nbsp_escape("message").alias("message")
    )


def strip_nonprintable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply both cleaning steps to the labelled notices, leaving only printable ASCII."""
    labels = Dataset(spark, data_dir).table("message_labels")
    return labels.select("label_id", text.clean_notice("message").alias("message"))
