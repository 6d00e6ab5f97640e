"""Entry points for model training and inference. Held-out rows include their ground truth for evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from porchlight.functions.geo import has_valid_coordinates
from porchlight.functions.status import OK
from porchlight.functions.text import clean_notice, is_blank
from porchlight.kinds import PREMISE, STATUS
from porchlight.plans.addresses.quality import with_official_city
from porchlight.plans.matching.reports import with_match_stage_flags
from porchlight.plans.models.cities import predict_cities
from porchlight.plans.models.durations import build_outage_features, predict_durations
from porchlight.plans.models.holdout import is_held_out
from porchlight.plans.models.matches import score_addresses
from porchlight.plans.models.phases import predict_phases
from porchlight.plans.models.templates import assign_templates, summarize_templates
from porchlight.plans.responses.premises import get_latest_answers
from porchlight.plans.responses.statuses import (
    get_latest_statuses,
    extract_raw_messages,
    readings,
)
from porchlight.sources.dataset import Dataset
from porchlight.sources.scratch import checkpoint


def notice_phase_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the outage phase of each premise's current notice and of the labelled notices not used for training."""
    dataset = Dataset(spark, data_dir)
    labels = dataset.table("message_labels").withColumn(
        "text", coalesce(clean_notice("message"), lit(""))
    )
    is_training = isnotnull("phase") & ~is_held_out("label_id")
    non_training_notices = labels.filter(~is_training).selectExpr(
        "'label' AS source",
        "string(label_id) AS item_id",
        "phase AS known_phase",
        "text",
    )
    current_notices = get_latest_statuses(dataset.raw_log(STATUS)).filter(
        col("outcome") == OK
    )
    current_notices = current_notices.selectExpr(
        "'premise' AS source", "premise_id AS item_id", "status AS text"
    )
    notices = non_training_notices.unionByName(
        current_notices, allowMissingColumns=True
    )
    return predict_phases(labels.filter(is_training), notices).drop("text")


def missing_city_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the city from coordinates for held-out addresses and those with a blank or misspelt city."""
    dataset = Dataset(spark, data_dir)
    addresses = with_official_city(
        dataset.addresses.filter(has_valid_coordinates()), dataset.postal_areas
    ).selectExpr(
        "address_id",
        "IF(official IS NULL, NULL, city_key) AS known_city",
        "latitude",
        "longitude",
    )
    is_training = isnotnull("known_city") & ~is_held_out("address_id")
    return predict_cities(
        addresses.filter(is_training), addresses.filter(~is_training)
    ).drop("latitude", "longitude")


def match_likelihood_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out address's account match probability, so long runs can prioritize likely matches."""
    dataset = Dataset(spark, data_dir)
    match_stages = with_match_stage_flags(
        dataset.addresses, get_latest_answers(dataset.log(PREMISE))
    )
    is_matched = col("city_matched") & ~is_blank("city")
    labelled = checkpoint(
        match_stages.select(*dataset.addresses.columns, is_matched.alias("matched"))
    )
    held_out = is_held_out("address_id")
    return score_addresses(
        labelled.filter(~held_out), labelled.filter(held_out)
    ).select("address_id", "matched", "score")


def outage_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of ongoing outages and of held-out outages that have ended."""
    dataset = Dataset(spark, data_dir)
    outages = build_outage_features(
        readings(dataset.log(STATUS)), dataset.account_cache
    )
    is_training = isnotnull("hours") & ~is_held_out("response_id")
    predictions = predict_durations(
        outages.filter(is_training), outages.filter(~is_training)
    )
    return predictions.select(
        "premise_id", "spell", "started_at", "hours", "predicted_hours"
    )


def notice_template_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct notice text with its template and additions, such as greetings and advice."""
    return assign_templates(extract_raw_messages(Dataset(spark, data_dir).log(STATUS)))


def notice_template_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the logged notices as templates for staff review, with slots for places, times and references."""
    return summarize_templates(notice_template_assignment(spark, data_dir))
