"""Extraction of premises from address search responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from porchlight.functions.text import sanitize_address
from porchlight.kinds import PREMISE
from porchlight.plans.responses.bodies import get_latest_accepted, parse_bodies

DETAIL_COLUMNS = ("address", "street_number", "city", "zip", "service_type")


def get_latest_answers(log: DataFrame) -> DataFrame:
    """Return one row per logged search, with ``items`` from its latest valid response, or null if there is none."""
    return get_latest_accepted(parse_bodies(log, PREMISE), PREMISE, ["items"])


def explode_premises(responses: DataFrame) -> DataFrame:
    """Explode ``items`` into one row per element, with its zero-based ``pos``, ``premise_id`` and detail columns."""
    item = col("_item")
    fields = {
        "premise_id": item["pId"],
        "address": sanitize_address(item["address"]),
        "street_number": item["streetNumber"],
        "city": item["city"],
        "zip": item["zip"],
        "service_type": item["serviceType"],
    }
    return (
        responses.select("*", posexplode("items").alias("pos", "_item"))
        .withColumns(fields)
        .drop("items", "_item")
    )
