"""Entry points for analyzing outage history and extent."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from porchlight.kinds import STATUS
from porchlight.plans.accounts.table import premise_cities
from porchlight.plans.defaults import INCIDENT_END, INCIDENT_START
from porchlight.plans.outages import history, places, situation
from porchlight.plans.responses.statuses import get_latest_statuses, readings
from porchlight.sources.dataset import Dataset
from porchlight.sources.store import Store


def status_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each premise's statuses with their validity periods, preserving the history that refreshes overwrite."""
    periods = history.build_status_history(
        readings(Dataset(spark, data_dir).log(STATUS))
    )
    return (
        Store.open(spark, output)
        .table("status_history", history.HISTORY_SCHEMA)
        .overwrite(periods)
        .read()
    )


def outage_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, end and duration of each premise's outage intervals."""
    intervals = history.find_outage_intervals(
        readings(Dataset(spark, data_dir).log(STATUS))
    )
    return intervals.select(
        "premise_id", "spell", "started_at", "ended_at", "hours", "readings"
    )


def outage_hourly_by_city(
    spark: SparkSession,
    data_dir: str,
    start: datetime = INCIDENT_START,
    end: datetime = INCIDENT_END,
) -> DataFrame:
    """Count the cached premises known to be without power, per city and hour of an incident."""
    cities = premise_cities(Dataset(spark, data_dir).account_cache)
    return history.count_hourly_outages(
        outage_spells(spark, data_dir), cities, start, end
    )


def outage_advance_notice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the premises that lost power without advance notice, and the shortest lead time for the others."""
    return history.count_unannounced_outages(
        readings(Dataset(spark, data_dir).log(STATUS))
    )


def outage_reliability_by_city(
    spark: SparkSession, data_dir: str, end: datetime = INCIDENT_END
) -> DataFrame:
    """Compute the regulatory reliability indices for outage frequency and duration per city."""
    cities = premise_cities(Dataset(spark, data_dir).account_cache)
    return history.compute_reliability_indices(
        outage_spells(spark, data_dir), cities, end
    )


def status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up current status counts for the cached premises by zip, city and county, with a grand total."""
    data = Dataset(spark, data_dir)
    return situation.roll_up_premise_counts(
        data.account_cache, get_latest_statuses(data.raw_log(STATUS)), data.postal_areas
    )


def top_notices_by_city(spark: SparkSession, data_dir: str, size: int = 3) -> DataFrame:
    """Return the current notices that affect the most premises in each city."""
    data = Dataset(spark, data_dir)
    return situation.top_notices(
        data.account_cache, get_latest_statuses(data.raw_log(STATUS)), size
    )


def status_map_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the per-address statuses as GeoJSON partitioned by city, and read the exported files back."""
    return places.export_map(
        Dataset(spark, data_dir).worklist, Store.open(spark, output)
    ).read()


def outage_street_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group addresses without power into house number ranges for public notices and dispatchers."""
    return places.find_outage_street_ranges(Dataset(spark, data_dir).worklist)


def outage_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster addresses without power into contiguous areas for an incident map."""
    return places.find_outage_areas(Dataset(spark, data_dir).worklist)


def nearest_resolved_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a status for each unresolved address based on its nearest resolved neighbour."""
    return places.suggest_from_neighbours(Dataset(spark, data_dir).worklist)
