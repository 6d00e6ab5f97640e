"""Entry points for monitoring the remote service."""

from pyspark.sql import DataFrame, SparkSession

from porchlight.kinds import STATUS
from porchlight.plans.accounts.table import premise_cities
from porchlight.plans.monitoring import health, load
from porchlight.plans.monitoring.health import union_lookup_kinds
from porchlight.sources.dataset import Dataset


def _load_graded_calls(dataset: Dataset) -> DataFrame:
    return union_lookup_kinds(lambda kind: health.grade_calls(dataset.log(kind), kind))


def lookup_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly calls, retries, failures by type and latency for both lookup kinds."""
    return health.hourly_health(_load_graded_calls(Dataset(spark, data_dir)))


def congestion_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of service congestion, to identify lookups worth retrying."""
    return health.find_congestion(_load_graded_calls(Dataset(spark, data_dir)))


def response_shape_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the key sets seen in response items each day, to detect schema drift."""
    dataset = Dataset(spark, data_dir)
    return union_lookup_kinds(
        lambda kind: health.count_daily_item_shapes(dataset.log(kind), kind)
    )


def peak_request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest 60-second window of each hour, for tuning the number of workers."""
    dataset = Dataset(spark, data_dir)
    return load.peak_load(
        union_lookup_kinds(
            lambda kind: dataset.calls(kind).select("response_id", "fetched_at")
        )
    )


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily median and tail latency for both lookup kinds, for setting timeouts and estimating run times."""
    dataset = Dataset(spark, data_dir)
    return union_lookup_kinds(lambda kind: load.latency_quantiles(dataset.calls(kind)))


def approx_hot_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the search addresses and premises that account for a large share of calls."""
    dataset = Dataset(spark, data_dir)
    return union_lookup_kinds(
        lambda kind: load.find_hot_keys(dataset.calls(kind), kind)
    )


def approx_daily_premises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report refresh coverage as daily and cumulative counts of the premises looked up in each city."""
    dataset = Dataset(spark, data_dir)
    return load.daily_coverage(
        dataset.calls(STATUS), premise_cities(dataset.account_cache)
    )
