"""Check the physical plan properties that determine whether a job scales."""

import contextlib
import io
import re
import threading
from datetime import datetime

import pytest
from pyspark.sql.functions import isnotnull

from porchlight import catalog
from porchlight.kinds import STATUS
from porchlight.sources.dataset import Dataset

# Jobs run some steps concurrently, and redirecting stdout affects the whole process.
STDOUT_LOCK = threading.Lock()


def explain_plan(df) -> str:
    with STDOUT_LOCK, contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@pytest.fixture
def plans(spark, awkward_dir, monkeypatch):
    """Return an entry point runner that captures the plan of every DataFrame checkpointed, written or returned."""
    df_class = type(spark.range(1))
    captured_plans = []

    def capture_plan(action):
        def wrapper(df):
            captured_plans.append(explain_plan(df))
            return action(df)

        return wrapper

    monkeypatch.setattr(df_class, "checkpoint", capture_plan(df_class.checkpoint))
    monkeypatch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))

    def run_entry_point(name, data_dir=awkward_dir):
        result_df = catalog.entry_points()[name](spark, data_dir)
        return "\n".join([*captured_plans, explain_plan(result_df)])

    return run_entry_point


@pytest.mark.parametrize(
    "name",
    [
        "account_append",
        "address_status",
        "city_running_count",
        "city_spelling_suggestions",
        "nearest_resolved_status",
        "outage_hourly_by_city",
        "peak_request_rate",
    ],
)
def test_execution_stays_parallel_and_in_the_jvm(plans, name):
    assert not re.findall(
        "SinglePartition|CartesianProduct|NestedLoopJoin|EvalPython|InPandas",
        plans(name),
    )


@pytest.mark.parametrize(
    ("name", "logs"),
    [("account_rebuild", 2), ("status_history", 1), ("stale_accounts", 1)],
)
def test_each_log_is_parsed_once(plans, sample_dir, name, logs):
    assert plans(name, sample_dir).count("parseJson") == logs


@pytest.mark.parametrize(
    "name", ["peak_request_rate", "approx_latency_quantiles", "approx_hot_lookup_keys"]
)
def test_load_reports_prune_body_column(plans, name):
    schemas = re.findall("ReadSchema: (.*)", plans(name))
    assert schemas and not any("body" in schema for schema in schemas)


@pytest.mark.parametrize(
    ("name", "reduction"),
    [
        ("classify_status", "partial_max_by"),
        ("dedupe_accounts", "partial_min_by"),
        ("spot_check_sample", "25, Partial"),
    ],
)
def test_groups_are_reduced_before_the_shuffle(plans, name, reduction):
    assert reduction in plans(name)


@pytest.mark.parametrize("name", ["classify_status", "account_refresh"])
def test_status_bodies_are_shuffled_once(plans, sample_dir, name):
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput .*\b(?:body|valueWithExtremumOrdering)#",
                plans(name, sample_dir),
            )
        )
        == 1
    )


def test_time_filter_is_pushed_down_to_scan(spark, awkward_dir):
    log_df = Dataset(spark, awkward_dir, fetched_before=datetime(2024, 1, 10)).log(
        STATUS
    )
    [pushed_filters] = re.findall(
        "PushedFilters: (.*)", explain_plan(log_df.where(isnotnull("premise_id")))
    )
    assert (
        "LessThan(fetched_at" in pushed_filters
        and "IsNotNull(premise_id)" in pushed_filters
    )
