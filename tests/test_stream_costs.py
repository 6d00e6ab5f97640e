"""Memory and shuffle costs of the streaming jobs, measured from the Spark event log."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from porchlight.kinds import KINDS
from porchlight.schemas import DATE, LONG, build_schema
from porchlight.session import get_shuffle_partitions
from porchlight.sources.daily import DailyLog
from porchlight.streaming import alerts, queries
from tests.support import (
    account,
    assert_same_rows,
    call,
    notices_body,
    premise,
    premises_body,
    read_table,
    count_rows_read,
    run_sql,
    count_shuffled_rows,
    task_metrics,
    values,
    write_tables,
)
from tests.test_streaming import StreamInputs

BACKFILLS = [
    queries.stream_city_outage_board,
    queries.stream_failure_sessions,
    queries.stream_premise_directory,
    queries.stream_status_refresh,
    queries.stream_lookup_error_windows,
]


@pytest.mark.parametrize("query", BACKFILLS)
def test_backfill_writes_all_rows_without_buffering(
    spark, awkward_dir, tmp_path, monkeypatch, query
):
    monkeypatch.setattr(queries, "backfill", lambda _, *replays: replays)
    for replay_index, replay in enumerate(query(spark, awkward_dir)):
        with task_metrics(spark, tmp_path / str(replay_index)) as tasks:
            for batch_index in range(replay.deliveries):
                replay.deliver(batch_index)
        assert {
            task["Peak Execution Memory"]
            for task in tasks
            if task["Output Metrics"]["Records Written"]
        } == {0}
        assert values(spark.read.parquet(f"{replay.folder}/delivered/*")) == values(
            replay.rows
        )


@pytest.fixture(scope="module")
def long_logs_dir(tmp_path_factory):
    """Write 6,000 cached premises, each with a search response and three failed then three successful lookups."""
    ids = [str(n) for n in range(6000)]
    bodies = [None, None, None, *map(notices_body, ("warned", "off", "back"))]
    return write_tables(
        tmp_path_factory.mktemp("long_logs"),
        account_cache=[account(n, key) for n, key in enumerate(ids)],
        premise_responses=[
            call(n, key, premises_body(premise(key)), n / 1000)
            for n, key in enumerate(ids)
        ],
        status_responses=[
            call(n, key, bodies[n // len(ids)], n / len(ids))
            for n, key in enumerate(ids * len(bodies))
        ],
    )


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Lower the task, file and batch size thresholds so that test data is treated as large input."""
    monkeypatch.setattr("porchlight.session.ROWS_PER_TASK", 1500)
    monkeypatch.setattr("porchlight.streaming.replay.ROWS_PER_FILE", 750)
    monkeypatch.setattr("porchlight.sources.daily.SMALL_BATCH_ROWS", 300)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield 1500
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (queries.stream_failure_sessions, "failure_sessions"),
        (queries.stream_premise_directory, "premise_directory"),
        (queries.stream_status_refresh, "refreshed_accounts"),
        (queries.stream_lookup_error_windows, "failure_windows"),
    ],
)
def test_rows_per_task_stay_bounded_for_large_logs(
    spark, long_logs_dir, small_tasks, tmp_path, query, expected
):
    initial_partitions = get_shuffle_partitions(spark)
    with task_metrics(spark, tmp_path / "log") as tasks:
        result = query(spark, long_logs_dir).toArrow()
    assert_same_rows(result, run_sql(long_logs_dir, expected))
    rows_per_task = [
        task["Input Metrics"]["Records Read"]
        + task["Shuffle Read Metrics"]["Total Records Read"]
        for task in tasks
        if task["Peak Execution Memory"] > 2**20
    ]
    assert 0 < max(rows_per_task) <= small_tasks
    assert get_shuffle_partitions(spark) == initial_partitions


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (queries.stream_address_resume, "resolved_arrivals"),
        (queries.stream_account_discovery, "sighted_premises"),
        (queries.stream_status_changes, "status_changes"),
        (queries.stream_city_outage_board, "outage_board"),
        (queries.stream_response_archive, "response_archive"),
    ],
)
def test_backfill_returns_same_rows_with_more_partitions(
    spark, awkward_dir, monkeypatch, query, expected
):
    min_log_rows = min(len(read_table(awkward_dir, kind.log_table)) for kind in KINDS)
    monkeypatch.setattr("porchlight.session.ROWS_PER_TASK", min_log_rows // 4)
    monkeypatch.setattr("porchlight.sources.daily.SMALL_BATCH_ROWS", 0)
    result_df = query(spark, awkward_dir)
    assert get_shuffle_partitions(result_df.sparkSession) > get_shuffle_partitions(
        spark
    )
    assert_same_rows(result_df.toArrow(), run_sql(awkward_dir, expected))


def test_deduplication_shuffles_large_batch_and_stored_keys_once(spark, tmp_path):
    log = DailyLog(
        spark, str(tmp_path / "seen"), build_schema(id=LONG, day=DATE), ["id"]
    )
    df = spark.range(120_000).withColumn("day", lit(date(2024, 1, 8)))
    log.append(df.filter("id < 1000"))
    with task_metrics(spark, tmp_path / "log") as tasks:
        new_id_counts = values(log.unseen(df.union(df.filter("id < 2000"))), "id")
    assert new_id_counts == {(n,): 1 for n in range(1000, 120_000)}
    assert count_shuffled_rows(tasks) < 124_000


def test_backfill_of_empty_log_returns_no_rows(spark, empty_dir):
    assert queries.stream_failure_sessions(spark, empty_dir).isEmpty()


def test_alerts_shuffle_each_reading_twice_and_its_id_once(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr("porchlight.operators.joins.MIN_SLICE_ROWS", 1000)
    calls = [
        call(n, str(n % 50), notices_body("warned" if n < 2500 else "off"), n / 10)
        for n in range(5000)
    ]
    inbox = StreamInputs(spark, tmp_path)
    job = alerts.alert_on_changes(inbox.statuses, store)
    inbox.drop_calls(*calls)
    with task_metrics(spark, tmp_path / "log") as tasks:
        job.catch_up()
    assert values(job.read(), "old_status", "new_status") == {("warned", "off"): 50}
    assert 0 < count_shuffled_rows(tasks) < 3.2 * len(calls)


def test_alerts_scan_batch_and_stored_readings_three_times_each(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr("porchlight.sources.daily.SMALL_BATCH_ROWS", 0)
    keys = ["hot" if n % 10 == 0 else str(n % 50) for n in range(5000)]
    calls = [
        call(n, key, notices_body("warned" if n < 2500 else "off"), n / 10)
        for n, key in enumerate(keys)
    ]
    inbox = StreamInputs(spark, tmp_path)
    job = alerts.alert_on_changes(inbox.statuses, store)
    inbox.drop_calls(*calls)
    with task_metrics(spark, tmp_path / "log") as tasks:
        job.catch_up()
    assert values(job.read(), "old_status", "new_status") == {
        ("warned", "off"): len(set(keys))
    }
    assert 0 < count_rows_read(tasks) < 6.5 * len(calls)


@pytest.mark.parametrize("small_batch_rows", [100, 0])
def test_alerts_skip_duplicates_and_batches_without_readings(
    spark, store, tmp_path, monkeypatch, small_batch_rows
):
    monkeypatch.setattr("porchlight.sources.daily.SMALL_BATCH_ROWS", small_batch_rows)
    warned, off, back = (
        call(n, "1", notices_body(text), 1440 * n)
        for n, text in enumerate(["warned", "off", "back"])
    )
    invalid_calls = [call(10, None, notices_body("off")), call(11, "1", None)]
    inbox = StreamInputs(spark, tmp_path)
    job = alerts.alert_on_changes(inbox.statuses, store)
    for batch in (invalid_calls, [warned, back, back], [warned, off, back]):
        inbox.drop_calls(*batch)
        job.catch_up()
    assert values(job.read(), "old_status", "new_status") == {
        ("warned", "off"): 1,
        ("off", "back"): 1,
    }
    assert values(spark.read.parquet(f"{store.folder}/readings"), "response_id") == {
        (0,): 1,
        (1,): 1,
        (2,): 1,
    }
