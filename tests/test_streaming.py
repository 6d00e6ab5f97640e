"""Streaming job tests with out-of-order rows, duplicates across batches, and batch replay."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from datetime import datetime
from pathlib import Path
from random import Random
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from porchlight.kinds import PREMISE, STATUS
from porchlight.operators import filing
from porchlight.plans.defaults import RUN_TIME
from porchlight.plans.responses.premises import get_latest_answers
from porchlight.plans.responses.statuses import get_latest_statuses
from porchlight.schemas import (
    ACCOUNTS_SCHEMA,
    MASTER_ADDRESSES_SCHEMA,
    INPUT_TABLE_SCHEMAS,
)
from porchlight.session import get_shuffle_partitions
from porchlight.sources.daily import DailyLog
from porchlight.sources.dataset import Dataset
from porchlight.sources.scratch import stage
from porchlight.sources.store import Store
from porchlight.streaming import (
    accounts,
    addresses,
    alerts,
    archive,
    board,
    failures,
    queries,
)
from tests.support import (
    account,
    address,
    assert_same_rows,
    call,
    frame,
    notices_body,
    premise,
    premises_body,
    run_sql,
    values,
    write_tables,
)


class StreamInputs:
    """Input directories that tests write to, and the file source streams that read them."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.tables = []

    def stream(self, table: str):
        self.tables.append(table)
        (self.folder / table).mkdir(parents=True)
        return self.spark.readStream.schema(INPUT_TABLE_SCHEMAS[table]).parquet(
            str(self.folder / table)
        )

    @property
    def searches(self):
        return self.stream(PREMISE.log_table)

    @property
    def statuses(self):
        return self.stream(STATUS.log_table)

    def drop(self, table: str, rows) -> None:
        pq.write_table(rows, self.folder / "next.parquet")
        (self.folder / "next.parquet").rename(
            self.folder / table / f"{uuid4()}.parquet"
        )

    def drop_calls(self, *calls: dict) -> None:
        for table in self.tables:
            staging_dir = write_tables(self.folder / "draft", **{table: list(calls)})
            self.drop(table, pq.read_table(f"{staging_dir}/{table}.parquet"))


def refresh(inbox, data, store):
    store.accounts.create(data.account_cache)
    return accounts.refresh_accounts(inbox.statuses, store)


def resume(inbox, data, store):
    responses = get_latest_answers(data.log(PREMISE))
    statuses = get_latest_statuses(data.log(STATUS))
    return addresses.resolve_incoming_addresses(
        inbox.stream("address_worklist"), responses, statuses, store, RUN_TIME
    )


# Job factories, keyed by the name of the SQL file that defines the expected final result.
STREAMING_JOBS = {
    "refreshed_accounts": refresh,
    "resolved_arrivals": resume,
    "sighted_premises": lambda inbox, data, store: accounts.discover_accounts(
        inbox.searches, data.addresses, store
    ),
    "premise_directory": lambda inbox, _, store: accounts.maintain_premise_directory(
        inbox.searches, inbox.statuses, store
    ),
    "outage_board": lambda inbox, data, store: board.maintain_outage_board(
        inbox.statuses, data.account_cache, store
    ),
    "status_changes": lambda inbox, _, store: alerts.alert_on_changes(
        inbox.statuses, store
    ),
    "failure_sessions": lambda inbox, _, store: failures.monitor_retry_loops(
        inbox.statuses, store
    ),
    "failure_windows": lambda inbox, _, store: failures.monitor_failure_rate(
        inbox.statuses, store
    ),
    "response_archive": lambda inbox, _, store: archive.archive_responses(
        inbox.searches, inbox.statuses, store
    ),
}


def remove_last_checkpoint_commits(store: Store) -> None:
    """Simulate a crash after a batch is written but before Spark commits it to the checkpoint."""
    for commits_dir in Path(store.folder).glob("checkpoints/*/commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()


@pytest.fixture(scope="module")
def final_results(spark, awkward_dir, tmp_path_factory):
    def run_job(name, folder):
        inbox = StreamInputs(spark, folder / "inbox")
        store = Store.open(spark, str(folder / "store"))
        rng = Random(2)
        job = STREAMING_JOBS[name](inbox, Dataset(spark, awkward_dir), store)
        tables = {
            table: pq.read_table(f"{awkward_dir}/{table}.parquet")
            for table in inbox.tables
        }
        batch_ids = {
            table: rng.choices(range(3), k=rows.num_rows)
            for table, rows in tables.items()
        }
        for batch_id in range(3):
            for table, rows in tables.items():
                inbox.drop(
                    table,
                    rows.filter(
                        [row_batch_id == batch_id for row_batch_id in batch_ids[table]]
                    ),
                )
            job.catch_up()
            if batch_id == 1:
                remove_last_checkpoint_commits(store)
                job.catch_up()
        return job.read().toArrow()

    with ThreadPoolExecutor(5) as pool:
        yield {
            name: pool.submit(run_job, name, tmp_path_factory.mktemp(name))
            for name in STREAMING_JOBS
        }


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_result_is_independent_of_arrival_order_and_restarts(
    final_results, awkward_dir, name
):
    expected = run_sql(awkward_dir, name)
    assert expected.num_rows
    assert_same_rows(final_results[name].result(), expected)


@contextmanager
def unreadable(folder: str):
    """Temporarily overwrite every Parquet file under a directory with zeros so that any read fails."""
    original_contents = {
        file: file.read_bytes() for file in Path(folder).rglob("*.parquet")
    }
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


OFF = notices_body("Power is off")
BACK = notices_body("Power is back")
LISTED = premises_body(premise("1"))


@pytest.mark.parametrize(
    ("name", "key", "bodies", "column", "expected"),
    [
        (
            "refreshed_accounts",
            "1",
            (OFF, BACK),
            "status",
            {("Power is back",): 1, ("old",): 1},
        ),
        ("outage_board", "1", (OFF, BACK), "power_off", {(0,): 1}),
        (
            "sighted_premises",
            "12 Oak ST",
            (LISTED, LISTED),
            "last_seen_at",
            {(datetime(2024, 1, 9, 0, 2),): 1},
        ),
        ("failure_sessions", "1", (None, None), "failures", {(3,): 2}),
        ("failure_windows", "1", (None, None), "failures", {(3,): 8}),
    ],
)
def test_batch_does_not_read_files_from_previous_days(
    spark, store, tmp_path, name, key, bodies, column, expected
):
    data_dir = write_tables(
        tmp_path / "data",
        addresses=[address(1)],
        account_cache=[account(1, "1"), account(2, "2")],
    )
    inbox = StreamInputs(spark, tmp_path)
    job = STREAMING_JOBS[name](inbox, Dataset(spark, data_dir), store)
    inbox.drop_calls(*(call(minute, key, bodies[0], minute) for minute in (0, 1, 2)))
    job.catch_up()
    inbox.drop_calls(
        *(call(minute, key, bodies[1], minute) for minute in (1440, 1441, 1442))
    )
    with unreadable(store.folder):
        job.catch_up()
    assert values(job.read(), column) == expected


def test_late_reading_scans_only_adjacent_day_partitions(spark, store, tmp_path):
    inbox = StreamInputs(spark, tmp_path)
    job = alerts.alert_on_changes(inbox.statuses, store)
    inbox.drop_calls(
        *(call(day, "1", notices_body(f"day {day}"), 1440 * day) for day in range(5))
    )
    job.catch_up()
    inbox.drop_calls(
        call(10, "1", notices_body("day 1"), 60),
        call(5, "1", notices_body("day 5"), 1440 * 5),
    )
    readings_partition, changes_partition = sorted(
        Path(store.folder).rglob("day=2024-01-11")
    )
    with unreadable(readings_partition), unreadable(changes_partition):
        job.catch_up()
    assert sorted(values(job.read(), "response_id").elements()) == [
        (2,),
        (3,),
        (4,),
        (5,),
        (10,),
    ]


def test_running_job_processes_new_files(spark, store, tmp_path, uncoalesced):
    inbox = StreamInputs(spark, tmp_path)
    initial_partitions = get_shuffle_partitions(spark)
    job = board.maintain_outage_board(
        inbox.statuses, frame(spark, [account(1, "1")], ACCOUNTS_SCHEMA), store
    )
    query = job.start(every="100 milliseconds")
    try:
        for minute, (notice, power_off) in enumerate(
            [("Power is off", 1), ("Power is back", 0)]
        ):
            inbox.drop_calls(call(minute, "1", notices_body(notice), minute))
            query.processAllAvailable()
            assert values(job.read(), "city_key", "power_off") == {
                ("ALDER", power_off): 1
            }
    finally:
        query.stop()
    assert get_shuffle_partitions(spark) == initial_partitions


def test_late_reading_updates_and_retracts_alerts(spark, store, tmp_path):
    inbox = StreamInputs(spark, tmp_path)
    job = alerts.alert_on_changes(inbox.statuses, store)

    def ingest_and_get_alerts(*readings):
        inbox.drop_calls(
            *(
                call(minute, "1", notices_body(status), minute)
                for minute, status in readings
            )
        )
        job.catch_up()
        return set(values(job.read(), "response_id", "old_status", "new_status"))

    assert ingest_and_get_alerts((10, "warned"), (5000, "off")) == {
        (5000, "warned", "off")
    }
    assert ingest_and_get_alerts((3000, "cancelled")) == {
        (3000, "warned", "cancelled"),
        (5000, "cancelled", "off"),
    }
    assert ingest_and_get_alerts((4000, "off"), (5, "calm")) == {
        (10, "calm", "warned"),
        (3000, "warned", "cancelled"),
        (4000, "cancelled", "off"),
    }


def test_late_failure_merges_sessions_despite_crash_between_writes(
    spark, store, tmp_path, monkeypatch
):
    inbox = StreamInputs(spark, tmp_path)
    job = failures.monitor_retry_loops(inbox.statuses, store)
    inbox.drop_calls(
        *(call(minute, "1", None, minute) for minute in (0, 1, 2, 12, 13, 14))
    )
    job.catch_up()
    assert values(job.read(), "failures") == {(3,): 2}

    inbox.drop_calls(call(7, "1", "<html>", 7))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(DailyLog, "append", lambda *_: 1 / 0)
        job.catch_up()
    inbox.drop_calls(call(7, "1", "<html>", 7))
    job.catch_up()
    assert values(job.read(), "failures") == {(7,): 1}


def test_backfill_quarantines_late_calls_and_is_idempotent(spark, awkward_dir, store):
    first_run, rerun = (
        values(queries.stream_lookup_error_windows(spark, awkward_dir, store.folder))
        for _ in range(2)
    )
    assert first_run == rerun
    on_time_count = sum(calls for _, _, calls, _, _ in first_run) // 4
    late_count = (
        spark.read.parquet(f"{store.folder}/seen_calls/too_late=true")
        .filter("call.attempt > 0")
        .count()
    )
    assert (on_time_count + late_count, late_count > 0) == (
        run_sql(awkward_dir, "classified_responses").num_rows,
        True,
    )


def test_discovery_batch_reads_only_matching_address_partitions(
    spark, store, tmp_path, monkeypatch
):
    staged_dfs = []
    monkeypatch.setattr(filing, "ROWS_PER_FOLDER", 20)
    monkeypatch.setattr(
        filing,
        "stage",
        lambda df, **kwargs: staged_dfs.append(stage(df, **kwargs)) or staged_dfs[-1],
    )
    inbox = StreamInputs(spark, tmp_path / "inbox")
    master_df = frame(
        spark, [address(n, str(n)) for n in range(200)], MASTER_ADDRESSES_SCHEMA
    )
    job = accounts.discover_accounts(inbox.searches, master_df, store)
    inbox.drop_calls(call(1, "12 Oak ST", LISTED))

    address_files = values(staged_dfs[0], "search_address", "_metadata.file_path")
    partition_dirs = {
        search: str(Path(file.removeprefix("file:")).parent)
        for search, file in address_files
    }
    pruned_dirs = set(partition_dirs.values()) - {partition_dirs["12 Oak ST"]}
    assert len(pruned_dirs) == 10
    with ExitStack() as stack:
        for partition_dir in pruned_dirs:
            stack.enter_context(unreadable(partition_dir))
        job.catch_up()
    assert values(job.read(), "premise_id") == {("1",): 1}
