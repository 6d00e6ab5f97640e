"""Test the read and shuffle volumes of the account and per-address jobs, and that they still record dead letters."""

from datetime import timedelta

import pytest

from porchlight.operators import joins
from porchlight.plans.accounts import queries as accounts
from porchlight.plans.worklist import queries as worklist
from porchlight.plans.worklist.job import run_address_status
from porchlight.schemas import DEAD_LETTERS_SCHEMA
from porchlight.sources.dataset import Dataset
from tests.support import (
    START,
    address,
    assert_same_rows,
    call,
    frame,
    notices_body,
    premise,
    premises_body,
    count_rows_read,
    run_sql,
    count_shuffled_rows,
    task_metrics,
    values,
    write_tables,
)

ANSWERED_CALLS = 20_000


def at(minute: int):
    return START + timedelta(minutes=minute)


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    """Write a skewed dataset: many calls for one resolved premise, plus a few null, duplicate and failed calls."""
    # The error pages and the truncated body are synthetic.
    error_page = "<html>"
    truncated_body = notices_body("cut off")[:-2]
    search_body = premises_body(
        *map(premise, ["busy", "never", "unlogged", None]), premise("never", "BIRCH")
    )
    return write_tables(
        tmp_path_factory.mktemp("busy"),
        addresses=[
            *(address(n) for n in (1, 2)),
            address(3, city="Birch"),
            *(address(n, name="Down") for n in (4, 5)),
            address(6, name="Unasked", city="Birch"),
            address(7, name=None),
            address(8, name="Down", city=None),
        ],
        premise_responses=[
            call(1, "12 Oak ST", search_body),
            call(2, "12 Oak ST", error_page, 1),
            *[call(3, "12 Down ST", error_page, 2)] * 2,
            call(4, "12 Down ST", "{}", 3),
            call(5, None, error_page),
        ],
        status_responses=[
            *[call(1, "never", None, 4)] * 2,
            *(call(n, "never", error_page, 5) for n in range(2, 40)),
            call(40, "never", truncated_body, fetched_at=None),
            call(41, "unneeded", error_page),
            call(42, None, error_page),
            *(
                call(100 + n, "busy", notices_body("off") if n % 2 else error_page, n)
                for n in range(ANSWERED_CALLS)
            ),
        ],
    )


def test_rebuild_does_not_shuffle_calls_for_resolved_keys(spark, busy_dir, tmp_path):
    with task_metrics(spark, tmp_path / "log") as tasks:
        premise_ids = values(
            accounts.account_rebuild_deduped(spark, busy_dir), "premise_id"
        )
    assert premise_ids == {("busy",): 1, ("never",): 1, ("unlogged",): 1, (None,): 1}
    assert 0 < count_shuffled_rows(tasks) < ANSWERED_CALLS / 10


@pytest.mark.parametrize("broadcast_limit", [2**20, 0])
def test_rebuild_counts_distinct_calls_for_unresolved_keys(
    spark, busy_dir, store, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_limit)
    accounts.account_rebuild_deduped(spark, busy_dir, store.folder)
    assert values(store.dead_letters.read()) == {
        ("premise", "12 Down ST", 2, 2, at(3)): 1,
        ("premise", "12 Unasked ST", 1, 0, None): 1,
        ("status", "never", 1, 40, at(5)): 1,
        ("status", "unlogged", 1, 0, None): 1,
    }


def test_rebuild_from_empty_tables_has_no_dead_letters(spark, empty_dir, store):
    assert accounts.account_rebuild_deduped(spark, empty_dir, store.folder).isEmpty()
    assert store.dead_letters.exists() and store.dead_letters.read().isEmpty()


def test_city_group_runs_share_one_body_scan_and_one_call_scan(
    spark, busy_dir, tmp_path
):
    with task_metrics(spark, tmp_path / "log") as tasks:
        result = worklist.address_status_city_groups(spark, busy_dir).toArrow()
    assert_same_rows(result, run_sql(busy_dir, "address_status_city_groups"))
    # The truncated body requires a third scan.
    assert ANSWERED_CALLS < count_rows_read(tasks) < 3.1 * ANSWERED_CALLS


def test_address_run_scans_stored_addresses_twice(spark, store, tmp_path):
    address_rows = [address(n) for n in range(1000)]
    premise_call = call(1, "12 Oak ST", premises_body(premise("1")))
    status_call = call(1, "1", notices_body("off"))
    folder = write_tables(
        tmp_path / "data",
        addresses=address_rows,
        premise_responses=[premise_call],
        status_responses=[status_call],
    )
    run_address_status(Dataset(spark, folder), store, rebuild=True, cities=["Birch"])
    with task_metrics(spark, tmp_path / "log") as tasks:
        resumed_df = run_address_status(Dataset(spark, folder), store, rebuild=False)
    assert values(resumed_df, "status") == {("off",): len(address_rows)}
    assert len(address_rows) < count_rows_read(tasks) < 2.1 * len(address_rows)


def test_address_run_retains_updates_and_deletes_existing_dead_letters(
    spark, busy_dir, store
):
    data = Dataset(spark, busy_dir)
    run_address_status(data, store, rebuild=True, cities=["Nowhere"])
    retained_rows = [
        ("status", "unneeded", 9, 9, at(9)),
        ("status", "gone", 9, 0, None),
        ("premise", "busy", 9, 9, at(9)),
    ]
    stale_rows = [("status", key, 9, 9, at(9)) for key in ("busy", "never", "unlogged")]
    store.dead_letters.overwrite(
        frame(spark, retained_rows + stale_rows, DEAD_LETTERS_SCHEMA)
    )
    run_address_status(data, store, rebuild=False)
    upserted_rows = [
        ("premise", "12 Down ST", 2, 2, at(3)),
        ("premise", "12 Unasked ST", 1, 0, None),
        ("status", "never", 3, 40, at(5)),
        ("status", "unlogged", 2, 0, None),
    ]
    assert values(store.dead_letters.read()) == dict.fromkeys(
        retained_rows + upserted_rows, 1
    )
