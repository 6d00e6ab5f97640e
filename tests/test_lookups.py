"""Test lookup calls made from Spark tasks. Lookups are plain functions or file reads, so no network is used."""

import io
import time
from collections import Counter
from datetime import timedelta
from itertools import accumulate, pairwise
from urllib.error import HTTPError

import pytest
from pyspark.sql.functions import lit

from porchlight.functions.status import RETRIEVAL_ERROR
from porchlight.functions.text import request_url
from porchlight.kinds import PREMISE, STATUS
from porchlight.plans.lookups import harvest as harvesting
from porchlight.plans.lookups.harvest import fetch_responses
from porchlight.plans.lookups.queries import live_service_harvest
from porchlight.schemas import STATUS_LOG_SCHEMA
from porchlight.sources import service
from porchlight.sources.service import (
    CallPolicy,
    HttpLookup,
    RecordedLookup,
    Worker,
    answer_schema,
)
from tests.support import (
    address,
    assert_same_rows,
    call,
    frame,
    notices_body,
    premise,
    premises_body,
    read_table,
    run_sql,
    values,
    write_tables,
)


@pytest.fixture
def journal(tmp_path):
    """Create a file shared by all worker processes for logging lookup calls."""
    path = tmp_path / "calls.txt"
    path.touch()
    return path


def flaky_lookup(journal):
    """Return a lookup that fails the first n % 4 calls for key n: with an exception, an error page, then None."""

    def lookup(key):
        previous_attempts = journal.read_text().split().count(key)
        with journal.open("a") as file:
            file.write(f"{key}\n")
        if previous_attempts >= int(key) % 4:
            return "{}"
        if previous_attempts == 0:
            raise ConnectionError
        return "<html>" if previous_attempts == 1 else None

    return lookup


def premises(spark, count):
    return spark.range(3 * count).selectExpr(
        f"IF(id < {2 * count}, string(id % {count}), NULL) AS premise_id"
    )


def test_retries_up_to_max_attempts_and_restart_retries_only_failed_keys(
    spark, store, journal
):
    args = (
        premises(spark, 4),
        STATUS,
        flaky_lookup(journal),
        store,
        CallPolicy(workers=2, retry_wait=0),
    )
    results = values(fetch_responses(*args).drop("fetched_at"))
    assert set(results) == {
        *((str(key), "{}", key + 1, None) for key in range(3)),
        ("3", None, 3, "transport"),
    }
    dead_letters = store.table("status_dead_letters", answer_schema(STATUS))
    assert values(dead_letters.read(), "premise_id") == {("3",): 1}

    assert values(fetch_responses(*args), "body") == {("{}",): 4}
    assert Counter(journal.read_text().split()) == {"0": 1, "1": 2, "2": 3, "3": 4}
    assert dead_letters.read().isEmpty()


def test_interruption_preserves_committed_batches(spark, store, journal, monkeypatch):
    policy = CallPolicy(workers=2, max_attempts=4, retry_wait=0, keys_per_commit=5)
    args = premises(spark, 30), STATUS, flaky_lookup(journal), store, policy
    allowed_calls = iter([service.call_service] * 2)
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            harvesting,
            "call_service",
            lambda *batch_args: next(allowed_calls)(*batch_args),
        )
        fetch_responses(*args)
    assert 0 < len(set(journal.read_text().split())) < 30

    assert values(fetch_responses(*args), "body") == {("{}",): 30}
    assert Counter(journal.read_text().split()) == {
        str(key): key % 4 + 1 for key in range(30)
    }


def test_later_passes_retry_only_failed_keys(spark, store, journal):
    policy = CallPolicy(workers=2, max_attempts=1, passes=3, pass_wait=0)
    responses_df = fetch_responses(
        premises(spark, 4), STATUS, flaky_lookup(journal), store, policy
    )
    assert values(responses_df, "premise_id", "body") == {
        ("0", "{}"): 1,
        ("1", "{}"): 1,
        ("2", "{}"): 1,
        ("3", None): 1,
    }
    expected_calls = {"0": 1, "1": 2, "2": 3, "3": 3}
    assert Counter(journal.read_text().split()) == expected_calls
    assert (
        dict(
            harvesting.read_call_log(store, STATUS)
            .distinct()
            .groupBy("premise_id")
            .count()
            .collect()
        )
        == expected_calls
    )


def test_replay_scans_log_once_across_batches(spark, store):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    log_df = frame(
        spark, [call(key, str(key), "{}") for key in range(20)], STATUS_LOG_SCHEMA
    ).mapInArrow(count_rows, STATUS_LOG_SCHEMA)
    responses_df = fetch_responses(
        premises(spark, 20),
        STATUS,
        RecordedLookup(log_df),
        store,
        CallPolicy(workers=1, keys_per_commit=5),
    )
    assert (values(responses_df, "body"), rows_read.value) == ({("{}",): 20}, 20)


def test_each_response_has_its_own_fetch_timestamp(spark, store):
    responses_df = fetch_responses(
        premises(spark, 3),
        STATUS,
        lambda _: time.sleep(0.05) or "{}",
        store,
        CallPolicy(workers=1),
    )
    ages = sorted(
        age
        for (age,) in responses_df.selectExpr("localtimestamp() - fetched_at").collect()
    )
    assert all(
        older - newer >= timedelta(seconds=0.05) for newer, older in pairwise(ages)
    )
    assert timedelta(0) < ages[0] < timedelta(minutes=10)


def test_request_url_matches_http_lookup_url(spark):
    base_url = "https://example.invalid/?q="
    key = "".join(map(chr, range(1, 256))) + "😀"
    assert spark.range(1).select(request_url(base_url, lit(key))).first()[
        0
    ] == HttpLookup(base_url).url(key)


def test_concurrent_calls_do_not_exceed_worker_count(spark, store, journal):
    def slow_lookup(_):
        with journal.open("a", buffering=1) as file:
            file.write("1\n")
            time.sleep(0.03)
            file.write("-1\n")
        return "{}"

    fetch_responses(
        premises(spark, 60), STATUS, slow_lookup, store, CallPolicy(workers=2)
    )
    assert 1 <= max(accumulate(map(int, journal.read_text().split()))) <= 2


@pytest.fixture
def sleeps(monkeypatch):
    """Record a worker's sleep durations using a fake clock that advances only on sleep."""
    durations = []

    class FakeClock:
        sleep = durations.append
        monotonic = staticmethod(lambda: sum(durations))

    monkeypatch.setattr(service, "time", FakeClock)
    return durations


@pytest.mark.parametrize(
    ("kind", "policy", "expected"),
    [
        (PREMISE, CallPolicy(), [10, 10]),
        (STATUS, CallPolicy(), [60, 60]),
        (STATUS, CallPolicy(max_attempts=4, retry_wait=1, backoff=3), [1, 3, 9]),
        (STATUS, CallPolicy(workers=10, retry_wait=0, calls_per_second=5), [2, 2]),
    ],
)
def test_retry_delays_follow_backoff_and_rate_limit(sleeps, kind, policy, expected):
    assert Worker(kind, policy).ask(lambda: "") == (
        None,
        policy.max_attempts,
        "not_json",
    )
    assert sleeps == expected


def test_http_lookup_returns_error_response_body(monkeypatch):
    def raise_http_error(url, timeout):
        raise HTTPError(url, 503, "Busy", None, io.BytesIO(url.encode()))

    monkeypatch.setattr(service, "urlopen", raise_http_error)
    assert (
        HttpLookup("https://example.invalid/?q=")("1 Peña & Co")
        == "https://example.invalid/?q=1+Pe%C3%B1a+%26+Co"
    )


def test_live_harvest_fetches_status_only_for_matched_premises(spark, store, tmp_path):
    (tmp_path / "search-12+Oak+ST").write_text(
        premises_body(premise("1"), premise("2"), premise("3", city="BIRCH"))
    )
    (tmp_path / "status-1").write_text(notices_body("Power is off"))
    folder = write_tables(
        tmp_path / "data", addresses=[address(1), address(2), address(3, name="Lost")]
    )
    lookups = HttpLookup(f"{tmp_path.as_uri()}/search-"), HttpLookup(
        f"{tmp_path.as_uri()}/status-"
    )

    accounts_df = live_service_harvest(
        spark, folder, store.folder, lookups, CallPolicy(workers=2, retry_wait=0)
    )
    assert values(accounts_df, "premise_id", "status") == {
        ("1", "Power is off"): 2,
        ("2", RETRIEVAL_ERROR): 2,
    }
    dead_letters = values(store.dead_letters.read().drop("last_call_at"))
    assert set(dead_letters) == {("premise", "12 Lost ST", 1, 3), ("status", "2", 2, 3)}


def test_replayed_harvest_matches_rebuild_from_first_accepted_call_per_key(
    spark, sample_dir, tmp_path
):
    call_counts = Counter()
    first_accepted = {"premise": {}, "status": {}}
    logged_calls = run_sql(sample_dir, "logged_calls").to_pylist()
    for row in sorted(
        logged_calls, key=lambda row: (row["fetched_at"], row["response_id"])
    ):
        kind, key = row["kind"], row["lookup_key"]
        call_counts[kind, key] += 1
        if row["accepted"] and call_counts[kind, key] <= 3:
            first_accepted[kind].setdefault(
                key, call(row["response_id"], key, row["body"])
            )
    tables = {
        f"{kind}_responses": list(rows.values())
        for kind, rows in first_accepted.items()
    }
    folder = write_tables(
        tmp_path, addresses=read_table(sample_dir, "addresses"), **tables
    )
    expected = run_sql(folder, "discovered_accounts")
    assert_same_rows(
        live_service_harvest(spark, sample_dir).toArrow(),
        expected,
        ignoring=("object_id",),
    )
