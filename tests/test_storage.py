"""Tests for versioned tables, daily logs, map layers, databases and the shared staging directory."""

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from porchlight.plans.outages.places import MAP_FEATURE_SCHEMA, export_map
from porchlight.schemas import (
    ACCOUNTS_SCHEMA,
    DATE,
    LONG,
    TEXT,
    WORKLIST_SCHEMA,
    build_schema,
)
from porchlight.sources.daily import DailyLog
from porchlight.sources.scratch import shared_folder, stage
from porchlight.sources.tables import BatchId, ConcurrentWriteError
from tests.support import account, address, frame, values

PAIRS_SCHEMA = build_schema(id=LONG, text=TEXT)


@pytest.fixture
def table(store):
    return store.table("pairs", PAIRS_SCHEMA, "id")


@pytest.fixture
def pairs(spark):
    return lambda *rows: frame(spark, list(rows), PAIRS_SCHEMA)


def contents(table):
    return sorted(values(table.read()).elements())


def test_create_is_noop_when_table_exists(table, pairs):
    assert (table.read().columns, contents(table)) == (PAIRS_SCHEMA.names, [])
    assert contents(table.create(pairs((1, "a"))).create(pairs((2, "b")))) == [(1, "a")]


def test_reads_have_snapshot_isolation(table, pairs):
    snapshot_df = table.overwrite(pairs((1, "a"))).read()
    assert contents(table.overwrite(pairs((2, "b")))) == [(2, "b")]
    assert values(snapshot_df) == {(1, "a"): 1}


def test_failed_write_preserves_previous_version(table, pairs):
    table.overwrite(pairs((1, "a"), (2, "b")))
    with pytest.raises(PySparkException):
        table.update(
            lambda df: df.selectExpr(
                "id", "IF(id = 2, raise_error('stop'), 'new') AS text"
            )
        )
    assert contents(table) == [(1, "a"), (2, "b")]


def test_append_is_idempotent_per_batch_id(table, pairs):
    for batch_id in (
        BatchId("x", 0),
        BatchId("x", 0),
        BatchId("x", 1),
        BatchId("y", 0),
        BatchId("x", 0),
    ):
        table.append(pairs((batch_id.number, batch_id.source)), batch_id)
    assert contents(table) == [(0, "x"), (0, "y"), (1, "x")]


def test_update_retries_on_write_conflict(table, pairs):
    def uppercase_with_conflict(df):
        table.append(pairs((2, "b")), BatchId("rival"))
        return df.selectExpr("id", "upper(text) AS text")

    assert contents(
        table.overwrite(pairs((1, "a"))).update(uppercase_with_conflict)
    ) == [(1, "A"), (2, "B")]


def test_update_raises_after_repeated_write_conflicts(table, pairs):
    with pytest.raises(ConcurrentWriteError):
        table.update(lambda _: table.overwrite(pairs((1, "rival"))).read())


def test_concurrent_appends_preserve_all_rows(table, pairs):
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda row_id: table.append(pairs((row_id, "a"))), range(4)))
    assert contents(table) == [(row_id, "a") for row_id in range(4)]


@pytest.mark.parametrize("max_patches", [1, 16])
def test_upsert_results_match_before_and_after_compaction(table, pairs, max_patches):
    table = replace(table, max_patches=max_patches).overwrite(
        pairs((1, "a"), (2, "b"), (3, "c"))
    )
    table.upsert(pairs((2, "B"), (4, "d")))
    table.upsert(pairs((2, None)), removed=pairs((2, "B"), (3, "c"), (4, "d")))
    table.upsert(pairs((4, "back")))
    assert contents(table) == [(1, "a"), (2, None), (4, "back")]
    assert len(table.folders_in_use()) <= max_patches + 1


def test_latest_version_lookup_tolerates_orphan_paths_and_missing_versions(
    table, pairs, tmp_path
):
    for row_id in range(1, 4):
        table.overwrite(pairs((row_id, "a")))
    oldest_dir, _, _ = sorted(
        path.parent for path in Path(table.path, "versions").rglob("manifest.json")
    )
    oldest_dir.rename(tmp_path / "pruned")
    for folder in (oldest_dir.parent, Path(table.path, "versions")):
        (folder / "_SUCCESS").touch()
        (folder / "999999999").mkdir()
    assert contents(table.append(pairs((4, "b")))) == [(3, "a"), (4, "b")]


def test_small_upserts_do_not_rewrite_large_table(spark, table, pairs):
    table = replace(table, max_patches=2).overwrite(
        spark.range(5000).selectExpr("id", "md5(string(id)) AS text")
    )
    [base_dir] = table.folders_in_use()
    for row_id in range(5):
        table.upsert(pairs((row_id, "new")), removed=pairs((row_id + 1, None)))
    assert table.folders_in_use()[0] == base_dir and len(table.folders_in_use()) <= 3
    assert values(table.read().filter("id <= 5")) == {
        (row_id, "new"): 1 for row_id in range(5)
    }


def test_amend_updates_only_existing_rows(spark, store):
    table = replace(store.accounts, max_patches=1)
    table.create(
        frame(
            spark,
            [account(1, "a"), account(2, "a"), account(3, "b"), account(4, None)],
            ACCOUNTS_SCHEMA,
        )
    )
    for changes in (
        [("a", "first"), ("b", None), ("unknown", "first")],
        [("a", "second")],
    ):
        table.amend(
            frame(
                spark,
                [account(0, premise, status=status) for premise, status in changes],
                ACCOUNTS_SCHEMA,
            )
        )
    expected = {(1, "second"), (2, "second"), (3, None), (4, "old")}
    assert set(values(table.read(), "object_id", "status")) == expected
    table.append(frame(spark, [account(5, "a")], ACCOUNTS_SCHEMA))
    assert set(values(table.read(), "object_id", "status")) == {*expected, (5, "old")}


def test_appended_rows_are_combined_before_and_after_compaction(table, pairs):
    table = replace(
        table,
        max_patches=2,
        combine=lambda df: df.groupBy("id").agg(F.max("text").alias("text")),
    )
    for text, expected_max in zip("bacd", "bbcd"):
        assert contents(table.append(pairs((1, text)))) == [(1, expected_max)]
    assert len(table.folders_in_use()) <= 2


def test_daily_log_deduplicates_by_key(spark, tmp_path):
    log = DailyLog(
        spark, str(tmp_path / "log"), build_schema(id=LONG, day=DATE), ["id"]
    )
    monday = date(2024, 1, 8)
    tuesday = date(2024, 1, 9)
    for batch in (
        [(1, monday), (1, monday)],
        [(2, tuesday)],
        [],
        [(1, monday), (3, monday)],
    ):
        log.append(log.unseen(frame(spark, batch, log.schema)))
    assert contents(log) == [(1, monday), (2, tuesday), (3, monday)]
    assert values(log.read(lambda day: day > monday)) == {(2, tuesday): 1}


def test_daily_log_ignores_uncommitted_files(spark, tmp_path):
    log = DailyLog(
        spark, str(tmp_path / "log"), build_schema(id=LONG, day=DATE), ["id"]
    )
    df = frame(spark, [(1, date(2024, 1, 8))], log.schema)
    # Simulate the completed task output left behind when the application crashes before the job commit.
    df.write.partitionBy("day").parquet(f"{log.path}/_temporary/0/task_1")
    log.append(log.unseen(df))
    assert values(log.read()) == values(df)


def test_map_layers_are_geojson_partitioned_by_city(spark, store):
    point = {"latitude": Decimal("36.12345678"), "longitude": Decimal("-137.5")}
    cities = ["Alder", "ALDER ", "Peña", "Pe/a", None]
    rows = [
        address(row_id, city=city, status=None, **point)
        for row_id, city in enumerate(cities)
    ] + [address(9)]
    export_map(
        frame(spark, [address(99, city="Earlier", **point)], WORKLIST_SCHEMA), store
    )
    export_map(frame(spark, rows, WORKLIST_SCHEMA), store)

    root = Path(store.folder, "status_map")
    assert values(spark.read.json(str(root)), "properties.object_id") == {
        (row_id,): 1 for row_id in range(5)
    }
    assert len(list(root.glob("city=*"))) == 4
    features = [
        json.loads(line)
        for file in root.glob("city=UNKNOWN/*.json")
        for line in file.read_text().splitlines()
    ]
    assert features == [
        {
            "type": "Feature",
            "geometry": {"type": "Point", "coordinates": [-137.5, 36.12345678]},
            "properties": {"object_id": 4, "full_address": "12 Oak ST", "status": None},
            "city_key": "UNKNOWN",
        }
    ]
    assert values(
        store.table("unmapped_addresses", MAP_FEATURE_SCHEMA).read(), "object_id"
    ) == {(9,): 1}


def test_intermediate_results_are_staged_in_shared_folder(spark):
    staged = stage(spark.range(3)).inputFiles()
    assert staged and all(
        urlparse(file).path.startswith(urlparse(shared_folder(spark)).path)
        for file in staged
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
