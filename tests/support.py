"""Helpers for building test tables and comparing results. All test addresses, ids and notices are synthetic."""

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from porchlight import catalog
from porchlight.schemas import INPUT_TABLE_SCHEMAS

START = datetime(2024, 1, 8)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write the input tables to a folder as Parquet. Omitted tables are empty, and omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_TABLE_SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def frame(
    spark: SparkSession, rows: list[dict] | list[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def values(df: DataFrame, *columns: str) -> Counter:
    """Collect the given columns (all by default) as a multiset of row tuples."""
    return Counter(
        tuple(row.values())
        for row in df.select(*columns or df.columns).toArrow().to_pylist()
    )


def address(identifier: int, number: str = "12", name: str = "Oak", **fields) -> dict:
    """Build a master table or worklist row, defaulting to 12 Oak ST in Alder."""
    empty_fields = dict.fromkeys(
        (
            "prefix_type",
            "prefix_direction",
            "suffix_direction",
            "unit_number",
            "status",
        ),
        "",
    )
    street = {
        "street_number": number,
        "street_name": name,
        "street_type": "ST",
        "full_address": f"{number} {name} ST",
    }
    ids = {"address_id": identifier, "object_id": identifier, "changed_at": START}
    return {
        **ids,
        **empty_fields,
        **street,
        "city": "Alder",
        "zip_code": "00101",
        **fields,
    }


def account(
    object_id: int, premise_id: str | None, city: str | None = "ALDER", **fields
) -> dict:
    defaults = {"status": "old", "changed_at": START}
    return {
        "object_id": object_id,
        "premise_id": premise_id,
        "city": city,
        **defaults,
        **fields,
    }


def premise(
    premise_id: str | None, city: str = "ALDER", zip_code: str = "00101", **fields
) -> dict:
    """Build one item of a premise search response."""
    return {
        "pId": premise_id,
        "city": city,
        "zip": zip_code,
        "address": "12 OAK ST",
        "streetNumber": "12",
        **fields,
    }


def premises_body(*items) -> str:
    return json.dumps({"statusCode": 200, "body": {"Items": items}})


def notices_body(*messages) -> str:
    return json.dumps({"Items": [{"message": message} for message in messages]})


def call(
    response_id: int, key: str | None, body: str | None, minute: float = 0, **fields
) -> dict:
    """Build a row for the premise or status response log."""
    timestamp = START + timedelta(minutes=minute)
    keys = {"response_id": response_id, "search_address": key, "premise_id": key}
    return {
        **keys,
        "body": body,
        "fetched_at": timestamp,
        "logged_at": timestamp,
        "attempt": 1,
        **fields,
    }


def run_sql(folder: str, name: str) -> pa.Table:
    """Run one of the package's SQL files in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLE_SCHEMAS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(catalog.sql(name)))


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, ignoring: tuple[str, ...] = ()
) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual, expected = actual.drop_columns(list(ignoring)), expected.drop_columns(
        list(ignoring)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    actual_rows = _multiset(actual)
    expected_rows = _multiset(expected)
    assert (
        list(actual_rows - expected_rows)[:5],
        list(expected_rows - actual_rows)[:5],
    ) == ([], [])


@contextmanager
def task_metrics(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Write the block's Spark event log to a new folder. The yielded list is filled with task metrics on exit."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    tasks = []
    folder.mkdir()
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        yield tasks
    finally:
        context.listenerBus().waitUntilEmpty()
        context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (folder / "events").read_bytes().splitlines())
    tasks.extend(event["Task Metrics"] for event in events if "Task Metrics" in event)


def count_shuffled_rows(tasks: list[dict]) -> int:
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )


def count_rows_read(tasks: list[dict]) -> int:
    return sum(task["Input Metrics"]["Records Read"] for task in tasks)


def _multiset(table: pa.Table) -> Counter:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return Counter(
        tuple(round(value, 7) if isinstance(value, float) else value for value in row)
        for row in rows
    )
