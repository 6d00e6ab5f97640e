"""Live per-city counts of premises without power, updated incrementally from each micro-batch's deltas.

The streaming state holds every cached premise's city and latest reading, so a micro-batch reads no stored table.
Spark's built-in aggregations would emit a premise's new state but not its previous one, which the delta requires.
"""

import json
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from porchlight.functions.clock import from_micros, to_micros
from porchlight.functions.status import is_outage
from porchlight.plans.accounts.table import premise_cities
from porchlight.plans.responses.statuses import readings
from porchlight.schemas import LONG, TEXT, TIMESTAMP, build_schema
from porchlight.sources.scratch import checkpoint
from porchlight.sources.shipping import ship_package
from porchlight.sources.store import Store
from porchlight.sources.tables import BatchId
from porchlight.streaming.job import StreamJob

BOARD_SCHEMA = build_schema(
    city_key=TEXT, reporting=LONG, power_off=LONG, updated_at=TIMESTAMP
)

_PREMISE_CITIES_SCHEMA = build_schema(premise_id=TEXT, city_key=TEXT)
_DELTAS_SCHEMA = build_schema(
    city_key=TEXT, reporting=LONG, power_off=LONG, micros=LONG
)
_READING_COLUMNS = ["micros", "response_id", "off"]
_MIN_TIMESTAMP_MICROS = -(2**63)
# Python call overhead far exceeds the work per premise, so each state row holds several premises.
_PREMISES_PER_GROUP = 64


def maintain_outage_board(
    status_stream: DataFrame, accounts: DataFrame, store: Store
) -> StreamJob:
    """Maintain per-city counts of cached premises that have reported and of those whose latest reading is an outage.

    The premise-to-city mapping is a snapshot of ``accounts``, taken when the store's board is first started.
    """
    spark = store.spark
    board = store.table("outage_board", BOARD_SCHEMA, combine=_totals)
    cities = store.table("board_premises", _PREMISE_CITIES_SCHEMA).create(
        premise_cities(accounts)
    )
    num_groups = max(1, math.ceil(cities.read().count() / _PREMISES_PER_GROUP))

    [folder] = cities.folders_in_use()
    initial_state = (
        spark.readStream.schema(_PREMISE_CITIES_SCHEMA)
        .parquet(folder)
        .select("*", lit(_MIN_TIMESTAMP_MICROS), lit(0), lit(False))
    )
    status_readings = readings(status_stream).select(
        "premise_id",
        lit("").alias("city_key"),
        to_micros("fetched_at").alias("micros"),
        "response_id",
        is_outage().alias("off"),
    )
    ship_package(spark)
    deltas = (
        status_readings.mapInPandas(
            _preaggregate_latest_readings, status_readings.schema
        )
        .union(initial_state)
        .withColumn("group", pmod(xxhash64("premise_id"), num_groups))
        .groupBy("group")
        .applyInPandasWithState(
            _advance,
            _DELTAS_SCHEMA,
            "premises string",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        board.append(
            _totals(
                checkpoint(batch_df).withColumn(
                    "updated_at", from_micros(col("micros"))
                )
            ),
            batch_id,
        )

    return StreamJob(store, "outage_board", deltas, process_batch, board.read)


def _totals(differences: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("reporting", "power_off"))
    return differences.groupBy("city_key").agg(
        *sums, F.max("updated_at").alias("updated_at")
    )


def _preaggregate_latest_readings(
    parts: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Keep the latest reading per premise in each Arrow batch, to reduce skew from hot keys before the shuffle."""
    for pdf in parts:
        yield pdf.sort_values(_READING_COLUMNS).drop_duplicates(
            "premise_id", keep="last"
        )


def _advance(
    _: tuple, parts: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge a group's new rows into its state and emit city count deltas for each premise with a newer reading."""
    default_entry = ["", [_MIN_TIMESTAMP_MICROS, 0, False]]
    previous_state = json.loads(state.get[0]) if state.exists else {}
    updated_state = dict(previous_state)
    for pdf in parts:
        for premise_id, city, *reading in zip(
            *(
                pdf[name].tolist()
                for name in (*_PREMISE_CITIES_SCHEMA.names, *_READING_COLUMNS)
            )
        ):
            known_city, latest_reading = updated_state.get(premise_id, default_entry)
            updated_state[premise_id] = [
                city or known_city,
                max(latest_reading, reading),
            ]
    cached_premises = {
        premise_id: entry for premise_id, entry in updated_state.items() if entry[0]
    }
    state.update((json.dumps(cached_premises),))

    deltas = []
    for premise_id, (city, (micros, _, is_off)) in cached_premises.items():
        previous_micros, _, was_off = previous_state.get(premise_id, default_entry)[1]
        if (micros, is_off) != (previous_micros, was_off):
            deltas.append(
                (
                    city,
                    int(previous_micros == _MIN_TIMESTAMP_MICROS),
                    is_off - was_off,
                    micros,
                )
            )
    if deltas:
        yield pd.DataFrame(deltas, columns=_DELTAS_SCHEMA.names)
