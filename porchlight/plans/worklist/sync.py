"""Migration of existing statuses to a new version of the master table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, coalesce, col, lit, struct

from porchlight.functions.text import normalize_name
from porchlight.operators.groups import last_per_group
from porchlight.operators.joins import salted_join
from porchlight.schemas import LONG, SEEDS_SCHEMA, build_schema

SYNCED_SEEDS_SCHEMA = build_schema(SEEDS_SCHEMA, previous_object_id=LONG)

_ADDRESS_JOIN_KEYS = {
    "address_key": "full_address",
    "city_key": "city",
    "zip_key": "zip_code",
}


def carry_forward_statuses(seeds: DataFrame, previous_seeds: DataFrame) -> DataFrame:
    """Copy the status and timestamp to each new seed from the matching address in ``previous_seeds``, if any.

    If several rows match, use the most recently updated one, breaking ties by lowest ``object_id``.
    ``previous_object_id`` identifies the selected row.
    """
    join_keys = {key: normalize_name(name) for key, name in _ADDRESS_JOIN_KEYS.items()}
    previous_state = struct(
        "status", "changed_at", col("object_id").alias("previous_object_id")
    )
    keyed_states = (
        previous_seeds.withColumns(join_keys)
        .select(*join_keys, previous_state.alias("earlier"))
        .dropna()
    )
    latest = last_per_group(
        keyed_states,
        list(join_keys),
        ["earlier.changed_at", bitwise_not("earlier.previous_object_id")],
    )
    initial_state = struct(
        "status", "changed_at", lit(None).cast(LONG).alias("previous_object_id")
    )
    return (
        salted_join(seeds.withColumns(join_keys), latest, list(join_keys), "left")
        .withColumn("progress", coalesce("earlier", initial_state))
        .select(
            *(
                name
                for name in SEEDS_SCHEMA.names
                if name not in ("status", "changed_at")
            ),
            "progress.*"
        )
    )
