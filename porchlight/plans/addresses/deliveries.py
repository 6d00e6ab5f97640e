"""Validate incoming address CSV files and upsert them into the master table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    isnull,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    struct,
    substring,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType

from porchlight.functions.address import exceeds_column_width
from porchlight.functions.geo import to_degrees
from porchlight.functions.text import normalize_name, has_text
from porchlight.operators.groups import last_per_group
from porchlight.operators.joins import salted_join
from porchlight.operators.numbering import get_max_id, number_rows
from porchlight.schemas import (
    ADDRESS_SCHEMA,
    MASTER_ADDRESSES_SCHEMA,
    FILE_LINES_SCHEMA,
    LONG,
    TEXT,
    build_schema,
)
from porchlight.session import run_concurrently
from porchlight.sources.scratch import checkpoint
from porchlight.sources.store import Store

DELIVERED_SCHEMA = StructType([StructField("line_id", LONG), *ADDRESS_SCHEMA])
REJECTED_SCHEMA = build_schema(FILE_LINES_SCHEMA, reject_reason=TEXT)
MERGED_SCHEMA = build_schema(MASTER_ADDRESSES_SCHEMA, action=TEXT, line_id=LONG)

_HEADER = ",".join(ADDRESS_SCHEMA.names)
# Spark's CSV reader accepts unclosed quotes and wrong field counts, and drops some control characters, so lines are
# validated and split by regex instead. A field is either quoted, with inner quotes doubled, or unquoted.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_CSV_LINE_PATTERN = (
    rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{len(ADDRESS_SCHEMA) - 1}}}\z"
)
_COORDINATE_LIMITS = {"latitude": 90, "longitude": 180}
_MERGE_KEYS = ["address_key", "city_key"]


def split_lines(lines: DataFrame) -> DataFrame:
    """Drop header lines, split the rest into string columns and add a ``well_formed`` flag."""
    line = col("line_text")
    fields = transform(
        regexp_extract_all(
            concat(line, lit(",")), lit(rf"\G({_CSV_FIELD_PATTERN}),"), 1
        ),
        _unquote,
    )
    return (
        lines.filter(~line.eqNullSafe(_HEADER))
        .withColumns(
            {
                "well_formed": line.rlike(_CSV_LINE_PATTERN).eqNullSafe(True),
                "_fields": fields,
            }
        )
        .withColumns(
            {
                name: get("_fields", position)
                for position, name in enumerate(ADDRESS_SCHEMA.names)
            }
        )
        .drop("_fields")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed address columns, or set ``reject_reason`` if it fails validation."""
    reject_reason = (
        when(~col("well_formed"), "malformed")
        .when(exceeds_column_width(), "too_long")
        .when(
            ~_is_valid_coordinate("latitude") | ~_is_valid_coordinate("longitude"),
            "bad_coordinate",
        )
    )
    is_valid = isnull("reject_reason")
    typed_columns = {
        name: to_degrees(col(name)) if name in _COORDINATE_LIMITS else col(name)
        for name in ADDRESS_SCHEMA.names
    }
    return (
        split_lines(lines)
        .withColumn("reject_reason", reject_reason)
        .withColumns(
            {name: when(is_valid, value) for name, value in typed_columns.items()}
        )
        .drop("well_formed")
    )


def _is_valid_coordinate(coordinate_col: str) -> Column:
    """Check for an empty value or a plain decimal in range. The fraction is checked as text to avoid rounding errors."""
    text = col(coordinate_col)
    limit = _COORDINATE_LIMITS[coordinate_col]
    integer_part = regexp_extract(text, r"\A[+-]?([0-9]+)(\.[0-9]+)?\z", 1).try_cast(
        "double"
    )
    return (text == "") | (
        (integer_part < limit) | ((integer_part == limit) & ~text.rlike(r"\.0*[1-9]"))
    ).eqNullSafe(True)


def load_deliveries(lines: DataFrame, store: Store) -> DataFrame:
    """Write valid lines as addresses and quarantine the rest. Return all parsed lines."""
    parsed = checkpoint(parse_lines(lines))
    run_concurrently(
        store.spark,
        lambda: store.table("delivered_addresses", DELIVERED_SCHEMA).overwrite(
            parsed.filter("reject_reason IS NULL")
        ),
        lambda: store.table("rejected_lines", REJECTED_SCHEMA).overwrite(
            parsed.filter("reject_reason IS NOT NULL")
        ),
    )
    return parsed.select(*DELIVERED_SCHEMA.names, "reject_reason")


def merge_addresses(addresses: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming addresses into the master table, returning each row with its ``action`` and source ``line_id``.

    The merge key is the normalized street address and city, and the latest line per key is used. New addresses get
    sequential ids in delivery order, starting after the current maximum.
    """
    key_columns = dict(
        zip(_MERGE_KEYS, (normalize_name("full_address"), normalize_name("city")))
    )
    keyed_incoming = incoming.filter(
        has_text("full_address") & has_text("city")
    ).withColumns(key_columns)
    lines = keyed_incoming.select(
        *_MERGE_KEYS, "line_id", struct(*ADDRESS_SCHEMA.names).alias("delivered")
    )
    latest_lines = checkpoint(last_per_group(lines, _MERGE_KEYS, ["line_id"]))
    keyed_master = addresses.withColumns(key_columns)

    existing = salted_join(keyed_master, latest_lines, _MERGE_KEYS, "left").withColumns(
        {
            "delivered": coalesce("delivered", struct(*ADDRESS_SCHEMA.names)),
            "action": when(isnull("line_id"), "kept").otherwise("updated"),
        }
    )
    unmatched = latest_lines.join(
        keyed_master.select(_MERGE_KEYS).distinct(), _MERGE_KEYS, "left_anti"
    )
    inserted = number_rows(
        unmatched, "address_id", ["line_id"], after=get_max_id(addresses, "address_id")
    )
    columns = ["address_id", "delivered.*", "action", "line_id"]
    return existing.select(columns).unionByName(
        inserted.withColumn("action", lit("inserted")).select(columns)
    )


def merge_deliveries(lines: DataFrame, store: Store) -> DataFrame:
    """Load the lines and upsert the valid ones into the store's address table. Return the stored merge report."""
    incoming = load_deliveries(lines, store).filter("reject_reason IS NULL")
    report = store.table("address_merge", MERGED_SCHEMA)
    store.addresses.update(
        lambda addresses: report.overwrite(merge_addresses(addresses, incoming)).read()
    )
    return report.read()
