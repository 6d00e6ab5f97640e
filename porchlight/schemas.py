"""Explicit schemas for every table and JSON body that is read. Schema inference is never used."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
DEGREES = DecimalType(38, 8)


def build_schema(base: StructType | None = None, /, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base``, if given, followed by ``fields``."""
    return StructType(
        [
            *(base or ()),
            *(StructField(name, data_type) for name, data_type in fields.items()),
        ]
    )


# Maximum length, in characters, of each text column in a relational copy of the address table.
ADDRESS_WIDTHS = {
    "prefix_type": 4,
    "prefix_direction": 4,
    "street_name": 50,
    "street_type": 6,
    "suffix_direction": 4,
    "unit_number": 10,
    "city": 50,
    "state": 2,
    "zip_code": 20,
    "street_number": 10,
    "full_address": 254,
}

# Maximum text column lengths for the account table.
ACCOUNT_WIDTHS = {
    "address": 254,
    "street_number": 20,
    "city": 50,
    "zip": 20,
    "premise_id": 20,
    "service_type": 10,
    "status": 1000,
}

ADDRESS_TEXT_SCHEMA = build_schema(**dict.fromkeys(ADDRESS_WIDTHS, TEXT))
ADDRESS_SCHEMA = build_schema(ADDRESS_TEXT_SCHEMA, latitude=DEGREES, longitude=DEGREES)
MASTER_ADDRESSES_SCHEMA = StructType([StructField("address_id", LONG), *ADDRESS_SCHEMA])
WORKLIST_SCHEMA = build_schema(
    StructType([StructField("object_id", LONG), *ADDRESS_SCHEMA]),
    status=TEXT,
    changed_at=TIMESTAMP,
)
SEEDS_SCHEMA = build_schema(
    StructType([StructField("object_id", LONG), *ADDRESS_TEXT_SCHEMA]),
    search_address=TEXT,
    latitude=DEGREES,
    longitude=DEGREES,
    status=TEXT,
    changed_at=TIMESTAMP,
)
ACCOUNTS_SCHEMA = build_schema(
    object_id=LONG, **dict.fromkeys(ACCOUNT_WIDTHS, TEXT), changed_at=TIMESTAMP
)
DEAD_LETTERS_SCHEMA = build_schema(
    kind=TEXT, lookup_key=TEXT, waiting_rows=LONG, calls=LONG, last_call_at=TIMESTAMP
)
RUN_SUMMARIES_SCHEMA = build_schema(
    run_time=TIMESTAMP,
    mode=TEXT,
    records=LONG,
    cities=LONG,
    minutes=DOUBLE,
    message=TEXT,
)

_CALL_FIELDS = {
    "fetched_at": TIMESTAMP,
    "logged_at": TIMESTAMP,
    "attempt": INT,
    "http_status": INT,
    "latency_ms": INT,
    "body": TEXT,
}
PREMISE_LOG_SCHEMA = build_schema(response_id=LONG, search_address=TEXT, **_CALL_FIELDS)
STATUS_LOG_SCHEMA = build_schema(response_id=LONG, premise_id=TEXT, **_CALL_FIELDS)

FILE_LINES_SCHEMA = build_schema(line_id=LONG, file_name=TEXT, line_text=TEXT)
MESSAGE_LABELS_SCHEMA = build_schema(label_id=LONG, message=TEXT, phase=TEXT)
POSTAL_AREAS_SCHEMA = build_schema(zip_code=TEXT, city=TEXT, county=TEXT)

PREMISE_ITEM_SCHEMA = build_schema(
    pId=TEXT, address=TEXT, streetNumber=TEXT, city=TEXT, zip=TEXT, serviceType=TEXT
)
# Only JSON strings can be cast to binary, so a message that is a number or an object is parsed as null.
STATUS_ITEM_SCHEMA = build_schema(message=BinaryType())

INPUT_TABLE_SCHEMAS = {
    "addresses": MASTER_ADDRESSES_SCHEMA,
    "premise_responses": PREMISE_LOG_SCHEMA,
    "status_responses": STATUS_LOG_SCHEMA,
    "account_cache": ACCOUNTS_SCHEMA,
    "address_worklist": WORKLIST_SCHEMA,
    "address_file_lines": FILE_LINES_SCHEMA,
    "message_labels": MESSAGE_LABELS_SCHEMA,
    "postal_areas": POSTAL_AREAS_SCHEMA,
}
