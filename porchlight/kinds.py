"""Configuration for the utility's two lookup types: premise and status."""

from dataclasses import dataclass

from pyspark.sql.types import StructType

from porchlight import schemas


@dataclass(frozen=True)
class LookupKind:
    """Configuration for one type of service lookup.

    Attributes:
        name: Name used in reports.
        key: Name of the lookup key column.
        log_table: Input table containing the call log.
        items_path: JSON path from the root of the response body to the items array.
        item_schema: Schema of the fields parsed from each item.
        empty_body: Typical response body when there are no items.
        needs_items: Whether a JSON body without the items array counts as a failed call.
        numbers_as_text: Whether numbers in an item are identifiers whose digits must be preserved exactly.
        retry_wait: Default delay in seconds after a failed call.
    """

    name: str
    key: str
    log_table: str
    items_path: tuple[str, ...]
    item_schema: StructType
    empty_body: str
    needs_items: bool
    numbers_as_text: bool
    retry_wait: float


PREMISE = LookupKind(
    name="premise",
    key="search_address",
    log_table="premise_responses",
    items_path=("body", "Items"),
    item_schema=schemas.PREMISE_ITEM_SCHEMA,
    empty_body='{"statusCode":200,"body":{"Items":[],"Count":0}}',
    needs_items=True,
    numbers_as_text=True,
    retry_wait=10,
)
STATUS = LookupKind(
    name="status",
    key="premise_id",
    log_table="status_responses",
    items_path=("Items",),
    item_schema=schemas.STATUS_ITEM_SCHEMA,
    empty_body='{"Items":[],"Count":0}',
    needs_items=False,
    numbers_as_text=False,
    retry_wait=60,
)
KINDS = (PREMISE, STATUS)
