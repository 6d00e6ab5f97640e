"""Build the search string for an address from its street components."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    isnotnull,
    isnull,
    length,
    when,
)

from porchlight.functions.text import has_text
from porchlight.schemas import ADDRESS_WIDTHS

OPTIONAL_PARTS = ("prefix_type", "prefix_direction", "street_type", "suffix_direction")


def has_null_part() -> Column:
    """Return whether any optional street component is null."""
    return reduce(or_, map(isnull, OPTIONAL_PARTS))


def search_address(null_aware: bool = False) -> Column:
    """Return the search string for an address row, or null if the service does not support its format.

    By default, a missing component is blank, and a null component makes the address unsearchable. With ``null_aware``,
    a row containing a null is assumed to use null for "missing", and all its non-null components count as present.
    """
    has_null = has_null_part()
    if null_aware:
        return _format_address(
            *(when(has_null | has_text(part), col(part)) for part in OPTIONAL_PARTS)
        )
    return when(
        ~has_null,
        _format_address(*(when(has_text(part), col(part)) for part in OPTIONAL_PARTS)),
    )


def _format_address(
    route_type: Column, prefix_dir: Column, street_type: Column, suffix_dir: Column
) -> Column:
    """Concatenate the non-null components. A route type such as HWY goes last and allows no other optional part."""
    has_both_dirs = prefix_dir.isNotNull() & suffix_dir.isNotNull()
    has_route_conflict = (
        route_type.isNotNull()
        & coalesce(prefix_dir, street_type, suffix_dir).isNotNull()
    )
    is_searchable = (
        isnotnull("street_number")
        & isnotnull("street_name")
        & ~has_both_dirs
        & ~has_route_conflict
    )
    return when(
        is_searchable,
        concat_ws(
            " ",
            "street_number",
            prefix_dir,
            "street_name",
            street_type,
            suffix_dir,
            route_type,
        ),
    )


def address_null_pattern() -> Column:
    """Encode each optional component as one letter: N for null, B for blank, V for a value."""
    return concat(
        *(
            when(isnull(part), "N").when(has_text(part), "V").otherwise("B")
            for part in OPTIONAL_PARTS
        )
    )


def exceeds_column_width() -> Column:
    """Return whether any string column of an address row exceeds its declared width. Never null."""
    return reduce(
        or_, (length(name) > width for name, width in ADDRESS_WIDTHS.items())
    ).eqNullSafe(True)
