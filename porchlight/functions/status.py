"""Derive and classify a premise's status from its notices, with placeholder statuses for when there is no notice."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    get,
    lit,
    lower,
    rtrim,
    sort_array,
    try_element_at,
    when,
)

from porchlight.functions.text import clean_notice

# Placeholder statuses, in order: no notice posted, account lookup failed, address lookup failed.
NO_UPDATE = "No Update Available"
RETRIEVAL_ERROR = "Status Retrieval Error"
ADDRESS_ERROR = "ERROR: status lookup failed"

# Lookup outcomes, in order: all items have a message, no items, the first has a message but some do not, anything else.
OK = "ok"
EMPTY = "empty"
PARTIAL = "partial"
ERROR = "error"

# Patterns indicating that power was restored or a planned shutoff was cancelled.
_ALL_CLEAR_PATTERNS = (
    "(is|was|been) restored",
    "(is|came) back",
    "back on",
    "on again",
    "ended",
    "cancell?ed",
    "called off",
    "no longer",
    "stays on",
)


def outcome(messages: Column) -> Column:
    """Classify a message array as a lookup outcome. Null represents a missing array or message."""
    # Nulls sort first. Unlike ``exists``, sorting does not disable whole-stage code generation.
    any_missing = get(sort_array(messages), 0).isNull()
    return (
        when(array_size(messages) == 0, EMPTY)
        .when(get(messages, 0).isNull(), ERROR)
        .when(any_missing, PARTIAL)
        .otherwise(OK)
    )


def last_message(messages: Column) -> Column:
    """Return the last message by array position, regardless of posting time. Null for an empty array."""
    return try_element_at(messages, lit(-1)).cast("string")


def status_text(result: Column, message: Column) -> Column:
    """Map a lookup outcome and its last message to the status stored for an account."""
    return (
        when(result == OK, clean_notice(message))
        .when(result == EMPTY, NO_UPDATE)
        .otherwise(RETRIEVAL_ERROR)
    )


def is_outage(status: Column | str = "status") -> Column:
    """Return whether a status reports a power outage. Never null."""
    return lower(status).contains("power is off").eqNullSafe(True)


def is_warning(status: Column | str = "status") -> Column:
    """Return whether a status is a notice other than an outage or an all-clear. Never null."""
    text = lower(status)
    is_notice = text.rlike(r"\S") & (text != NO_UPDATE.lower())
    return (
        is_notice
        & ~is_outage(status)
        & ~text.rlike(rf"\b({'|'.join(_ALL_CLEAR_PATTERNS)})\b")
    ).eqNullSafe(True)


def is_pending(status: Column | str = "status") -> Column:
    """Return whether an address's status is still blank. A null status yields null and does not count as pending."""
    return rtrim(status) == ""


def is_error_text(status: Column | str = "status") -> Column:
    """Return whether an address's status indicates a failed lookup."""
    return lower(status).startswith("error")
