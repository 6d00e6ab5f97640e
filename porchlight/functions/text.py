"""String normalization and cleaning. Only spaces count as padding; tabs and line breaks are treated as content."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_replace,
    replace,
    rtrim,
    trim,
    upper,
    url_encode,
)


def normalize_name(text: Column | str) -> Column:
    """Normalize a city or other name for grouping and filtering: uppercase it and strip trailing spaces."""
    return upper(rtrim(text))


def has_text(text: Column | str) -> Column:
    """Return whether the text has a non-space character. Null for null input, so filtering on it also drops nulls."""
    return rtrim(text) != ""


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null, empty or only spaces. Never null."""
    return ~has_text(text).eqNullSafe(True)


def normalize_text(text: Column | str) -> Column:
    """Collapse repeated spaces, trim and uppercase the text."""
    return upper(trim(regexp_replace(text, " {2,}", " ")))


def sanitize_address(address: Column | str) -> Column:
    """Remove all characters except ASCII letters, digits, spaces, newlines and dots."""
    return regexp_replace(address, r"[^a-zA-Z0-9 \n.]", "")


def replace_nbsp_escape(message: Column | str) -> Column:
    """Replace the service's double-escaped non-breaking spaces (six literal characters each) with regular spaces."""
    return replace(message, lit(r"\u00a0"), lit(" "))


def strip_nonprintable(message: Column | str) -> Column:
    """Keep only printable ASCII and ASCII whitespace."""
    return regexp_replace(message, r"[^\x09-\x0D\x20-\x7E]", "")


def clean_notice(message: Column | str) -> Column:
    """Clean a notice for storage without trimming or truncating it."""
    return strip_nonprintable(replace_nbsp_escape(message))


def request_url(base_url: str, key: Column | str) -> Column:
    """Build the request URL for a lookup key, form-encoding the key so it cannot alter the rest of the URL."""
    return concat(lit(base_url), url_encode(key))
