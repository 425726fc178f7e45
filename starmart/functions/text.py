"""Label normalization, and strict parsers that return null for malformed input.

Spark's casts are lenient: they accept ``2025-1-5``, ``+7`` and trailing text. Landing data is
validated against a regex first, so such values are quarantined instead of silently coerced.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import lower, translate, trim, when

from starmart.functions.columns import ColumnOrName, as_column

INTEGER_PATTERN = r"-?[0-9]+"
DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
BOOLEAN_PATTERN = r"(?i:true|false)"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = DATE_PATTERN + r" (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    text = as_column(text)
    return when(text != "", text)


def normalize_label(text: ColumnOrName) -> Column:
    """Trim and lowercase a label, returning null if the result is empty."""
    return empty_to_null(lower(trim(as_column(text))))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(as_column(text), string.ascii_uppercase, string.ascii_lowercase)


def parse_integer(text: ColumnOrName) -> Column:
    """Parse digits with an optional leading minus as a 64-bit integer."""
    return _cast_if_matches(text, INTEGER_PATTERN, "bigint")


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid date in ``yyyy-MM-dd`` format."""
    return _cast_if_matches(text, DATE_PATTERN, "date")


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a valid timestamp in ``yyyy-MM-dd HH:mm:ss`` format."""
    return _cast_if_matches(text, TIMESTAMP_PATTERN, "timestamp_ntz")


def _cast_if_matches(text: ColumnOrName, pattern: str, sql_type: str) -> Column:
    return when(is_full_match(text, pattern), as_column(text).try_cast(sql_type))
