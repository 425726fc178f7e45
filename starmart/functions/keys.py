"""Hash keys and pseudonymization tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    conv,
    length,
    lit,
    lower,
    sha2,
    substring,
    unhex,
    when,
)

from starmart.functions.columns import ColumnOrName, as_column

NULL_MARKER = "~"


def encode_key(*parts: ColumnOrName) -> Column:
    """Encode a composite key unambiguously, as ``<length>:<text>`` per part or ``~`` for null.

    With plain concatenation, (1, 23) collides with (12, 3) and any null part makes the key null.
    """
    strings = [as_column(part).cast("string") for part in parts]
    prefixed = [concat(length(text).cast("string"), lit(":"), text) for text in strings]
    return concat(*(coalesce(part, lit(NULL_MARKER)) for part in prefixed))


def hash_key(*parts: ColumnOrName) -> Column:
    """Return the SHA-256 of the encoded key as 64 lowercase hex digits. Never null."""
    return sha2(encode_key(*parts), 256)


def concatenated_key(*parts: ColumnOrName) -> Column:
    """Return the SHA-256 of the concatenated parts. Collision-prone; for migrating legacy keys."""
    return sha2(concat(*(as_column(part).cast("string") for part in parts)), 256)


def hex_prefix_to_int(digest: ColumnOrName, num_digits: int) -> Column:
    """Parse the first ``num_digits`` hex digits of a digest as a bigint."""
    return conv(substring(as_column(digest), 1, num_digits), 16, 10).cast("bigint")


def to_compact_bytes(text: ColumnOrName) -> Column:
    """Encode a string as binary, preserving null-safe equality and halving a hex digest's size."""
    text = as_column(text)
    decoded = unhex(text)
    tagged = when(lower(F.hex(decoded)) == text, concat(decoded, lit(b"\0")))
    return coalesce(tagged, concat(text.cast("binary"), lit(b"\1")), lit(b"\2"))


def token(identifier: ColumnOrName, secret: Column | str) -> Column:
    """Return a deterministic pseudonym that requires the secret to recompute. Preserves nulls."""
    return sha2(
        concat(lit(secret), lit(":"), as_column(identifier).cast("string")), 256
    )
