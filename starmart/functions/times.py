"""Time arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_sub,
    datediff,
    expr,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    unix_date,
    unix_micros,
)

from starmart.functions.columns import ColumnOrName, as_column

EPOCH = datetime(1970, 1, 1)
REFERENCE_MONDAY = datetime(1970, 1, 5)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal, converting timezone-aware values to UTC first."""
    if value.tzinfo is not None:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(value.isoformat(" ")).cast("timestamp_ntz")


def micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def interval_literal(duration: timedelta) -> Column:
    """Build a day-time interval literal."""
    return expr(f"INTERVAL {micros(duration)} MICROSECONDS")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Return microseconds since the epoch. ``timestamp_diff`` would shift times in a DST gap."""
    day = date_of(timestamp)
    # Casting an interval gives whole seconds, so multiply by a million first to get microseconds.
    micros_of_day = (
        (as_column(timestamp) - day.cast("timestamp_ntz")) * 1_000_000
    ).cast("bigint")
    return unix_date(day).cast("bigint") * micros(timedelta(days=1)) + micros_of_day


def period_index(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned tumbling window containing the timestamp."""
    elapsed = epoch_micros(timestamp)
    period_micros = lit(micros(duration))
    return call_function("div", elapsed - pmod(elapsed, period_micros), period_micros)


def period_start(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Truncate to the tumbling window's start, without ``date_trunc``'s time zone conversion."""
    elapsed = period_index(timestamp, duration) * micros(duration)
    return timestamp_add("MICROSECOND", elapsed, timestamp_literal(EPOCH))


def date_of(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of a timestamp."""
    return as_column(timestamp).cast("date")


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before a date or timestamp."""
    day = date_of(timestamp)
    return date_sub(
        day, pmod(datediff(day, date_of(timestamp_literal(REFERENCE_MONDAY))), lit(7))
    )


def to_zoned_timestamp(timestamp: ColumnOrName) -> Column:
    """Convert to the zoned ``timestamp`` type required by watermarks and streaming windows."""
    return timestamp_micros(epoch_micros(timestamp))


def from_zoned_timestamp(timestamp: ColumnOrName) -> Column:
    """Convert back to a UTC ``timestamp_ntz``; the inverse of :func:`to_zoned_timestamp`."""
    return timestamp_add(
        "MICROSECOND", unix_micros(as_column(timestamp)), timestamp_literal(EPOCH)
    )
