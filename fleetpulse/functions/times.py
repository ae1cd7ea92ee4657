"""Arithmetic on epoch milliseconds.

Device clocks can report any 64-bit value, so timestamps stay BIGINT throughout. These helpers are
overflow-safe and independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    nvl,
    pmod,
    try_add,
    try_subtract,
    unix_millis,
    when,
)

from fleetpulse.functions.columns import ColumnOrName, as_column

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1

# Matches the ``yyyy-MM-dd HH:mm:ss`` format; does not check that the date exists.
TIMESTAMP_PATTERN = (
    "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)


def floor_to(time_ms: ColumnOrName, step_ms: int) -> Column:
    """Round a timestamp down to a multiple of ``step_ms``, returning null on 64-bit overflow."""
    return try_subtract(time_ms, pmod(time_ms, lit(step_ms)))


def saturating_add(time_ms: ColumnOrName, delta_ms: int) -> Column:
    """Add ``delta_ms`` to a non-null timestamp, clamping the result to the 64-bit range."""
    return nvl(
        try_add(time_ms, lit(delta_ms)), lit(LONG_MAX if delta_ms > 0 else LONG_MIN)
    )


def difference(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Return ``later - earlier`` clamped to the 64-bit range, or null if either is null."""
    later = as_column(later)
    earlier = as_column(earlier)
    limit = when(later > earlier, LONG_MAX).when(later < earlier, LONG_MIN)
    return coalesce(try_subtract(later, earlier), limit)


def parse_timestamp_ms(text: ColumnOrName) -> Column:
    """Parse a UTC ``yyyy-MM-dd HH:mm:ss`` string to epoch milliseconds, or null if invalid."""
    timestamp = concat(text, lit("Z")).try_cast("timestamp_ltz")
    return when(
        as_column(text).rlike(rf"\A{TIMESTAMP_PATTERN}\z"), unix_millis(timestamp)
    )
