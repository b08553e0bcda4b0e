"""UTC date and time arithmetic that does not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    try_multiply,
    unix_micros,
    unix_seconds,
)

MICROS_PER_MILLI = 1_000
MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7


def from_epoch(epoch_offset: Column, micros_per_unit: int) -> Column:
    """Convert ``epoch_offset`` in the given unit to a timestamp, or null on overflow."""
    return timestamp_micros(try_multiply(epoch_offset, lit(micros_per_unit)))


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the epoch and ``timestamp``."""
    return floor(unix_seconds(timestamp) / period_seconds)


def hour_start(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return timestamp_seconds(
        period_number(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of ``timestamp``, from 0 to 23."""
    return pmod(period_number(timestamp, SECONDS_PER_HOUR), HOURS_PER_DAY).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(period_number(timestamp, SECONDS_PER_DAY).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in seconds, rounded down."""
    return floor(micros_between(start, end) / MICROS_PER_SECOND)
