"""Calendar helpers that work in UTC whatever the session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000
_HOUR_US = 3_600_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_day(col: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(col)) / _DAY_US).cast("int"))


def utc_hour(col: Column | str) -> Column:
    """The start of the UTC hour holding a timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(_c(col)) / _HOUR_US) * _HOUR_US)


def utc_week(col: Column | str) -> Column:
    """The Monday (UTC) of the week holding a timestamp."""
    day = F.floor(F.unix_micros(_c(col)) / _DAY_US).cast("int")
    # 1970-01-01 was a Thursday, so day + 3 counts from a Monday.
    return F.date_from_unix_date(day - F.pmod(day + F.lit(3), F.lit(7)))


def epoch_millis(col: Column | str) -> Column:
    """Milliseconds since the epoch of a timestamp, as a long."""
    return F.unix_millis(_c(col))


# Epoch milliseconds that map to years 0001-9999; others have no timestamp.
_MIN_MS, _MAX_MS = -62_135_596_800_000, 253_402_300_799_999


def millis_to_timestamp(col: Column | str) -> Column:
    """A timestamp from epoch milliseconds, or null when the value is outside years 1-9999."""
    c = _c(col).try_cast("bigint")
    return F.when(c.between(_MIN_MS, _MAX_MS), F.timestamp_millis(c))
