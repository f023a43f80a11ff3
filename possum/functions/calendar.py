"""Calendar keys of an instant, computed in UTC whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock time of ``ts`` as ``timestamp_ntz``.

    Built from microseconds since the epoch, so no session time zone enters.
    """
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(_EPOCH_NTZ))


def utc_date(ts: Column) -> Column:
    return F.to_date(utc_wall_clock(ts))


def month_key(d: Column) -> Column:
    """``YYYY-MM`` of a date."""
    return F.when(d.isNotNull(), F.format_string("%04d-%02d", F.year(d), F.month(d)))


def iso_week_key(d: Column) -> Column:
    """ISO week-numbering year and two-digit ISO week, e.g. 2027-01-01 is ``2026-53``."""
    return F.when(d.isNotNull(), F.format_string(
        "%04d-%02d", F.extract(F.lit("YEAROFWEEK"), d), F.weekofyear(d)))


def iso_weekday(d: Column) -> Column:
    """ISO day of week, Monday 1 to Sunday 7."""
    return F.weekday(d) + 1


def utc_hour(ts: Column) -> Column:
    return F.hour(utc_wall_clock(ts))
