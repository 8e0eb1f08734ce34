"""Time expressions that do not depend on the session time zone.

Event times are stored as instants (``timestamp``).  Calendar fields in UTC are
derived from the epoch offset, so a job gives the same days and hours whatever
``spark.sql.session.timeZone`` the caller's session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar date in UTC of an instant."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: Column | str) -> Column:
    """Hour of day (0-23) in UTC of an instant."""
    hours = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_HOUR))
    return F.pmod(hours, F.lit(24)).cast("int")


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "month")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds, as double with microsecond precision."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(float(MICROS_PER_SECOND))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in whole microseconds."""
    return F.unix_micros(_col(end)) - F.unix_micros(_col(start))


def utc_midnight(day: str) -> Column:
    """The instant a UTC calendar day (``YYYY-MM-DD``) begins, as a timestamp literal."""
    return F.lit(f"{day} 00:00:00+00:00").cast("timestamp")
