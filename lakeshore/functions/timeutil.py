"""UTC calendar arithmetic that does not depend on the session time zone.

``to_date`` and ``date_trunc`` follow ``spark.sql.session.timeZone``; these helpers
work on epoch microseconds instead, so results are the same in any session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_floor(ts: Column, seconds: int) -> Column:
    """Truncate a timestamp to a multiple of ``seconds`` since the epoch (UTC minutes, hours...)."""
    step = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)) * F.lit(step))


def utc_hour(ts: Column) -> Column:
    """Hour of day, 0 to 23, in UTC."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(3600 * MICROS_PER_SECOND)), F.lit(24)).cast("int")


def utc_iso_weekday(ts: Column) -> Column:
    """ISO weekday in UTC: 1 is Monday, 7 is Sunday (1970-01-01 was a Thursday)."""
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY))
    return (F.pmod(days + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, with microsecond fractions, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def epoch_millis_to_ts(ms: Column) -> Column:
    """Epoch milliseconds (as in Spark event logs) to a timestamp instant."""
    return F.timestamp_millis(ms.cast("long"))
