"""Time conversions and bucketing.

Buckets are computed from epoch seconds with integer arithmetic, so results do
not depend on the session time zone and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400


def seconds_to_time(seconds: Column) -> Column:
    """Epoch seconds to a UTC instant."""
    return F.timestamp_seconds(seconds)


def representable(seconds: Column) -> Column:
    """True if epoch seconds lie in the years 1 to 9999, which all buckets and tables can hold; true for null."""
    return F.coalesce(seconds.between(-62_135_596_800, 253_402_300_799), F.lit(True))


def floor_seconds(seconds: Column, size: int) -> Column:
    """Floor epoch seconds to a multiple of ``size`` (works for negatives too)."""
    return seconds - F.pmod(seconds, F.lit(size))


def bucket(seconds: Column, size: int) -> Column:
    """The start instant of the ``size``-second bucket holding ``seconds``."""
    return F.timestamp_seconds(floor_seconds(seconds, size))


def minute_of(seconds: Column) -> Column:
    return bucket(seconds, MINUTE)


def hour_of(seconds: Column) -> Column:
    return bucket(seconds, HOUR)


def day_of(seconds: Column) -> Column:
    """UTC calendar day of epoch seconds."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(DAY)).cast("int"))


def epoch_seconds(ts: Column) -> Column:
    """Whole epoch seconds of an instant (floored)."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("long")


def ts_minute(ts: Column) -> Column:
    return minute_of(epoch_seconds(ts))


def ts_hour(ts: Column) -> Column:
    return hour_of(epoch_seconds(ts))


def ts_day(ts: Column) -> Column:
    return day_of(epoch_seconds(ts))


def ntz_epoch_seconds(ts_ntz: Column) -> Column:
    """Whole seconds of a TIMESTAMP_NTZ read as UTC, independent of the session zone."""
    return (
        F.unix_date(F.to_date(ts_ntz)).cast("long") * F.lit(DAY)
        + F.hour(ts_ntz) * F.lit(HOUR)
        + F.minute(ts_ntz) * F.lit(MINUTE)
        + F.second(ts_ntz)
    )


def parse_iso(text: Column) -> Column:
    """Parse ISO-8601 text ('Z', '+00:00', fractional seconds); null when unparseable.

    Text without a whole date is unparseable: a time alone would be taken for today's.
    """
    t = F.trim(text)
    return F.when(t.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.try_to_timestamp(t))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
