"""Time expressions.

Instants are stored as UTC timestamps.  Every expression here is written on
epoch seconds so that it gives the same answer whatever the session time
zone: a 15-minute mark, an hour start or a UTC date never depends on it.
Local calendar parts are computed explicitly for a named zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

INTERVAL_SECONDS = 900
HOUR_SECONDS = 3600
DAY_SECONDS = 86400
CITY_ZONE = "America/New_York"


def to_epoch_micros(value) -> int:
    """A Python datetime, ISO text or epoch-micros int as epoch microseconds.

    Naive datetimes and text without an offset are taken as UTC.
    """
    if value is None:
        raise ValueError("a time is required")
    if isinstance(value, int):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * DAY_SECONDS + delta.seconds) * 1_000_000 + delta.microseconds


def instant(value) -> Column:
    """A timestamp literal for ``value`` (see :func:`to_epoch_micros`)."""
    return F.timestamp_micros(F.lit(to_epoch_micros(value)))


def floor_to_interval(ts: Column, seconds: int = INTERVAL_SECONDS) -> Column:
    """The start of the ``seconds``-long interval holding ``ts``, aligned to
    the Unix epoch (a reading exactly on a mark starts that interval)."""
    s = F.unix_seconds(ts)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(seconds)))


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour of ``ts``."""
    return floor_to_interval(ts, HOUR_SECONDS)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    s = F.unix_seconds(ts)
    return F.date_from_unix_date(((s - F.pmod(s, F.lit(DAY_SECONDS))) / DAY_SECONDS).cast("int"))


def utc_wall_clock(seconds: Column) -> Column:
    """Epoch seconds as a TIMESTAMP_NTZ holding the UTC wall-clock time."""
    return F.timestamp_add("SECOND", seconds, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))


def local_wall_clock(ts: Column, tz: str = CITY_ZONE) -> Column:
    """An instant as wall-clock time (TIMESTAMP_NTZ) in zone ``tz``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall_clock(F.unix_seconds(ts)))


def local_parts(ts: Column, tz: str = CITY_ZONE) -> dict:
    """Local calendar date, hour (0-23) and day of month of an instant."""
    wall = local_wall_clock(ts, tz)
    return {"local_date": F.to_date(wall), "local_hour": F.hour(wall),
            "local_day": F.dayofmonth(wall)}


def epoch_to_local_text(seconds: Column, tz: str = CITY_ZONE) -> Column:
    """Epoch seconds as 'YYYY-MM-DD hh:mm:ss' wall-clock text in ``tz``."""
    wall = F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall_clock(seconds))
    return F.date_format(wall, "yyyy-MM-dd HH:mm:ss")


def hour_bounds(now, hours_back: int = 1) -> tuple[int, int]:
    """Open bounds (epoch seconds) of the clock hour ``hours_back`` hours
    before the UTC hour holding ``now``: n = 1 is the last full hour and
    n = 0 the current one."""
    now_s = to_epoch_micros(now) // 1_000_000
    start = now_s - now_s % HOUR_SECONDS
    return start - hours_back * HOUR_SECONDS, start - (hours_back - 1) * HOUR_SECONDS


def weather_label(ts: Column, now: Column) -> Column:
    """'observed' when the hour began strictly more than one hour before
    ``now``, else 'predicted' (an hour exactly one hour old is a forecast)."""
    older = F.unix_micros(ts) < F.unix_micros(now) - F.lit(HOUR_SECONDS * 1_000_000)
    return F.when(older, F.lit("observed")).otherwise(F.lit("predicted"))


def days_ago_epoch(ts: Column, days_ago: int = 0) -> Column:
    """Whole Unix seconds of ``ts`` minus ``days_ago`` days of 86,400 s."""
    return F.unix_seconds(ts) - F.lit(int(days_ago) * DAY_SECONDS)

