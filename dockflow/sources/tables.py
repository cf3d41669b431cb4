"""Stored tables: where they live and how to read them.

A table is a Parquet dataset named ``<name>.parquet`` under a base folder
(a single file or a folder of part files, partitioned or not).  Readers
return plain DataFrames so that Catalyst can prune columns and push filters
into the scan.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEED_SNAPSHOTS = "feed_snapshots"
STATION_REGISTRY = "station_registry"
DOCK_READINGS = "dock_readings"
STATION_PLACES = "station_places"
GEOCODE_REPLIES = "geocode_replies"
WEATHER_REPLIES = "weather_replies"
WEATHER_HOURS = "weather_hours"
AVAILABILITY = "availability_15m"
WEATHER_REFETCHES = "weather_refetches"  # replies for days asked for again
KIOSK_READINGS = "kiosk_readings"  # readings from polling every kiosk

TABLE_NAMES = (FEED_SNAPSHOTS, STATION_REGISTRY, DOCK_READINGS, STATION_PLACES,
               GEOCODE_REPLIES, WEATHER_REPLIES, WEATHER_HOURS, AVAILABILITY)

READINGS_PER_TASK = 250_000  # ids that a task holds while it drops repeated readings


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table."""
    return spark.read.parquet(table_path(base, name))


def once_per_key(df: DataFrame, *keys: str) -> DataFrame:
    """Collapse rows that repeat a key.

    Rows equal in these keys are byte-for-byte copies (a replayed append or a
    file landed twice), so whichever copy survives is the same row.  The
    de-duplication is a hash aggregate on the key: partial per input split,
    then one shuffle spread by the key itself, so a hot station cannot
    concentrate it on one task.
    """
    return df.dropDuplicates(list(keys))


def once_per_reading(readings: DataFrame) -> DataFrame:
    """Readings, each id once, in as many tasks as their number asks for.

    Readings are narrow and compress well, so partitions sized by bytes hold
    millions of ids, all of which a task keeps in memory.  Here a task gets
    about ``READINGS_PER_TASK`` however large the table is.  Counting a stored
    table reads only the footers of its files.
    """
    tasks = readings.count() // READINGS_PER_TASK + 1
    return once_per_key(readings.repartition(tasks, "id"), "id")


def readings(spark: SparkSession, base: str) -> DataFrame:
    """Stored dock readings, each reading id once."""
    return once_per_reading(read_table(spark, base, DOCK_READINGS))


def scan_readings(spark: SparkSession, base: str, first_date=None, last_date=None,
                  columns=("id", "station_id", "created_at")) -> DataFrame:
    """Stored readings projected to ``columns`` for a range of UTC dates.

    Repeats stay repeated.  The date range becomes a pair of ``created_at``
    bounds, which Parquet uses to skip row groups (and, for a table
    partitioned by date, whole folders).
    """
    df = read_table(spark, base, DOCK_READINGS)
    ts = F.col("created_at")
    if first_date is not None:
        df = within_days(df, _utc_midnight(first_date), None)
        df = df.where(ts >= F.timestamp_seconds(F.lit(_utc_midnight(first_date))))
    if last_date is not None:
        df = within_days(df, None, _utc_midnight(last_date))
        df = df.where(ts < F.timestamp_seconds(F.lit(_utc_midnight(last_date, days_after=1))))
    return df.select(*columns)


def _utc_midnight(day, days_after: int = 0) -> int:
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    start += dt.timedelta(days=days_after)
    return int(start.timestamp())


def within_days(df: DataFrame, first: int | None, last: int | None) -> DataFrame:
    """Open only the days of a table from epoch second ``first`` to ``last``.

    For tables partitioned by UTC ``day``; others are returned as they are.
    """
    if "day" in df.columns:
        for second, fits in ((first, F.col("day").__ge__), (last, F.col("day").__le__)):
            if second is not None:
                df = df.where(fits(F.lit(dt.datetime.fromtimestamp(second, dt.timezone.utc).date())))
    return df


def latest_instant(df: DataFrame, column: str):
    """The largest value of a timestamp column, as epoch microseconds.

    Used to pick a default "now" from the data itself; epoch microseconds
    round-trip exactly whatever the session or machine time zone.
    """
    row = df.agg(F.unix_micros(F.max(column)).alias("m")).first()
    return None if row is None else row["m"]
