"""Jobs over the stored dock readings: filters, interval and calendar
parts, per-station latest state, orphans, status classes, replay-safe
de-duplication and the plain 15-minute rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.functions import time as T
from dockflow.functions.text import collation_key
from dockflow.operators import dimensions, merge, rollup
from dockflow.plans.clock import resolve_now
from dockflow.sources import tables


def filter_known_station(spark: SparkSession, base: str) -> DataFrame:
    """Readings that carry a station id, once per id, registered or not."""
    r = tables.readings(spark, base)
    return r.where(F.col("station_id").isNotNull()).select("id", "station_id", "created_at")


def hours_back_filter(df: DataFrame, now, hours_back: int = 1) -> DataFrame:
    """Rows whose created_at lies strictly inside the clock hour
    ``hours_back`` hours before the hour of ``now`` (both ends open, so a
    reading exactly on an hour mark belongs to no run)."""
    lo, hi = T.hour_bounds(now, hours_back)
    ts = F.col("created_at")
    return tables.within_days(df, lo, hi).where((ts > F.timestamp_seconds(F.lit(lo))) & (ts < F.timestamp_seconds(F.lit(hi))))


def filter_hours_back(spark: SparkSession, base: str, now=None, hours_back: int = 1) -> DataFrame:
    """Readings of one clock hour counted back from ``now`` (default: the
    latest reading time), once per id."""
    now = resolve_now(spark, base, now, tables.DOCK_READINGS, "created_at")
    raw = tables.read_table(spark, base, tables.DOCK_READINGS)
    # Filter before de-duplicating so that the bounds reach the Parquet scan.
    hour = hours_back_filter(raw, now, hours_back).select("id", "station_id", "created_at")
    return tables.once_per_key(hour, "id")


def floor_to_interval(spark: SparkSession, base: str, seconds: int = T.INTERVAL_SECONDS) -> DataFrame:
    """Each reading with the epoch-aligned interval it falls in."""
    r = tables.readings(spark, base)
    return r.select("id", "created_at",
                    T.floor_to_interval(F.col("created_at"), seconds).alias("time_interval"))


def date_parts(spark: SparkSession, base: str, tz: str = T.CITY_ZONE) -> DataFrame:
    """Each reading's local date, hour and day of month in ``tz``."""
    r = tables.readings(spark, base)
    parts = T.local_parts(F.col("created_at"), tz)
    return r.select("id", "created_at", *[c.alias(n) for n, c in parts.items()])


def scan_table(spark: SparkSession, base: str, first_date=None, last_date=None) -> DataFrame:
    """Stored readings (repeats kept) projected to id, station_id,
    created_at for an inclusive range of UTC dates (default: all)."""
    return tables.scan_readings(spark, base, first_date, last_date)


def last_write_wins(spark: SparkSession, base: str) -> DataFrame:
    """Each station's latest reading by (created_at, id)."""
    r = tables.read_table(spark, base, tables.DOCK_READINGS)
    latest = merge.latest_per_key(
        r, "station_id", ["created_at", "id"],
        ["available_bikes", "available_docks", "station_status"])
    return latest.select("station_id", "id", "created_at", "available_bikes",
                         "available_docks", "station_status")


REINGEST_KEY = ("station_id", "created_at", "available_bikes", "available_docks",
                "last_communication_time", "station_status")


def dedupe_readings(spark: SparkSession, base: str) -> DataFrame:
    """One row per reading: copies of an id collapse, and a re-ingested
    reading (same values under new ids, NULLs equal) keeps its smallest id.
    ``copies`` counts the distinct ids a kept row stands for."""
    r = tables.read_table(spark, base, tables.DOCK_READINGS)
    g = r.groupBy(*REINGEST_KEY).agg(F.min("id").alias("id"),
                                      F.count_distinct("id").alias("copies"))
    return g.select("id", "station_id", "available_bikes", "available_docks",
                    "last_communication_time", "station_status", "created_at", "copies")


def write_deduped_readings(spark: SparkSession, base: str, out_path: str) -> None:
    """Write the de-duplicated readings as a new table partitioned by UTC
    date.  Rerunning on the output keeps the same rows."""
    d = dedupe_readings(spark, base).drop("copies")
    d = d.withColumn("day", T.utc_date(F.col("created_at")))
    d.hint("rebalance", F.col("day")).write.mode("overwrite").partitionBy("day").parquet(out_path)


def orphan_readings(spark: SparkSession, base: str) -> DataFrame:
    """Per unregistered station id: orphan reading count and time span."""
    r = tables.read_table(spark, base, tables.DOCK_READINGS)
    reg = tables.read_table(spark, base, tables.STATION_REGISTRY).select(F.col("id").alias("station_id"))
    o = r.join(reg, "station_id", "left_anti")
    return o.groupBy("station_id").agg(F.count_distinct("id").alias("reading_count"),
                                       F.min("created_at").alias("first_at"),
                                       F.max("created_at").alias("last_at"))


def collated_status(spark: SparkSession, base: str) -> DataFrame:
    """Status texts grouped ignoring case, accents and trailing blanks."""
    r = tables.read_table(spark, base, tables.DOCK_READINGS)
    # An id has one status text, so distinct ids per raw text add up to
    # distinct ids per class; the second aggregate only sees the variants.
    per_text = r.groupBy("station_status").agg(F.count_distinct("id").alias("n"))
    return per_text.groupBy(collation_key(F.col("station_status")).alias("status_key")).agg(
        F.sum("n").cast("long").alias("reading_count"),
        F.count("station_status").alias("variant_count"))


def rollup_15min(spark: SparkSession, base: str, seconds: int = T.INTERVAL_SECONDS) -> DataFrame:
    """Every status group of every station and 15-minute interval."""
    return rollup.rollup_15min(tables.read_table(spark, base, tables.DOCK_READINGS), seconds)


def join_stations(spark: SparkSession, base: str) -> DataFrame:
    """Readings of registered stations with the station's current name and
    coordinates."""
    r = tables.readings(spark, base).select("id", "station_id", "created_at")
    reg = tables.read_table(spark, base, tables.STATION_REGISTRY).select(
        F.col("id").alias("station_id"), "name", "latitude", "longitude")
    return r.join(reg, "station_id", "inner").select(
        "id", "station_id", "created_at", "name", "latitude", "longitude")


def join_locations(spark: SparkSession, base: str) -> DataFrame:
    """Every reading with its station's zip, borough and neighbourhood."""
    r = tables.readings(spark, base).select("id", "station_id")
    places = tables.read_table(spark, base, tables.STATION_PLACES)
    return dimensions.with_place(r, places).select("id", "station_id", "zip", "borough", "hood")


def join_hourly_weather(spark: SparkSession, base: str) -> DataFrame:
    """Every reading with the same-hour weather of its station's zip."""
    r = tables.readings(spark, base).select("id", "station_id", "created_at")
    places = tables.read_table(spark, base, tables.STATION_PLACES)
    weather = tables.read_table(spark, base, tables.WEATHER_HOURS)
    r = dimensions.with_place(r, places)
    r = dimensions.with_hour_weather(r, weather, "created_at",
                                     {"summary": "summary", "temperature": "temperature",
                                      "status": "status"})
    return r.select("id", "zip", "summary", "temperature", "status")


def weather_gaps(weather: DataFrame) -> DataFrame:
    """Every hour without weather that lies between two hours with it: zip, hour, and
    the weather rows ``before`` and ``after`` the gap."""
    known = F.struct("timestamp", "summary", *dimensions.WEATHER_MEASURES)
    rows = weather.select("zip", known.alias("before"),
                          F.lead(known).over(Window.partitionBy("zip").orderBy("timestamp")).alias("after"))
    first = F.unix_seconds("before.timestamp") + T.HOUR_SECONDS
    last = F.unix_seconds("after.timestamp") - T.HOUR_SECONDS
    hours = F.transform(F.sequence(first, last, F.lit(T.HOUR_SECONDS).cast("long")), F.timestamp_seconds)
    return rows.where(first <= last).withColumn("hour", F.explode(hours))


def weather_between_hours(spark: SparkSession, base: str) -> DataFrame:
    """Estimated weather of the readings whose zip has none for their hour.

    Each measure lies on the straight line between the hours before and after the
    gap; the summary is that of the nearer one.  Readings before a zip's first
    or after its last weather have no estimate.
    """
    r = tables.readings(spark, base).select("id", "station_id", "created_at")
    r = dimensions.with_place(r, tables.read_table(spark, base, tables.STATION_PLACES))
    r = r.withColumn("hour", T.hour_start(F.col("created_at")))
    # Gaps are few beside readings, and a busy zip spreads over its hours.
    r = r.join(weather_gaps(tables.read_table(spark, base, tables.WEATHER_HOURS)), ["zip", "hour"])
    since = F.unix_micros("created_at") - F.unix_micros("before.timestamp")
    until = F.unix_micros("after.timestamp") - F.unix_micros("created_at")

    def between(measure: str):
        a, b = (F.col(f"{side}.{measure}").cast("double") for side in ("before", "after"))
        # Rounding must not carry the estimate past either end.
        return F.least(F.greatest(a + (b - a) * since / (since + until), F.least(a, b)), F.greatest(a, b)).alias(measure)

    return r.select("id", "zip", F.col("before.timestamp").alias("before_hour"), F.col("after.timestamp").alias("after_hour"),
                    F.when(since <= until, F.col("before.summary")).otherwise(F.col("after.summary")).alias("weather_summary"),
                    *map(between, dimensions.WEATHER_MEASURES))
