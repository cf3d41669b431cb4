"""How stations are used: bikes taken and returned, spells out of service,
stations that need bikes or docks, and a forecast one hour ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.functions import time as T
from dockflow.functions.text import status_class
from dockflow.operators import dimensions
from dockflow.operators.sequence import with_neighbour
from dockflow.sources import tables


def one_per_instant(readings: DataFrame, value: str) -> DataFrame:
    """``value`` of each station's lowest reading id per instant; copies collapse too."""
    first = readings.groupBy("station_id", "created_at").agg(F.min(F.struct("id", value)).alias("r"))
    return first.select("station_id", "created_at", f"r.{value}")


def station_status_changes(spark: SparkSession, base: str) -> DataFrame:
    """When each station went out of service or came back, and for how many
    seconds it stayed so (NULL while that lasts).  Readings with any other
    status are passed over."""
    r = tables.read_table(spark, base, tables.DOCK_READINGS)
    state = status_class(F.col("station_status"))
    r = r.where(state.isin("in service", "not in service")).withColumn("in_service", state == "in service")
    r = with_neighbour(one_per_instant(r, "in_service"), "station_id", "created_at", ["in_service"], "before")
    switches = r.where(F.col("in_service") != F.col("before.in_service"))
    switches = switches.select("station_id", F.col("created_at").alias("changed_at"), "in_service")
    switches = with_neighbour(switches, "station_id", "changed_at", ["changed_at"], "next", after=True)
    lasted = F.unix_seconds("next.changed_at") - F.unix_seconds("changed_at")
    return switches.select("station_id", "changed_at", "in_service", lasted.alias("lasted_seconds"))


def station_changes(readings: DataFrame) -> DataFrame:
    """Bikes taken from and returned to each station per UTC hour: station_id, hour,
    bikes_taken, bikes_returned.

    Both are read off the changes between successive readings, so a bike taken
    and one returned between two polls cancel out.  A change counts in the hour
    of the later reading.
    """
    r = one_per_instant(readings.where(F.col("available_bikes") >= 0), "available_bikes")
    r = with_neighbour(r, "station_id", "created_at", ["available_bikes"], "before").where("before IS NOT NULL")
    change = (F.col("available_bikes") - F.col("before.available_bikes")).cast("long")
    return r.groupBy("station_id", T.hour_start(F.col("created_at")).alias("hour")).agg(
        F.sum(F.greatest(-change, F.lit(0))).alias("bikes_taken"),
        F.sum(F.greatest(change, F.lit(0))).alias("bikes_returned"))


def hourly_demand(spark: SparkSession, base: str) -> DataFrame:
    """Bikes taken from and returned to each station per UTC hour, with the
    hour's weather (see :func:`station_changes`)."""
    per_hour = station_changes(tables.read_table(spark, base, tables.DOCK_READINGS))
    placed = dimensions.with_place(per_hour, tables.read_table(spark, base, tables.STATION_PLACES))
    weather = {"summary": "weather_summary", "precip_intensity": "precip_intensity", "temperature": "temperature"}
    out = dimensions.with_hour_weather(placed, tables.read_table(spark, base, tables.WEATHER_HOURS), "hour", weather)
    return out.select("station_id", "hour", "bikes_taken", "bikes_returned", *weather.values())


def rebalancing_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Stations empty (or full) for most of an hour while others of their
    neighbourhood had bikes (or docks) to spare for all of it."""
    r = tables.once_per_reading(tables.read_table(spark, base, tables.KIOSK_READINGS))
    kinds = {"bikes": "available_bikes", "docks": "available_docks"}
    counts = [F.struct(F.lit(need).alias("need"),
                       (2 * F.count(F.when(F.col(c) <= 0, 1)) > F.count(c)).alias("short"),
                       F.min(c).alias("spare")) for need, c in kinds.items()]
    hours = r.groupBy(T.hour_start(F.col("created_at")).alias("hour"), "station_id").agg(F.array(*counts).alias("k"))
    hours = hours.select("hour", "station_id", F.inline("k"))
    hoods = dimensions.first_place(tables.read_table(spark, base, tables.STATION_PLACES))
    hoods = hoods.select("station_id", F.col("hood_1").alias("hood")).where("hood IS NOT NULL")
    hours = hours.join(hoods, "station_id")
    # A station that is short of something has none of it to spare, so it never helps itself.
    helpers = hours.where("spare > 0").groupBy("hour", "hood", "need").agg(
        F.count(F.lit(1)).alias("helper_count"), F.sum("spare").alias("spare_total"),
        F.max(F.struct("spare", (-F.col("station_id")).alias("minus_id"))).alias("best"))
    helpers = helpers.withColumn("best_helper_id", -F.col("best.minus_id"))
    return hours.where("short").join(helpers, ["hour", "hood", "need"]).select(
        "hour", "station_id", "need", "hood", "helper_count", "spare_total", "best_helper_id")


AHEAD = T.HOUR_SECONDS  # seconds between the last reading a forecast may use and its interval


def forecast_bikes(spark: SparkSession, base: str) -> DataFrame:
    """Each station's fewest bikes per 15 minutes of the last day, forecast one
    hour ahead, beside what was then seen.

    The forecast is the last count known an hour before, moved by the change
    that the station usually sees over that hour at that time of day.  The usual
    changes are medians over all readings up to an hour before the last day.
    """
    r = tables.read_table(spark, base, tables.KIOSK_READINGS).where("available_bikes IS NOT NULL")
    end = (tables.latest_instant(r, "created_at") or 0) / 1_000_000
    # One row per station and interval, so that a busy station is small from here on.
    slots = r.groupBy("station_id", F.unix_seconds(T.floor_to_interval(F.col("created_at"))).alias("t")).agg(
        F.min("available_bikes").alias("actual"),
        F.max(F.struct("created_at", "id", "available_bikes")).alias("latest"))
    known = Window.partitionBy("station_id").orderBy("t").rangeBetween(
        Window.unboundedPreceding, -AHEAD - T.INTERVAL_SECONDS)
    slots = slots.withColumn("known", F.last("latest.available_bikes").over(known))
    slots = slots.withColumn("time_of_day", F.floor(F.col("t") % T.DAY_SECONDS / T.HOUR_SECONDS))
    past = slots.where(F.col("t") + T.INTERVAL_SECONDS <= end - T.DAY_SECONDS - AHEAD)
    usual = past.groupBy("station_id", "time_of_day").agg(
        F.median(F.col("actual") - F.col("known")).alias("change"), F.median("actual").alias("level"))
    last_day = slots.where(F.col("t") >= end - T.DAY_SECONDS)
    forecast = F.coalesce(F.col("known") + F.coalesce("change", F.lit(0)), "level", F.lit(0))
    return last_day.join(usual, ["station_id", "time_of_day"], "left").select(
        "station_id", F.timestamp_seconds("t").alias("time_interval"), F.col("actual").alias("actual_bikes"),
        F.greatest(forecast, F.lit(0)).cast("double").alias("predicted_bikes"))
