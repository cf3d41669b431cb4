"""Availability from the landed documents alone, after a loss or for a fresh start."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.plans import availability, feed, locations, weather
from dockflow.sources import tables


def first_places(registry: DataFrame, replies: DataFrame) -> DataFrame:
    """Place rows of a registry none of whose stations was located before."""
    nowhere = replies.select("station_id").limit(0)
    return locations.new_locations(registry, nowhere, replies).withColumn("id", F.col("station_id"))


def rebuilt_availability(readings: DataFrame, registry: DataFrame, places: DataFrame, hours: DataFrame) -> DataFrame:
    """Availability of every clock hour of ``readings``; rows without a station name are still in it."""
    inside = readings.where(availability.HourSet().reading_filter(F.col("created_at")))
    rows = availability.enriched_rollup(inside, registry, places, hours)
    return rows.select(*[availability.typed_column(c) for c in availability.AVAILABILITY_COLUMNS])


def rebuild_from_landing(spark: SparkSession, base: str) -> DataFrame:
    """The availability table as the landed polls, geocoder and weather replies give it.

    No other stored table is read.  ``warehouse.run_rebuild_from_landing`` writes
    it together with all tables it is made from.
    """
    polls = tables.read_table(spark, base, tables.FEED_SNAPSHOTS)
    registry, _ = feed.station_updates(polls)
    places = first_places(registry, tables.read_table(spark, base, tables.GEOCODE_REPLIES))
    hours = weather.weather_updates(tables.read_table(spark, base, tables.WEATHER_REPLIES))
    # Of readings at the same time the one from the later poll and place in it is the latest.
    readings = feed.feed_readings(polls)[0].withColumn("id", F.struct("snapshot_id", "position"))
    return rebuilt_availability(readings, registry, places, hours).where("station_name is not null")
