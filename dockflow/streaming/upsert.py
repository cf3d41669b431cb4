"""Folding a readings stream, late readings included, into the
availability table.

Each micro-batch (1) appends its readings to the stored readings, keyed by
reading id, (2) finds the (station, interval) keys it touches, (3) rebuilds
those intervals from *all* stored readings of them - so a late reading
changes its interval exactly as if it had arrived on time - and (4) merges
the rebuilt rows into the availability table, rewriting only the touched
days.  Every step is keyed or absolute, so replaying a batch is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions import time as T
from dockflow.operators import merge, sinks
from dockflow.plans import availability as AV
from dockflow.sources import tables
from dockflow.streaming.common import run_to_end, scratch, table_stream

KEY = ["station_id", "time_interval"]
READING_COLUMNS = ("id", "station_id", "available_bikes", "available_docks",
                   "last_communication_time", "station_status", "created_at")


def fold_batch(spark: SparkSession, batch: DataFrame, readings_path: str, availability_path: str,
               registry: DataFrame, places: DataFrame, weather: DataFrame) -> None:
    """Apply one micro-batch of readings (see the module text)."""
    batch = tables.once_per_key(batch.select(*READING_COLUMNS), "id").withColumn("day", sinks.day_of(F.col("created_at")))
    sinks.append_new(spark, batch, readings_path, ["id"], "day", scoped=True)
    reg_ids = registry.select(F.col("id").alias("station_id"))
    touched = batch.join(reg_ids, "station_id", "left_semi").select(
        "station_id", T.floor_to_interval(F.col("created_at")).alias("time_interval")).distinct()
    touched = touched.checkpoint(eager=True)
    days = [r[0] for r in touched.select(sinks.day_of(F.col("time_interval"))).distinct().collect()]
    if not days:
        return
    stored = spark.read.parquet(readings_path).where(F.col("day").isin(days))
    stored = stored.withColumn("time_interval", T.floor_to_interval(F.col("created_at")))
    affected = stored.join(touched, KEY, "left_semi").drop("time_interval", "day")
    rows = AV.enriched_rollup(affected, registry, places, weather).drop("has_weather")
    avail = spark.read.parquet(availability_path)
    inside = avail.where(F.col("day").isin(days)).drop("day")
    old = inside.select(*KEY, F.col("station_name").alias("_old"), F.lit(True).alias("_had"))
    rows = rows.join(old, KEY, "left").withColumn(
        "station_name", F.when(F.col("_had").isNotNull(), F.col("_old")).otherwise(F.col("station_name")))
    rows = rows.where(F.col("station_name").isNotNull()).select(
        *[AV.typed_column(c) for c in AV.AVAILABILITY_COLUMNS])
    now = tables.latest_instant(batch, "created_at")
    merged = merge.upsert(inside, rows, KEY, AV.UPDATE_COLUMNS, keep_columns=("station_name",),
                          now=F.timestamp_micros(F.lit(now)), created_col="created_at",
                          updated_col="updated_at")
    merged = merged.withColumn("day", sinks.day_of(F.col("time_interval"))).checkpoint(eager=True)
    sinks.replace_partitions(merged, availability_path, "day")


def start_upsert_stream(spark: SparkSession, readings: DataFrame, base: str, where: str,
                        available_now: bool = True):
    """Start folding ``readings`` into ``where``/availability; dimensions are
    read from ``base``."""
    registry = tables.read_table(spark, base, tables.STATION_REGISTRY)
    places = tables.read_table(spark, base, tables.STATION_PLACES)
    weather = tables.read_table(spark, base, tables.WEATHER_HOURS)

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        fold_batch(batch.sparkSession, batch, f"{where}/readings", f"{where}/availability",
                   registry, places, weather)

    writer = readings.writeStream.foreachBatch(write_batch).option("checkpointLocation",
                                                                   f"{where}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def seed_availability(spark: SparkSession, base: str, where: str) -> None:
    """Copy the stored availability table as the stream's starting table."""
    a = tables.read_table(spark, base, tables.AVAILABILITY)
    sinks.replace_partitions(a.withColumn("day", sinks.day_of(F.col("time_interval"))),
                             f"{where}/availability", "day")


def stream_upsert_late(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Stream every stored reading into a copy of the availability table and
    return the table afterwards."""
    where = scratch(spark, "upsert-stream")
    seed_availability(spark, base, where)
    readings = table_stream(spark, base, tables.DOCK_READINGS, max_files)
    run_to_end(start_upsert_stream(spark, readings, base, where))
    return spark.read.parquet(f"{where}/availability").select(*AV.AVAILABILITY_COLUMNS)
