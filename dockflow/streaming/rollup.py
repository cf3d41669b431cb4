"""Continuous 15-minute rollup from the readings stream.

The stream keeps, per (station, interval, status class), the fewest bikes,
the most free docks and the latest reading in Spark's state store.  There is
no watermark: a reading counts however late it arrives, and its group is
emitted again (update mode).  Each batch of updated groups is merged into a
groups table by key with absolute values, so a replayed batch changes
nothing.  The per-interval winner is picked when the table is read.

State grows with the number of groups; on a cluster use the RocksDB state
store provider so that it lives on local disks rather than executor heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators import rollup, sinks
from dockflow.sources import tables
from dockflow.streaming.common import run_to_end, scratch, table_stream

GROUP_KEY = ["station_id", "time_interval", "status_class"]


def registered_readings(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Readings of stations in the registry (stream-static semi join)."""
    reg = registry.select(F.col("id").alias("station_id"))
    return readings.join(reg, "station_id", "left_semi")


def start_rollup_stream(spark: SparkSession, readings: DataFrame, registry: DataFrame, sink: str,
                        checkpoint: str, available_now: bool = True):
    groups = rollup.status_groups(registered_readings(readings, registry))

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.withColumn("day", sinks.day_of(F.col("time_interval")))
        days = [r[0] for r in batch.select("day").distinct().collect()]
        stored = sinks.read_if_present(batch.sparkSession, sink)
        if stored is not None:
            old = stored.where(F.col("day").isin(days))
            keys = batch.select(*[F.col(k).alias(f"_k_{k}") for k in GROUP_KEY])
            # The NULL status forms a group of its own, so keys match null-safely.
            same = [old[k].eqNullSafe(keys[f"_k_{k}"]) for k in GROUP_KEY]
            kept = old.join(keys, same[0] & same[1] & same[2], "left_anti")
            batch = kept.unionByName(batch)
        # Materialise before the touched days are replaced.
        batch = batch.checkpoint(eager=True)
        sinks.replace_partitions(batch, sink, "day")

    writer = groups.writeStream.outputMode("update").foreachBatch(write_batch) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_rollup(spark: SparkSession, sink: str) -> DataFrame:
    """The winning status group per station and interval from the groups table."""
    groups = spark.read.parquet(sink).drop("day")
    best = rollup.latest_group(groups)
    return best.select("station_id", "time_interval", "station_status",
                       F.col("available_bikes").cast("int").alias("available_bikes"),
                       F.col("available_docks").cast("int").alias("available_docks"))


def stream_rollup_15min(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Stream every stored reading through the rollup; return the final rows."""
    where = scratch(spark, "rollup-stream")
    readings = table_stream(spark, base, tables.DOCK_READINGS, max_files)
    registry = tables.read_table(spark, base, tables.STATION_REGISTRY)
    run_to_end(start_rollup_stream(spark, readings, registry, f"{where}/groups", f"{where}/checkpoint"))
    if sinks.read_if_present(spark, f"{where}/groups") is None:
        return stream_rollup_empty(spark)
    return current_rollup(spark, f"{where}/groups")


def stream_rollup_empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "station_id bigint, time_interval timestamp, station_status string, "
                                     "available_bikes int, available_docks int")

