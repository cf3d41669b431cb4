"""Continuous feed ingest: polls are turned into readings as they land.

Each micro-batch decodes its polls and appends their readings keyed by
(snapshot_id, position); a poll seen again - in the same batch, a later
batch, or a batch replayed after a restart - adds nothing.  With a
warehouse, each batch also runs the full batch ingest (archive, registry
upsert, quarantine) on its polls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators import sinks
from dockflow.plans import feed as FD
from dockflow.sources import tables
from dockflow.streaming.common import run_to_end, scratch, table_stream


def start_feed_stream(spark: SparkSession, polls: DataFrame, sink: str, checkpoint: str,
                      warehouse: str | None = None, available_now: bool = True):
    """Start ingesting a stream of polls into the readings table ``sink``."""

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        rows, _ = FD.feed_readings(batch)
        rows = rows.select(*FD.READING_COLUMNS, sinks.day_of(F.col("created_at")).alias("day"))
        sinks.append_new(batch.sparkSession, rows, sink, ["snapshot_id", "position"], "day", scoped=True)
        if warehouse is not None:
            from dockflow.plans.warehouse import run_ingest_station_feed
            run_ingest_station_feed(batch.sparkSession, warehouse, batch)

    writer = polls.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_station_feed(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """Stream every stored poll through the ingest and return the readings
    it produced (equal to the batch ingest)."""
    where = scratch(spark, "feed-stream")
    polls = table_stream(spark, base, tables.FEED_SNAPSHOTS, max_files)
    run_to_end(start_feed_stream(spark, polls, f"{where}/readings", f"{where}/checkpoint"))
    out = sinks.read_if_present(spark, f"{where}/readings")
    if out is None:
        return FD.ingest_station_feed(spark, base).limit(0)
    return out.select(*FD.READING_COLUMNS)


def start_landing_stream(spark: SparkSession, landing: str, warehouse: str, checkpoint: str,
                         available_now: bool = True, max_files: int | None = None):
    """Ingest raw feed files as they land in ``landing`` (one JSON document
    per file) into the warehouse: each micro-batch numbers its new files
    above the archived polls and runs the full feed ingest on them.  Files
    already archived are skipped, so a replayed batch adds nothing."""
    from dockflow.plans.warehouse import ARCHIVE, run_ingest_station_feed
    from dockflow.sources import feed as source

    reader = spark.readStream.option("wholetext", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    files = reader.text(landing).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("data"))

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        archive = sinks.read_if_present(session, sinks.table_dir(warehouse, ARCHIVE))
        if archive is not None:
            archive = archive.select("snapshot_id", F.lit(None).cast("string").alias("file_name")) \
                if "file_name" not in archive.columns else archive
        polls = source.register_polls(batch, archive).checkpoint(eager=True)
        if polls.isEmpty():
            return
        run_ingest_station_feed(session, warehouse, polls)

    writer = files.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
