"""Running the jobs against a stored warehouse: each job reads the current
tables, computes what changes, and writes only that.

Layout under the warehouse folder (``<name>.parquet`` each):

* ``dock_readings``, ``availability_15m``, ``weather_hours`` - partitioned
  by the UTC ``day`` of their time column; merges rewrite touched days only.
* ``feed_archive`` - landed polls, partitioned by ``archive_date``.
* ``station_registry``, ``station_places`` - partitioned by ``bucket``.
* ``reading_ids``, ``forecast_days`` - notes that spare later runs a scan:
  the largest reading id, and the first day that can hold forecasts.
* ``quarantine`` - rejected documents, elements and rows with a reason,
  partitioned by ``source``.

Stored readings carry the ``snapshot_id`` and ``position`` they came from,
which makes the feed ingest idempotent: running it again over the same
polls appends nothing.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions import time as T
from dockflow.functions.text import status_class
from dockflow.operators import merge, sinks
from dockflow.plans import availability as AV
from dockflow.plans import feed as FD
from dockflow.plans import locations as LC
from dockflow.plans import recovery
from dockflow.plans import weather as WE
from dockflow.session import checkpoint_dir
from dockflow.sources import geocodes, tables

ARCHIVE = "feed_archive"
ID_MARKS = "reading_ids"
FORECAST_DAYS = "forecast_days"
QUARANTINE = "quarantine"
FACT_TIME = {tables.DOCK_READINGS: "created_at", tables.AVAILABILITY: "time_interval",
             tables.WEATHER_HOURS: "timestamp"}
DIMENSION_KEY = {tables.STATION_REGISTRY: "id", tables.STATION_PLACES: "id"}


def _path(base, name):
    return sinks.table_dir(base, name)


def _stored(spark, base, name, drop=("day", "bucket")):
    df = tables.read_table(spark, base, name)
    return df.drop(*[c for c in drop if c in df.columns])


def import_tables(spark: SparkSession, source: str, warehouse: str, names=None,
                  coordinate_precision: int = FD.COORDINATE_PRECISION) -> None:
    """Copy tables from ``source`` into the partitioned warehouse layout.

    Coordinates are stored with 8 places and ``coordinate_precision`` digits; the
    default holds less than 100 degrees, 11 digits hold every longitude."""
    for name in names or (*FACT_TIME, *DIMENSION_KEY, tables.FEED_SNAPSHOTS,
                          tables.GEOCODE_REPLIES, tables.WEATHER_REPLIES):
        df = tables.read_table(spark, source, name)
        if name in (tables.STATION_REGISTRY, tables.AVAILABILITY):
            df = FD.with_coordinate_precision(df, coordinate_precision)
        if name in FACT_TIME:
            if name == tables.DOCK_READINGS:
                df = df.withColumn("snapshot_id", F.lit(None).cast("long")) \
                       .withColumn("position", F.lit(None).cast("int"))
            df = df.withColumn("day", sinks.day_of(F.col(FACT_TIME[name])))
            if name == tables.AVAILABILITY:
                _note_forecast_days(spark, warehouse, [r["day"] for r in df.select("day").distinct().collect()])
            sinks.replace_partitions(df, _path(warehouse, name), "day")
        elif name in DIMENSION_KEY:
            if name == tables.STATION_REGISTRY:
                # The poll each station's values came from; unknown for
                # imported rows, so any poll may update them.
                df = df.withColumn("source_fetched_at", F.lit(None).cast("timestamp")) \
                       .withColumn("source_snapshot_id", F.lit(None).cast("long")) \
                       .withColumn("source_position", F.lit(None).cast("int"))
            df = df.withColumn("bucket", sinks.bucket_of(F.col(DIMENSION_KEY[name])))
            sinks.replace_partitions(df, _path(warehouse, name), "bucket")
        else:
            df.write.mode("overwrite").parquet(_path(warehouse, name))


def _quarantine(spark, base, rows: DataFrame, source: str, keys) -> None:
    q = rows.select(F.lit(source).alias("source"),
                    F.to_json(F.struct(*[F.col(k) for k in keys])).alias("item"),
                    F.col("reason"))
    sinks.append_new(spark, q, _path(base, QUARANTINE), ["source", "item", "reason"], "source", scoped=True)


def _quarantine_feed(spark, base, elements, rejected, rejected_stations) -> None:
    invalid = elements.where(~F.col("valid")).select(
        "snapshot_id", F.lit(None).cast("int").alias("position"), F.lit("document").alias("reason")).distinct()
    _quarantine(spark, base, invalid.unionByName(rejected), "feed", ["snapshot_id", "position"])
    _quarantine(spark, base, rejected_stations.drop("id"), "stations", ["snapshot_id", "position"])


def _quarantine_weather(spark, base, replies: DataFrame) -> None:
    r = WE.W.decoded_replies(replies)
    bad_docs = r.where(~F.col("valid")).select("reply_id", F.lit(None).cast("int").alias("position"),
                                                F.lit("document").alias("reason"))
    e = WE.W.hourly_elements(replies)
    bad_hours = e.select("reply_id", F.col("position").cast("int").alias("position"),
                         WE.W.reject_reason().alias("reason")).where(F.col("reason").isNotNull()).distinct()
    _quarantine(spark, base, bad_docs.unionByName(bad_hours), "weather", ["reply_id", "position"])


def run_ingest_station_feed(spark: SparkSession, base: str, polls: DataFrame, now=None) -> None:
    """Ingest landed polls: upsert the registry, append readings with new
    ids, quarantine what cannot be stored, and archive each poll once.

    Each poll is decoded once, to a stored table of its elements that
    everything else is derived from; only the archive handles its text.
    Coordinates must fit the stored registry's type.
    """
    checkpoint_dir(spark)
    now = T.to_epoch_micros(now) if now is not None else \
        polls.agg(F.max(F.unix_micros("fetched_at"))).first()[0]
    readings_path = _path(base, tables.DOCK_READINGS)
    stored = spark.read.parquet(readings_path)
    elements = FD.feed.poll_elements(polls).checkpoint(eager=True)
    # A poll's readings are stored under the day of its fetch time, so only
    # those days are read to find polls that were ingested before.
    days = _touched_days(elements, "fetched_at")
    done = stored.where(F.col("day").isin(days)).select("snapshot_id") \
        .where(F.col("snapshot_id").isNotNull()).distinct()
    fresh = elements.join(done, "snapshot_id", "left_anti")

    registry = _stored(spark, base, tables.STATION_REGISTRY)
    updates, rejected_stations = FD.station_updates(elements, registry.schema["longitude"].dataType.precision)
    merged = FD.merged_registry(registry, updates, now)
    merged = merged.withColumn("bucket", sinks.bucket_of(F.col("id")))
    sinks.replace_partitions(merged, _path(base, tables.STATION_REGISTRY), "bucket")

    rows, rejected = FD.feed_readings(fresh)
    rows = FD.id_plan(rows, _max_reading_id(spark, base, stored)).checkpoint(eager=True)
    rows = rows.select("id", "station_id", "available_bikes", "available_docks",
                       "last_communication_time", "station_status", "created_at",
                       "snapshot_id", "position", sinks.day_of(F.col("created_at")).alias("day"))
    # Reserve the ids before using them: a run that stops in between leaves a
    # gap, never an id that the next run hands out again.
    _record_max_id(spark, base, rows)
    sinks.append_new(spark, rows, readings_path, ["snapshot_id", "position"], "day", scoped=True)

    _quarantine_feed(spark, base, elements, rejected, rejected_stations)
    sinks.append_new(spark, FD.archive_rows_with_names(polls), _path(base, ARCHIVE), ["snapshot_id"],
                     "archive_date", scoped=True)


def _max_reading_id(spark, base, stored):
    """Largest reading id handed out so far.

    Each ingest records the largest id it assigned in the small
    ``reading_ids`` table, so the next ingest reads that instead of the id
    column of every stored reading; only the first ingest after an import
    scans the readings.
    """
    marks = sinks.read_if_present(spark, _path(base, ID_MARKS))
    stored_max = None
    if marks is not None:
        stored_max = marks.agg(F.max("max_id")).first()[0]
    if stored_max is None:
        stored_max = stored.agg(F.max("id")).first()[0]
    return stored_max or 0


def _record_max_id(spark, base, rows):
    mark = rows.agg(F.max("id").alias("max_id")).where(F.col("max_id").isNotNull())
    mark.withColumn("part", F.lit(0)).write.mode("append").partitionBy("part").parquet(_path(base, ID_MARKS))


def run_enrich_station_locations(spark: SparkSession, base: str, replies: DataFrame, now) -> None:
    """Append a place row for each unlocated station with a parseable reply.

    New place ids are ``max id + 1 + (station_id - smallest new station_id)``:
    unique, above every stored id, computed without ranking rows."""
    registry = _stored(spark, base, tables.STATION_REGISTRY)
    places = _stored(spark, base, tables.STATION_PLACES)
    new = LC.new_locations(registry, places, replies)
    stats = new.agg(F.min("station_id").alias("s0")).first()
    if stats is None or stats["s0"] is None:
        return
    max_id = places.agg(F.max("id")).first()[0] or 0
    rows = new.select((F.lit(int(max_id) + 1) + F.col("station_id") - F.lit(int(stats["s0"]))).alias("id"),
                      "station_id", "zip", "hood_1", "hood_2", "borough",
                      T.instant(now).alias("created_at"))
    rows = rows.withColumn("bucket", sinks.bucket_of(F.col("id")))
    sinks.append_new(spark, rows, _path(base, tables.STATION_PLACES), ["station_id"], "bucket")


def _touched_days(df: DataFrame, col: str):
    return [r[0] for r in df.select(sinks.day_of(F.col(col)).alias("d")).distinct().collect()]


def run_availability(spark: SparkSession, base: str, hours: "AV.HourSet", now) -> None:
    """Build availability for ``hours`` and merge it into the stored table,
    rewriting only the days it touches; rejected rows are quarantined."""
    checkpoint_dir(spark)
    updates, rejected = AV.availability_updates(spark, base, hours)
    # Cut the lineage to the readings before the stored table is rewritten.
    updates = updates.checkpoint(eager=True)
    _quarantine(spark, base, rejected.withColumn("reason", F.lit("station_name")), "availability",
                ["station_id", "time_interval"])
    days = _touched_days(updates, "time_interval")
    if not days:
        return
    stored = tables.read_table(spark, base, tables.AVAILABILITY)
    inside = stored.where(F.col("day").isin(days)).drop("day")
    merged = AV.merged_availability(inside, updates, hours, T.instant(now))
    merged = merged.withColumn("day", sinks.day_of(F.col("time_interval")))
    # Before the write: if that fails, the next correction only reads more than it needs.
    _note_forecast_days(spark, base, days)
    sinks.replace_partitions(merged, _path(base, tables.AVAILABILITY), "day")


def run_build_availability(spark: SparkSession, base: str, now, hours_back: int = 1,
                           closed: str = "neither") -> None:
    """Build one clock hour; ``closed="left"`` adds the readings stamped exactly on its start."""
    run_availability(spark, base, AV.HourSet.hours_back(now, hours_back, closed), now)


def run_backfill_availability(spark: SparkSession, base: str, now, hours=None, first=None,
                              last=None, closed: str = "neither") -> None:
    """Rebuild a list or an inclusive range of clock hours, by default all."""
    run_availability(spark, base, AV.HourSet(starts=hours, first=first, last=last, closed=closed), now)


def run_ingest_weather(spark: SparkSession, base: str, replies: DataFrame, now) -> None:
    """Merge landed weather replies into the stored hourly weather, touched
    days only; undecodable replies and unstorable hours are quarantined."""
    checkpoint_dir(spark)
    updates = WE.weather_updates(replies).checkpoint(eager=True)
    _quarantine_weather(spark, base, replies)
    days = _touched_days(updates, "timestamp")
    if not days:
        return
    stored = tables.read_table(spark, base, tables.WEATHER_HOURS)
    inside = stored.where(F.col("day").isin(days)).drop("day")
    merged = WE.merged_weather(inside, updates, T.instant(now))
    merged = merged.withColumn("day", sinks.day_of(F.col("timestamp")))
    sinks.replace_partitions(merged, _path(base, tables.WEATHER_HOURS), "day")


def run_correct_weather(spark: SparkSession, base: str, now, match: str = "date") -> None:
    """Overwrite the weather columns of corrected availability rows in place
    (never inserting), moving updated_at on those rows only.

    Only days that can hold forecasts are read: each run notes the days on which
    some are left, and jobs that write availability add theirs.
    """
    checkpoint_dir(spark)
    days = _forecast_days(spark, base)
    availability, weather = (tables.read_table(spark, base, name) for name in (tables.AVAILABILITY, tables.WEATHER_HOURS))
    if days is not None:
        availability = availability.where(F.col("day").isin(days))
        if match == "date":  # weather of other days can't match
            weather = weather.where(F.col("day").isin(days))
    fixes = WE.weather_corrections(availability.drop("day"), weather.drop("day"), now, match).checkpoint(eager=True)
    touched = _touched_days(fixes, "time_interval")
    if touched:
        inside = availability.where(F.col("day").isin(touched)).drop("day")
        fixed = WE.corrected_availability(inside, fixes, T.instant(now))
        fixed = fixed.withColumn("day", sinks.day_of(F.col("time_interval")))
        sinks.replace_partitions(fixed, _path(base, tables.AVAILABILITY), "day")
        availability = tables.read_table(spark, base, tables.AVAILABILITY)
        if days is not None:
            availability = availability.where(F.col("day").isin(days))
    left = availability.where(status_class(F.col("weather_status")) == "predicted").select("day").distinct()
    _note_forecast_days(spark, base, [r["day"] for r in left.collect()], whole=True)


def _forecast_days(spark: SparkSession, base: str):
    """Days whose availability can hold forecasts; None if all can."""
    notes = sinks.read_if_present(spark, _path(base, FORECAST_DAYS))
    days = None
    for note in [] if notes is None else notes.orderBy("noted").collect():
        if note["whole"]:
            days = set()
        if days is not None:
            days.update(note["days"])
    return None if days is None else sorted(days)


def _note_forecast_days(spark: SparkSession, base: str, days, whole: bool = False) -> None:
    """Note days that can hold forecasts: the ``whole`` list, which replaces earlier notes, or more days."""
    path = _path(base, FORECAST_DAYS)
    if whole or sinks.read_if_present(spark, path) is not None:
        note = spark.createDataFrame([(time.time_ns(), whole, list(days))], "noted long, whole boolean, days array<date>")
        note.coalesce(1).write.mode("append").parquet(path)


def run_rebuild_from_landing(spark: SparkSession, source: str, warehouse: str, now) -> None:
    """Write a new warehouse from the landed documents in ``source`` alone.

    It has the archive, stations, readings, places, weather and availability, and
    in quarantine whatever could not be stored.  ``warehouse`` must be a new folder: a
    table that exists stops the run, and ``source`` is only read.  After a run that was
    stopped, start again with another folder.
    """
    checkpoint_dir(spark)
    times = {"created_at": T.instant(now), "updated_at": T.instant(now)}
    polls = tables.read_table(spark, source, tables.FEED_SNAPSHOTS)
    elements = FD.feed.poll_elements(polls).checkpoint(eager=True)
    registry, rejected_stations = FD.station_updates(elements)
    registry = registry.select(*FD.STATION_COLUMNS, *FD.SOURCE_COLUMNS).withColumns(times).checkpoint(eager=True)
    sinks.create_table(registry.withColumn("bucket", sinks.bucket_of(F.col("id"))),
                       _path(warehouse, tables.STATION_REGISTRY), "bucket")

    readings, rejected = FD.feed_readings(elements)
    readings = FD.id_plan(readings, 0).select("id", *FD.READING_COLUMNS).checkpoint(eager=True)
    _record_max_id(spark, warehouse, readings)
    sinks.create_table(readings.withColumn("day", sinks.day_of(F.col("created_at"))),
                       _path(warehouse, tables.DOCK_READINGS), "day")
    _quarantine_feed(spark, warehouse, elements, rejected, rejected_stations)
    sinks.create_table(FD.archive_rows_with_names(polls), _path(warehouse, ARCHIVE), "archive_date")

    replies = tables.read_table(spark, source, tables.GEOCODE_REPLIES)
    places = recovery.first_places(registry, replies).withColumn("created_at", T.instant(now)).checkpoint(eager=True)
    sinks.create_table(places.withColumn("bucket", sinks.bucket_of(F.col("id"))),
                       _path(warehouse, tables.STATION_PLACES), "bucket")
    broken = geocodes.decoded_replies(replies).where(~F.col("is_json")).select("reply_id", F.lit("document").alias("reason"))
    _quarantine(spark, warehouse, broken.distinct(), "geocodes", ["reply_id"])

    replies = tables.read_table(spark, source, tables.WEATHER_REPLIES)
    hours = WE.weather_updates(replies).withColumns(times).checkpoint(eager=True)
    sinks.create_table(hours.withColumn("day", sinks.day_of(F.col("timestamp"))),
                       _path(warehouse, tables.WEATHER_HOURS), "day")
    _quarantine_weather(spark, warehouse, replies)

    rows = recovery.rebuilt_availability(readings, registry, places, hours).checkpoint(eager=True)
    named = rows.where("station_name is not null").withColumns(times)
    sinks.create_table(named.withColumn("day", sinks.day_of(F.col("time_interval"))),
                       _path(warehouse, tables.AVAILABILITY), "day")
    _quarantine(spark, warehouse, rows.where("station_name is null").withColumn("reason", F.lit("station_name")),
                "availability", ["station_id", "time_interval"])


def write_replayed_registry(spark: SparkSession, base: str, out_path: str) -> None:
    """Rebuild the station dimension from every archived poll into a new
    table at ``out_path``; the stored registry is not touched."""
    rebuilt = FD.replay_feed_archive(spark, base)
    rebuilt.withColumn("bucket", sinks.bucket_of(F.col("id"))) \
        .write.mode("errorifexists").partitionBy("bucket").parquet(out_path)


def write_station_history(spark: SparkSession, base: str, out_path: str) -> None:
    """Write every past state of each station as a new table at ``out_path``."""
    history = FD.station_history(spark, base)
    history.withColumn("bucket", sinks.bucket_of(F.col("id"))) \
        .write.mode("errorifexists").partitionBy("bucket").parquet(out_path)


def _land_replies(spark, base, name, answered: DataFrame, key_cols, now) -> None:
    """Append service answers to a landed-replies table with new reply ids.

    Ids continue above the stored ones."""
    path = _path(base, name)
    stored = sinks.read_if_present(spark, path)
    top = (stored.agg(F.max("reply_id")).first()[0] if stored is not None else None) or 0
    rows = merge.number_rows(answered, "reply_id", top).select("reply_id", *key_cols, T.instant(now).alias("fetched_at"),
                         F.col("body").cast("string").alias("body"))
    if stored is not None:
        # Appended files must carry the stored column types exactly.
        rows = rows.select(*[F.col(c).cast(stored.schema[c].dataType).alias(c) for c in stored.columns])
    rows.write.mode("append").parquet(path)


def run_geocode_lookups(spark: SparkSession, base: str, fetch, now, rate_per_second: float = 1.0,
                        timeout: float = 10.0, partitions: int = 4) -> None:
    """Request reverse geocodes for unlocated stations that have no
    decodable landed reply yet, land the answers in ``geocode_replies`` and
    quarantine the failures; then run the location enrichment."""
    from dockflow.operators.lookup import lookup_enrich
    from dockflow.sources import geocodes
    from dockflow.functions.text import coordinate_key
    registry = _stored(spark, base, tables.STATION_REGISTRY)
    places = _stored(spark, base, tables.STATION_PLACES)
    replies_path = _path(base, tables.GEOCODE_REPLIES)
    replies = sinks.read_if_present(spark, replies_path)
    todo = LC.unlocated_stations(registry, places).select(
        F.col("id").alias("station_id"),
        coordinate_key(F.col("latitude"), F.col("longitude")).alias("request_key"))
    if replies is not None:
        answered = geocodes.decoded_replies(replies).where("is_json").select("station_id")
        todo = todo.join(answered, "station_id", "left_anti")
    todo = todo.where(F.col("request_key").isNotNull()).checkpoint(eager=True)
    got = lookup_enrich(todo, fetch, rate_per_second, timeout, partitions).checkpoint(eager=True)
    res = todo.join(got, "request_key", "inner")
    _land_replies(spark, base, tables.GEOCODE_REPLIES, res.where(F.col("body").isNotNull()),
                  ["station_id"], now)
    _quarantine(spark, base, res.where(F.col("error").isNotNull()).withColumn("reason", F.col("error")),
                "geocode_lookup", ["station_id", "request_key"])
    run_enrich_station_locations(spark, base, spark.read.parquet(replies_path), now)


def run_weather_lookups(spark: SparkSession, base: str, fetch, now, days_ago: int = 0,
                        rate_per_second: float = 1.0, timeout: float = 10.0, partitions: int = 4) -> None:
    """Request a day of hourly weather for every located zip, land the
    answers in ``weather_replies`` (failures to the quarantine) and merge
    them into the stored hourly weather."""
    from dockflow.operators.lookup import lookup_enrich
    from dockflow.functions.text import coordinate_key
    places = _stored(spark, base, tables.STATION_PLACES)
    registry = _stored(spark, base, tables.STATION_REGISTRY).select(
        F.col("id").alias("station_id"), "latitude", "longitude")
    samples = WE.zip_samples(places).join(registry, "station_id", "inner").where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    epoch = T.days_ago_epoch(T.instant(now), days_ago)
    todo = samples.select("zip", coordinate_key(F.col("latitude"), F.col("longitude"), epoch)
                          .alias("request_key")).checkpoint(eager=True)
    got = lookup_enrich(todo, fetch, rate_per_second, timeout, partitions).checkpoint(eager=True)
    res = todo.join(got, "request_key", "inner")
    _land_replies(spark, base, tables.WEATHER_REPLIES, res.where(F.col("body").isNotNull()), ["zip"], now)
    _quarantine(spark, base, res.where(F.col("error").isNotNull()).withColumn("reason", F.col("error")),
                "weather_lookup", ["zip", "request_key"])
    fresh = spark.read.parquet(_path(base, tables.WEATHER_REPLIES)).where(
        F.col("fetched_at") == T.instant(now))
    run_ingest_weather(spark, base, fresh, now)
