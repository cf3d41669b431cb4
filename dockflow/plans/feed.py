"""Station-feed jobs: decode landed polls, list their stations, project them
to the station dimension and to readings, check them against the stored
schema, and ingest them (archive, readings with new ids, station upsert).

Any number of polls is ingested in one run.  Station updates pick, per
station, the element of the latest poll (by fetched_at, then snapshot_id)
and the later position within it - the state that applying the polls one at
a time would leave - as an aggregate, not a sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions import payload as J
from dockflow.functions import time as T
from dockflow.operators import merge
from dockflow.operators.sequence import with_neighbour
from dockflow.plans.clock import resolve_now
from dockflow.sources import feed, tables

#: Digits of stored coordinates, 8 of them decimal places.  Cities at 100 degrees of longitude or more need 11.
COORDINATE_PRECISION = 10
STATION_COLUMNS = ("id", "name", "latitude", "longitude", "status_key", "postal_code",
                   "st_address_1", "st_address_2", "total_docks", "status", "altitude",
                   "location", "land_mark", "city", "is_test_station")
ATTRIBUTES = tuple(c for c in STATION_COLUMNS if c != "id")
READING_COLUMNS = ("snapshot_id", "position", "station_id", "available_bikes",
                   "available_docks", "last_communication_time", "station_status", "created_at")


def _snapshots(spark, base):
    return tables.read_table(spark, base, tables.FEED_SNAPSHOTS)


def read_station_feed(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct poll: valid or broken, its executionTime and station count."""
    p = feed.decoded_polls(_snapshots(spark, base))
    return p.select("snapshot_id", "fetched_at", "file_name", "valid",
                    F.when(F.col("valid"), F.col("execution_time")).alias("execution_time"), "station_count")


def json_documents(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct poll: is it JSON, does it hold a station list, the first
    station's name and the executionTime text."""
    polls = _snapshots(spark, base)
    p = feed.decoded_polls(polls)
    # Apart from the decoding, as a document may be JSON without being an object.
    json = tables.once_per_key(polls.select("snapshot_id", J.is_json(F.col("data")).alias("is_json")), "snapshot_id")
    return p.join(json, "snapshot_id").select(
        "snapshot_id", "is_json", F.col("valid").alias("has_station_list"),
        J.text_at(J.record(F.col("first_station"), ["stationName"]), "stationName").alias("first_station_name"),
        "execution_time")


def reencoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Each decodable poll re-encoded as JSON text (nulls kept), next to the
    landed text; used to check the round trip."""
    p = tables.once_per_key(_snapshots(spark, base), "snapshot_id")
    p = p.select("snapshot_id", "data", J.reencode(F.col("data")).alias("reencoded"))
    return p.where(F.col("reencoded").isNotNull())


def _once(elements: DataFrame) -> DataFrame:
    return tables.once_per_key(elements, "snapshot_id", "position")


def explode_station_list(spark: SparkSession, base: str) -> DataFrame:
    """Every element of every valid poll, test stations included."""
    e = feed.station_elements(_snapshots(spark, base))
    return _once(e.select("snapshot_id", F.col("position").cast("int").alias("position"), "fetched_at",
                          feed.element_station_id().alias("station_id"),
                          J.text_at(F.col("e"), "stationName").alias("station_name"),
                          J.boolean_at(F.col("e"), "testStation").alias("is_test_station")))


def project_stations(spark: SparkSession, base: str) -> DataFrame:
    """Every element mapped to the station dimension's columns, unjudged;
    coordinates keep 12 places."""
    e = feed.station_elements(_snapshots(spark, base))
    # element_attributes follows the feed's field order, which is this
    # projection's column order.
    return _once(e.select("snapshot_id", F.col("position").cast("int").alias("position"),
                          feed.element_station_id().alias("id"), *feed.element_attributes()))


def project_docks(spark: SparkSession, base: str) -> DataFrame:
    """Every element's five reading fields; counts stay 64-bit so that
    out-of-range values remain visible."""
    e = feed.station_elements(_snapshots(spark, base))
    v = F.col("e")
    return _once(e.select("snapshot_id", F.col("position").cast("int").alias("position"),
                          feed.element_station_id().alias("station_id"),
                          J.integer_at(v, "availableBikes", "bigint").alias("available_bikes"),
                          J.integer_at(v, "availableDocks", "bigint").alias("available_docks"),
                          J.text_at(v, "lastCommunicationTime").alias("last_communication_time"),
                          J.text_at(v, "statusValue").alias("station_status")))


def enforce_schema(spark: SparkSession, base: str) -> DataFrame:
    """Every element with the first schema test it fails (id, coordinates,
    counts, length), else NULL."""
    e = feed.station_elements(_snapshots(spark, base))
    return _once(e.select("snapshot_id", F.col("position").cast("int").alias("position"),
                          feed.reject_reason().alias("reason")))


def feed_readings(snapshots: DataFrame):
    """Readings of the polls and the elements rejected from them.

    Returns (readings, rejected).  Readings: one per element with an
    integer station id and counts that fit 32 bits, created_at = the poll's
    fetched_at.  Rejected: snapshot_id, position, reason.
    """
    e = feed.station_elements(snapshots)
    v = F.col("e")
    sid = feed.element_station_id()
    bad = feed.bad_counts()
    rows = e.select(
        "snapshot_id", F.col("position").cast("int").alias("position"), sid.alias("station_id"),
        J.integer_at(v, "availableBikes", "int").alias("available_bikes"),
        J.integer_at(v, "availableDocks", "int").alias("available_docks"),
        J.text_at(v, "lastCommunicationTime").alias("last_communication_time"),
        J.text_at(v, "statusValue").alias("station_status"),
        F.col("fetched_at").alias("created_at"),
        F.when(sid.isNull(), F.lit("id")).when(bad, F.lit("counts")).alias("_reason"))
    rows = _once(rows)
    good = rows.where(F.col("_reason").isNull()).drop("_reason")
    rejected = rows.where(F.col("_reason").isNotNull()).select(
        "snapshot_id", "position", F.col("_reason").alias("reason"))
    return good, rejected


def ingest_station_feed(spark: SparkSession, base: str) -> DataFrame:
    """One reading per listed station of every valid poll."""
    return feed_readings(_snapshots(spark, base))[0].select(*READING_COLUMNS)


def archive_rows(snapshots: DataFrame) -> DataFrame:
    """Archive rows: each distinct poll with its original text and UTC date."""
    s = tables.once_per_key(snapshots, "snapshot_id")
    return s.select("snapshot_id", "fetched_at", "data",
                    T.utc_date(F.col("fetched_at")).alias("archive_date"))


def archive_rows_with_names(snapshots: DataFrame) -> DataFrame:
    """Archive rows plus the landing file name, kept so that a landing
    folder scanned again recognises files it has already archived."""
    s = tables.once_per_key(snapshots, "snapshot_id")
    return s.select("snapshot_id", "fetched_at", "file_name", "data",
                    T.utc_date(F.col("fetched_at")).alias("archive_date"))


def archive_raw(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct poll once, text unchanged, with its archive date."""
    return archive_rows(_snapshots(spark, base))


def latest_snapshot_id(spark: SparkSession, base: str) -> DataFrame:
    """The highest archived poll id and the number of distinct polls."""
    s = _snapshots(spark, base)
    return s.agg(F.max("snapshot_id").alias("max_snapshot_id"),
                 F.count_distinct("snapshot_id").alias("snapshot_count"))


def id_plan(readings: DataFrame, stored_max_id) -> DataFrame:
    """Give new readings ids above ``stored_max_id`` without a global sort
    (see :func:`dockflow.operators.merge.assign_ids`)."""
    stats = readings.agg(F.min("snapshot_id").alias("g0"),
                         F.max("position").alias("pmax")).first()
    if stats is None or stats["g0"] is None:
        return readings.withColumn("id", F.lit(None).cast("long"))
    base_id = int(stored_max_id or 0)
    return merge.assign_ids(readings, base_id, "snapshot_id", "position",
                            int(stats["g0"]), int(stats["pmax"]) + 1)


def append_with_ids(spark: SparkSession, base: str) -> DataFrame:
    """New reading ids for every element with an integer station id."""
    e = feed.station_elements(_snapshots(spark, base))
    rows = e.where(feed.element_station_id().isNotNull()).select(
        "snapshot_id", F.col("position").cast("int").alias("position"),
        F.col("fetched_at").alias("ingested_at"))
    rows = _once(rows)
    stored = tables.read_table(spark, base, tables.DOCK_READINGS).agg(F.max("id")).first()[0]
    out = id_plan(rows, stored)
    return out.select("snapshot_id", "position", "id", "ingested_at")


def judged_stations(snapshots: DataFrame, precision: int = COORDINATE_PRECISION):
    """The elements whose attributes can be stored, and the rejected ones.

    Elements with coordinates that don't fit ``precision`` digits with 8 places
    (by default those of magnitude 100 or more), or names
    over 255 characters, are rejected.  Returns (accepted, rejected); accepted
    elements hold id, fetched_at, snapshot_id, position and the 14 attributes,
    once per copy of their poll.
    """
    e = feed.station_elements(snapshots)
    e = e.withColumn("id", feed.element_station_id()).where(F.col("id").isNotNull())
    reason = F.when(feed.bad_coordinates("e", precision), F.lit("coordinates")).when(feed.long_name(), F.lit("length"))
    e = e.withColumn("_reason", reason)
    rejected = e.where(F.col("_reason").isNotNull()).select(
        "snapshot_id", F.col("position").cast("int").alias("position"), "id",
        F.col("_reason").alias("reason"))
    rejected = _once(rejected)
    ok = e.where(F.col("_reason").isNull())
    attrs = feed.element_attributes(coordinate_precision=precision, coordinate_scale=8)
    return ok.select("id", "fetched_at", "snapshot_id", "position", *attrs), rejected


def station_updates(snapshots: DataFrame, precision: int = COORDINATE_PRECISION):
    """Per station id the winning element's 14 attributes, and the rejected
    elements.  Updates carry first_seen and last_seen of the accepted elements."""
    # Copies of an element cannot change a maximum, so they need no collapsing.
    ok, rejected = judged_stations(snapshots, precision)
    best = ok.groupBy("id").agg(
        F.max(F.struct("fetched_at", "snapshot_id", "position",
                       *[F.col(c) for c in ATTRIBUTES])).alias("w"),
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"))
    updates = best.select("id", *[F.col(f"w.{c}").alias(c) for c in ATTRIBUTES],
                          "first_seen", "last_seen",
                          F.col("w.fetched_at").alias("source_fetched_at"),
                          F.col("w.snapshot_id").alias("source_snapshot_id"),
                          F.col("w.position").cast("int").alias("source_position"))
    return updates, rejected


SOURCE_COLUMNS = ("source_fetched_at", "source_snapshot_id", "source_position")


def merged_registry(registry: DataFrame, updates: DataFrame, now) -> DataFrame:
    """The station registry after the merge, with audit times.

    A registry that records the poll its values came from (the SOURCE_COLUMNS,
    as the warehouse keeps them) only takes updates from later polls, so a
    batch of older polls ingested late cannot roll a station back."""
    if not all(c in registry.columns for c in SOURCE_COLUMNS):
        return merge.upsert(registry, updates.select(*STATION_COLUMNS), "id", ATTRIBUTES,
                            now=T.instant(now), created_col="created_at", updated_col="updated_at")
    src = F.struct(*[F.col(c) for c in SOURCE_COLUMNS])
    stored = registry.select(F.col("id").alias("_id"), src.alias("_old"))
    u = updates.join(stored, updates["id"] == stored["_id"], "left")
    u = u.where(F.col("_old").isNull() | F.col("_old.source_fetched_at").isNull() | (src > F.col("_old")))
    u = u.select(*STATION_COLUMNS, *SOURCE_COLUMNS)
    return merge.upsert(registry, u, "id", (*ATTRIBUTES, *SOURCE_COLUMNS), now=T.instant(now),
                        created_col="created_at", updated_col="updated_at", compare_columns=ATTRIBUTES)


def with_coordinate_precision(df: DataFrame, precision: int) -> DataFrame:
    """``df`` with latitude and longitude of ``precision`` digits, 8 of them decimal places."""
    return df.withColumns({c: F.col(c).cast(f"decimal({precision},8)") for c in ("latitude", "longitude")})


def upsert_stations(spark: SparkSession, base: str, precision: int = COORDINATE_PRECISION) -> DataFrame:
    """Registry after merging all polls: new ids inserted, known ids
    overwritten (NULLs included), nothing deleted.  Stations whose coordinates
    don't fit ``precision`` digits with 8 places are left out."""
    registry = with_coordinate_precision(tables.read_table(spark, base, tables.STATION_REGISTRY), precision)
    updates, _ = station_updates(_snapshots(spark, base), precision)
    merged = merge.upsert(registry.select(*STATION_COLUMNS), updates.select(*STATION_COLUMNS),
                          "id", ATTRIBUTES)
    return merged.select(*STATION_COLUMNS)


def audit_timestamps(spark: SparkSession, base: str, now=None) -> DataFrame:
    """created_at and updated_at of every station after the merge at ``now``
    (default: the latest poll's fetch time)."""
    now = resolve_now(spark, base, now, tables.FEED_SNAPSHOTS, "fetched_at")
    registry = tables.read_table(spark, base, tables.STATION_REGISTRY)
    updates, _ = station_updates(_snapshots(spark, base))
    return merged_registry(registry, updates, now).select("id", "created_at", "updated_at")


def replay_feed_archive(spark: SparkSession, base: str) -> DataFrame:
    """The station dimension rebuilt from nothing by replaying every poll."""
    updates, _ = station_updates(_snapshots(spark, base))
    return updates.select("id", "name", "latitude", "longitude", "status", "total_docks",
                          "is_test_station", "first_seen", "last_seen")


def station_history(spark: SparkSession, base: str) -> DataFrame:
    """Every state each station has had, with the time it held.

    A new state begins with each poll whose attributes differ from the
    station's poll before; a poll that lacks the station ends nothing.  The
    current state has no valid_to.
    """
    accepted, _ = judged_stations(_snapshots(spark, base))
    state = F.struct(*ATTRIBUTES)
    seen = accepted.groupBy("id", "fetched_at").agg(
        F.max(F.struct("snapshot_id", "position", state.alias("state"))).alias("w"))
    seen = with_neighbour(seen.select("id", F.col("fetched_at").alias("valid_from"), "w.state"),
                          "id", "valid_from", ["state"], "before")
    versions = seen.where(~F.col("before.state").eqNullSafe(F.col("state"))).select("id", "valid_from", "state")
    versions = with_neighbour(versions, "id", "valid_from", ["valid_from"], "next", after=True)
    return versions.select("id", "valid_from", F.col("next.valid_from").alias("valid_to"), "state.*")
