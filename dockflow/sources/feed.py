"""Landed station-feed polls.

A poll is one JSON document ``{"executionTime": ..., "stationBeanList":
[...]}`` kept with its snapshot id, fetch time and landing file name.  A
document is valid when it is one JSON value holding a ``stationBeanList``
array; anything else is quarantined whole.

Documents are decoded in the task that reads them and never shuffled: copies
of a poll are collapsed on the fields taken from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions import payload as J
from dockflow.operators import merge
from dockflow.sources import tables

# Feed element field -> (dimension column, Spark type).
STATION_FIELDS = (
    ("stationName", "name", "string"),
    ("totalDocks", "total_docks", "int"),
    ("latitude", "latitude", "decimal"),
    ("longitude", "longitude", "decimal"),
    ("statusValue", "status", "string"),
    ("statusKey", "status_key", "int"),
    ("stAddress1", "st_address_1", "string"),
    ("stAddress2", "st_address_2", "string"),
    ("city", "city", "string"),
    ("postalCode", "postal_code", "string"),
    ("location", "location", "string"),
    ("altitude", "altitude", "string"),
    ("landMark", "land_mark", "string"),
    ("testStation", "is_test_station", "boolean"),
)

ELEMENT_FIELDS = ("id", *[field for field, _, _ in STATION_FIELDS], "availableBikes", "availableDocks",
                  "lastCommunicationTime")

# Text fields whose stored column holds at most 255 characters.
TEXT_FIELDS = ("stationName", "statusValue", "stAddress1", "stAddress2", "city", "postalCode",
               "location", "altitude", "landMark", "lastCommunicationTime")
MAX_TEXT = 255


def read_landed_feed(spark: SparkSession, path: str) -> DataFrame:
    """Scan a landing folder of raw feed files (one JSON document per file).

    Columns: file_name, fetched_at (the file's modification time), data.
    Archived polls are already stored as rows of ``feed_snapshots``.
    """
    df = spark.read.text(path, wholetext=True)
    return df.select(F.col("_metadata.file_path").alias("file_name"),
                     F.col("_metadata.file_modification_time").alias("fetched_at"),
                     F.col("value").alias("data"))


def register_polls(landed: DataFrame, archive: DataFrame | None) -> DataFrame:
    """Give landed poll files snapshot ids above every archived id.

    Files already archived (same file name) keep their archived id, so a
    landing folder can be scanned again without creating new polls.  New
    files are numbered in (fetched_at, file_name) order; only the file names
    and times are sorted, never the documents, and the documents are joined
    back by name.
    """
    names = landed.select("file_name", "fetched_at").distinct()
    base = 0
    if archive is not None:
        known = archive.select("file_name", "snapshot_id").distinct()
        names = names.join(known.select("file_name"), "file_name", "left_anti")
        base = archive.agg(F.max("snapshot_id")).first()[0] or 0
    numbered = merge.number_rows(names, "snapshot_id", base, ["fetched_at", "file_name"])
    new = landed.join(numbered.select("file_name", "snapshot_id"), "file_name", "inner")
    return new.select("snapshot_id", "fetched_at", "file_name", "data")


def decoded_polls(snapshots: DataFrame) -> DataFrame:
    """One row per distinct poll: snapshot_id, fetched_at, file_name, valid,
    execution_time, station_count and first_station (its JSON text)."""
    doc = _document(F.col("data"))
    s = snapshots.select("snapshot_id", "fetched_at", "file_name", doc.alias("doc"))
    stations = F.col("doc.stationBeanList")
    s = s.select("snapshot_id", "fetched_at", "file_name", stations.isNotNull().alias("valid"),
                 F.col("doc.executionTime").alias("execution_time"),
                 F.when(stations.isNotNull(), F.size(stations)).cast("int").alias("station_count"),
                 F.get(stations, 0).alias("first_station"))
    return tables.once_per_key(s, "snapshot_id")


def _document(data):
    return J.document(data, "executionTime:string,stationBeanList:array<string>")


def poll_elements(snapshots: DataFrame) -> DataFrame:
    """All that the ingest takes from polls, to be stored and used instead of them:
    the columns of :func:`station_elements` and ``valid``.  A poll that is not
    valid has one row without an element."""
    stations = F.transform(_document(F.col("data"))["stationBeanList"], lambda s: F.struct(
        F.lit(True).alias("valid"), J.record(s, ELEMENT_FIELDS).alias("e")))
    broken = F.array(F.struct(F.lit(False).alias("valid"), J.record(F.lit(None).cast("string"), ELEMENT_FIELDS).alias("e")))
    e = snapshots.select("snapshot_id", "fetched_at", F.posexplode_outer(F.coalesce(stations, broken)).alias("position", "one"))
    return e.where(F.col("position").isNotNull()).select("snapshot_id", "fetched_at", "position", "one.valid", "one.e")


def station_elements(snapshots: DataFrame) -> DataFrame:
    """The elements of each valid poll: snapshot_id, fetched_at, position
    (0-based) and the element ``e`` (its fields as texts).

    Copies of a poll give copies of its elements; collapse them on
    (snapshot_id, position) once the needed fields are chosen.  ``snapshots``
    may also be the result of :func:`poll_elements`.
    """
    if "e" in snapshots.columns:
        return snapshots.where("valid").drop("valid")
    stations = F.transform(_document(F.col("data"))["stationBeanList"], lambda s: J.record(s, ELEMENT_FIELDS))
    # The outer form keeps Spark from testing the list, and so parsing it, beforehand.
    e = snapshots.select("snapshot_id", "fetched_at", F.posexplode_outer(stations).alias("position", "e"))
    return e.where(F.col("position").isNotNull())


def element_station_id(e="e"):
    return J.integer_at(F.col(e), "id", "bigint")


def element_attributes(e="e", coordinate_scale: int = 12, coordinate_precision: int = 20):
    """The 14 dimension attributes of an element as Columns, in order."""
    out = []
    for field, column, kind in STATION_FIELDS:
        path = f"{field}"
        if kind == "string":
            c = J.text_at(F.col(e), field)
        elif kind == "int":
            c = J.integer_at(F.col(e), field, "int")
        elif kind == "boolean":
            c = J.boolean_at(F.col(e), field)
        else:
            c = J.decimal_at(F.col(e), field, coordinate_precision, coordinate_scale)
        out.append(c.alias(column))
    return out


def bad_coordinates(e="e", precision: int = 10):
    """Whether a coordinate doesn't fit ``precision`` digits, 8 of them decimal places."""
    v, limit = F.col(e), 10 ** (precision - 8)
    return (J.rounded_magnitude_at_least(v, "latitude", 8, limit)
            | J.rounded_magnitude_at_least(v, "longitude", 8, limit))


def bad_counts(e="e"):
    v = F.col(e)
    return J.present_but_not_int(v, "availableBikes") | J.present_but_not_int(v, "availableDocks")


def long_text(e="e"):
    v = F.col(e)
    tests = [F.coalesce(F.length(J.text_at(v, f"{f}")) > MAX_TEXT, F.lit(False))
             for f in TEXT_FIELDS]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def long_name(e="e"):
    return F.coalesce(F.length(J.text_at(F.col(e), "stationName")) > MAX_TEXT, F.lit(False))


def reject_reason(e="e"):
    """First failing schema test of an element, else NULL."""
    return (F.when(element_station_id(e).isNull(), F.lit("id"))
            .when(bad_coordinates(e), F.lit("coordinates"))
            .when(bad_counts(e), F.lit("counts"))
            .when(long_text(e), F.lit("length")))
