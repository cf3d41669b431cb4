"""Streams equal their batch counterparts: over many micro-batches with
late readings crossing batches, and across a stop and restart."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from dockflow.sources import tables
from dockflow.streaming.common import run_to_end

DIMENSIONS = (tables.STATION_REGISTRY, tables.STATION_PLACES, tables.WEATHER_HOURS,
              tables.AVAILABILITY, tables.FEED_SNAPSHOTS)


def _split_copy(spark, source, parts, only=None):
    """A copy of ``source`` whose readings are spread over ``parts`` files in
    a mixed order, so late readings land in later files."""
    base = tempfile.mkdtemp(prefix="dockflow-stream-")
    for name in DIMENSIONS:
        tables.read_table(spark, source, name).write.parquet(tables.table_path(base, name))
    r = tables.read_table(spark, source, tables.DOCK_READINGS)
    r = r.withColumn("_part", F.pmod(F.xxhash64("id"), F.lit(parts)))
    for p in range(parts) if only is None else only:
        r.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(
            tables.table_path(base, tables.DOCK_READINGS))
    return base


def test_landing_stream_ingests_each_file_once(spark, small, tmp_path):
    import json
    from dockflow.plans import warehouse as WH
    from dockflow.streaming.feed import start_landing_stream
    wh = tempfile.mkdtemp(prefix="dockflow-land-wh-")
    WH.import_tables(spark, small, wh)
    landing = tmp_path / "landing"
    landing.mkdir()

    # Made-up feed files landed by a poller.
    def land(i, bikes):
        doc = {"executionTime": f"poll {i}", "stationBeanList": [
            {"id": 900001, "stationName": "Test Dock", "latitude": 40.7, "longitude": -73.9,
             "availableBikes": bikes, "availableDocks": 10 - bikes, "statusValue": "In Service"}]}
        (landing / f"stations-{i}.json").write_text(json.dumps(doc))

    def readings_of_test_dock():
        r = spark.read.parquet(tables.table_path(wh, tables.DOCK_READINGS))
        return sorted(x.available_bikes for x in r.where("station_id = 900001").collect())

    land(1, 3)
    land(2, 4)
    ck = str(tmp_path / "ck")
    run_to_end(start_landing_stream(spark, str(landing), wh, ck))
    assert readings_of_test_dock() == [3, 4]
    land(3, 5)
    run_to_end(start_landing_stream(spark, str(landing), wh, ck))
    assert readings_of_test_dock() == [3, 4, 5]
    # A fresh checkpoint rescans every file; archived files are skipped.
    run_to_end(start_landing_stream(spark, str(landing), wh, str(tmp_path / "ck2")))
    assert readings_of_test_dock() == [3, 4, 5]
    reg = spark.read.parquet(tables.table_path(wh, tables.STATION_REGISTRY)).where("id = 900001").collect()
    assert len(reg) == 1 and reg[0].name == "Test Dock"
