"""Reading and availability queries against their SQL statements, on the
small scale and on the odd tables (nulls, repeated rows, repeated keys)."""

import pytest
from pyspark.sql import functions as F

from dockflow.plans import readings
from dockflow.sources import tables
from helpers import assert_same


LAST_HOUR_LO = "(SELECT floor(epoch(max(created_at)) / 3600) * 3600 - 3600 FROM dock_readings)"
LAST_HOUR_HI = "(SELECT floor(epoch(max(created_at)) / 3600) * 3600 FROM dock_readings)"


def _stored_hours(spark, base, count=3):
    rows = spark.read.parquet(f"{base}/availability_15m.parquet").select(
        F.unix_seconds("time_interval").alias("s")).distinct().collect()
    hours = sorted({r.s - r.s % 3600 for r in rows})
    return hours[len(hours) // 2: len(hours) // 2 + count]


def test_scan_table_date_range(spark, small):
    sql = ("SELECT id, station_id, created_at FROM dock_readings "
           "WHERE CAST(timezone('UTC', created_at) AS DATE) BETWEEN DATE '2026-10-27' AND DATE '2026-10-29'")
    n = assert_same(readings.scan_table(spark, small, "2026-10-27", "2026-10-29"), small, "scan_table", sql)
    assert n > 0


@pytest.fixture
def many_readings(spark, tmp_path, monkeypatch):
    """2,000 made-up readings of five stations, each stored twice; a task may hold about 100 ids."""
    monkeypatch.setattr(tables, "READINGS_PER_TASK", 200)
    r = spark.range(2000).select("id", (F.col("id") % 5).alias("station_id"), F.timestamp_seconds("id").alias("created_at"))
    r.union(r).write.parquet(tables.table_path(str(tmp_path), tables.DOCK_READINGS))
    spark.range(4).selectExpr("id", "concat('S', id) AS name", "40.5BD AS latitude", "-74BD AS longitude").write.parquet(
        tables.table_path(str(tmp_path), tables.STATION_REGISTRY))
    return str(tmp_path)


def most_per_task(df):
    return max(r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect())


def test_a_task_drops_repeats_among_few_ids(spark, many_readings):
    once = tables.once_per_reading(tables.read_table(spark, many_readings, tables.DOCK_READINGS))
    assert sorted(r.id for r in once.collect()) == list(range(2000))
    assert most_per_task(once) < 200


def test_known_stations_among_few_ids(spark, many_readings):
    known = readings.filter_known_station(spark, many_readings)
    assert sorted(r.id for r in known.collect()) == list(range(2000))
    assert most_per_task(known) < 200


def test_stations_join_among_few_ids(spark, many_readings):
    joined = readings.join_stations(spark, many_readings)
    assert sorted((r.id, r.name) for r in joined.collect()) == [(i, f"S{i % 5}") for i in range(2000) if i % 5 < 4]
    assert most_per_task(joined) < 200
