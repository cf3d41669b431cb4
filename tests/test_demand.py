"""Station use over time: against SQL, and by the laws the results keep."""

import pytest
from pyspark.sql import functions as F

from dockflow.operators.sequence import with_neighbour
from dockflow.plans import demand, feed, patterns, readings, weather


def test_neighbours_reach_over_days_without_rows(spark):
    days = [0.0, 1.0, 5.0, 5.5, 9.0]
    rows = spark.createDataFrame([(1, d) for d in days] + [(2, 3.0)], "k long, d double")
    rows = rows.withColumn("at", F.timestamp_seconds(F.col("d") * 86400))
    both = with_neighbour(with_neighbour(rows, "k", "at", ["d"], "a"), "k", "at", ["d"], "b", after=True)
    got = {(r.k, r.d): (r.a and r.a.d, r.b and r.b.d) for r in both.collect()}
    assert got == {(1, 0): (None, 1), (1, 1): (0, 5), (1, 5): (1, 5.5), (1, 5.5): (5, 9), (1, 9): (5.5, None),
                   (2, 3): (None, None)}


@pytest.fixture
def kiosks(spark, tmp_path):
    """Made-up readings of eight days: station 1 swings with the hour of the day, station 2 starts on the last day."""
    t = F.col("id") * 300
    tide = (10 + 8 * F.sin(t / 86400 * 6.283185)).cast("int")
    one = spark.range(8 * 288).select("id", F.lit(1).cast("long").alias("station_id"), tide.alias("available_bikes"),
                                      F.timestamp_seconds(t).alias("created_at"))
    two = one.where("id >= 8 * 288 - 20").withColumn("station_id", F.lit(2).cast("long"))
    readings = one.union(two.withColumn("id", F.col("id") + 10_000))

    def write(name, rows):
        rows.write.parquet(str(tmp_path / name / "kiosk_readings.parquet"))
        return str(tmp_path / name)
    return readings, write


def test_forecast_beats_the_last_known_count_and_ignores_later_readings(spark, kiosks):
    readings, write = kiosks
    rows = demand.forecast_bikes(spark, write("as_is", readings)).orderBy("station_id", "time_interval").collect()
    assert all(r.predicted_bikes >= 0 for r in rows) and {r.station_id for r in rows} == {1, 2}
    error = [abs(r.actual_bikes - r.predicted_bikes) for r in rows if r.station_id == 1]
    assert len(error) == 96 and sum(error) / 96 < 0.5  # the last known count is about 1.9 off

    last_hour = F.unix_seconds("created_at") >= 8 * 86400 - 900 - 3600
    changed = readings.withColumn("available_bikes", F.when(last_hour, 99).otherwise(F.col("available_bikes")))
    again = demand.forecast_bikes(spark, write("changed", changed)).orderBy("station_id", "time_interval").collect()
    assert [r.predicted_bikes for r in again] == [r.predicted_bikes for r in rows]


def test_forecast_without_readings(spark, kiosks):
    readings, write = kiosks
    assert demand.forecast_bikes(spark, write("none", readings.limit(0))).count() == 0


def test_one_odd_hour_is_listed_and_other_stations_do_not_matter(spark, kiosks):
    steady, write = kiosks
    at = 6 * 288 + 100
    jump = steady.withColumn("available_bikes", F.when((F.col("id") == at) & (F.col("station_id") == 1), 500).otherwise(F.col("available_bikes")))
    rows = patterns.unusual_demand(spark, write("jump", jump)).collect()
    assert {(r.station_id, r.kind) for r in rows} == {(1, "taken"), (1, "returned")} and len({r.hour for r in rows}) == 1
    assert all(abs(r.actual - r.usual) > 5 * r.spread and r.spread >= 1 for r in rows)
    alone = patterns.unusual_demand(spark, write("alone", jump.where("station_id = 1"))).collect()
    assert sorted(alone) == sorted(rows)


def test_gaps_between_weather_hours(spark):
    hours = [("a", 0), ("a", 1), ("a", 4), ("b", 2), ("b", 3), ("c", 0)]
    weather = spark.createDataFrame(hours, "zip string, h long").select(
        "zip", F.timestamp_seconds(F.col("h") * 3600).alias("timestamp"), F.lit("Clear").alias("summary"),
        *[F.col("h").alias(m) for m in ("precip_intensity", "temperature", "humidity", "wind_speed", "wind_gust", "cloud_cover")])
    gaps = readings.weather_gaps(weather).selectExpr("zip", "unix_seconds(hour) / 3600 as h", "before.humidity as a", "after.humidity as b")
    assert sorted(map(tuple, gaps.collect())) == [("a", 2, 1, 4), ("a", 3, 1, 4)]
