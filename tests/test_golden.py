"""Hand-derived cases for the edge semantics: the rollup's open hour bounds
and status groups, upserts, weather corrections and stored types.  All rows
are made up for the test."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from dockflow.operators import merge
from dockflow.plans import feed as FD
from dockflow.plans import weather as WE

UTC = dt.timezone.utc


def ts(h, m, s=0, day=7, month=5):
    return dt.datetime(2019, month, day, h, m, s, tzinfo=UTC)


def same(a, b):
    """Equal instants (collected timestamps are naive local times)."""
    return a.timestamp() == b.timestamp()


READINGS = "id long, station_id long, available_bikes int, available_docks int, " \
           "last_communication_time string, station_status string, created_at timestamp"


def test_hourly_rebuild_keeps_name_and_takes_new_values(spark):
    cols = "station_id long, time_interval timestamp, station_name string, latitude double, " \
           "temperature double, created_at timestamp, updated_at timestamp"
    old = spark.createDataFrame([(1, ts(10, 15), "Old Name", 40.1, 60.0, ts(11, 1), ts(11, 1)),
                                 (2, ts(10, 15), "Other", 40.2, 61.0, ts(11, 1), ts(11, 1))], cols)
    upd = spark.createDataFrame([(1, ts(10, 15), "New Name", 40.9, None)],
                                "station_id long, time_interval timestamp, station_name string, "
                                "latitude double, temperature double")
    now = F.lit(ts(12, 0)).cast("timestamp")
    keys = ["station_id", "time_interval"]
    merged = merge.upsert(old, upd, keys, ["latitude", "temperature"], keep_columns=("station_name",),
                          now=now, created_col="created_at", updated_col="updated_at")
    got = {r.station_id: r for r in merged.collect()}
    assert got[1].station_name == "Old Name" and got[1].latitude == 40.9
    assert got[1].temperature is None and same(got[1].updated_at, ts(12, 0))
    assert same(got[1].created_at, ts(11, 1))
    assert got[2].latitude == 40.2 and same(got[2].updated_at, ts(11, 1))
    again = merge.upsert(merged, upd, keys, ["latitude", "temperature"], keep_columns=("station_name",),
                         now=F.lit(ts(13, 0)).cast("timestamp"), created_col="created_at",
                         updated_col="updated_at")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def _poll(sid, fetched, stations):
    return (sid, fetched, f"feed/{sid}.json", json.dumps({"executionTime": "x", "stationBeanList": stations}))


def _station(i, name, lon=-73.9, **kw):
    base = {"id": i, "stationName": name, "latitude": 40.7, "longitude": lon, "availableBikes": 1,
            "availableDocks": 2, "statusValue": "In Service", "testStation": False}
    base.update(kw)
    return base


def test_station_upsert_rename_missing_and_rejects(spark):
    polls = spark.createDataFrame([
        _poll(1, ts(9, 0), [_station(1, "First"), _station(2, "Kept")]),
        _poll(2, ts(10, 0), [_station(1, "Renamed"), _station(3, "Far", lon=-122.4),
                             _station(4, "x" * 300)]),
    ], "snapshot_id long, fetched_at timestamp, file_name string, data string")
    updates, rejected = FD.station_updates(polls)
    got = {r.id: r.name for r in updates.collect()}
    assert got == {1: "Renamed", 2: "Kept"}
    assert {(r.id, r.reason) for r in rejected.collect()} == {(3, "coordinates"), (4, "length")}


def test_weather_types_and_rejects(spark):
    hours = [{"time": 1557237600, "summary": "Drizzle's end", "icon": "rain", "precipIntensity": 0.0041,
              **{k: 1.0 for k in ("temperature", "apparentTemperature", "dewPoint", "humidity", "windSpeed",
                                  "windGust", "cloudCover", "uvIndex", "visibility", "ozone")}},
             {"time": 1557241200, "summary": "No ozone", "icon": "rain", "precipIntensity": 0.1,
              **{k: 1.0 for k in ("temperature", "apparentTemperature", "dewPoint", "humidity", "windSpeed",
                                  "windGust", "cloudCover", "uvIndex", "visibility")}}]
    replies = spark.createDataFrame([(1, "10001", ts(16, 0), json.dumps({"hourly": {"data": hours}}))],
                                    "reply_id long, zip string, fetched_at timestamp, body string")
    rows = WE.weather_updates(replies).collect()
    assert len(rows) == 1
    assert rows[0].precip_intensity == Decimal("0.00") and rows[0].summary == "Drizzle's end"
    assert rows[0].status == "observed"


def _availability(spark, rows):
    return spark.createDataFrame(rows, "station_id long, time_interval timestamp, zip string, "
                                       "weather_status string, temperature double, weather_summary string, "
                                       "precip_intensity double, humidity double, wind_speed double, "
                                       "wind_gust double, cloud_cover double")


def _weather(spark, rows):
    return spark.createDataFrame(rows, "zip string, timestamp timestamp, status string, temperature double, "
                                       "summary string, precip_intensity double, humidity double, "
                                       "wind_speed double, wind_gust double, cloud_cover double")


def test_weather_correction_cases(spark):
    now = ts(12, 0)
    a = _availability(spark, [
        (1, ts(10, 15), "z1", "predicted", 60.0, "s", 0.0, 0.5, 1.0, 1.0, 0.1),
        (2, ts(10, 15), "z2", "predicted", 60.0, "s", 0.0, 0.5, 1.0, 1.0, 0.1),
        (3, ts(10, 15), "z3", "predicted", 60.0, "s", 0.0, 0.5, 1.0, 1.0, 0.1),
        (4, ts(10, 15), "z4", "observed", 60.0, "s", 0.0, 0.5, 1.0, 1.0, 0.1),
        (5, ts(12, 0), "z5", "predicted", 60.0, "s", 0.0, 0.5, 1.0, 1.0, 0.1),
        (6, ts(10, 15), "z6", "predicted", 60.0, "s", 0.0, 0.5, 1.0, 1.0, 0.1),
        (7, ts(10, 15), None, "predicted", 60.0, "s", 0.0, 0.5, 1.0, 1.0, 0.1),
    ])
    w = _weather(spark, [
        ("z1", ts(10, 0), "observed", 60.0, "s", 0.0, 0.5, 1.0, 1.0, 0.1),
        ("z2", ts(10, 0), "predicted", 62.0, "s", 0.0, 0.5, 1.0, 1.0, 0.1),
        ("z3", ts(10, 0), "predicted", 60.0, "s", 0.0, 0.5, 9.0, 1.0, 0.1),
        ("z4", ts(10, 0), "observed", 65.0, "s", 0.0, 0.5, 1.0, 1.0, 0.1),
        ("z5", ts(12, 0), "observed", 65.0, "s", 0.0, 0.5, 1.0, 1.0, 0.1),
        ("z6", ts(10, 0, month=4), "observed", 40.0, "s", 0.0, 0.5, 1.0, 1.0, 0.1),
    ])
    fixed = {r.station_id: r for r in WE.weather_corrections(a, w, now).collect()}
    assert set(fixed) == {1, 2}
    assert fixed[1].weather_status == "observed" and fixed[2].temperature == 62.0
    literal = {r.station_id for r in WE.weather_corrections(a, w, now, "day_of_month").collect()}
    assert literal == {1, 2, 6}
