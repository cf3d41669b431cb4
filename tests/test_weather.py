"""Weather queries against their SQL statements, the fall-back night, the
observed/predicted boundary and the day-of-month correction mode."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dockflow.functions import time as T
from dockflow.plans import weather

CASES = {
    "read_weather": weather.read_weather,
    "explode_hourly_weather": weather.explode_hourly_weather,
    "epoch_to_local": weather.epoch_to_local,
    "fixed_scale": weather.fixed_scale,
    "weather_rejects": weather.weather_rejects,
    "days_ago_epoch": weather.days_ago_epoch,
    "ingest_weather": weather.ingest_weather,
    "upsert_weather": weather.upsert_weather,
    "weather_status": weather.weather_status,
    "distinct_zips": weather.distinct_zips,
    "sample_station_per_zip": weather.sample_station_per_zip,
    "join_zip_coordinates": weather.join_zip_coordinates,
    "weather_request_keys": weather.weather_request_keys,
    "filter_stale_forecasts": weather.filter_stale_forecasts,
    "join_weather_revisions": weather.join_weather_revisions,
    "filter_changed_weather": weather.filter_changed_weather,
    "correct_weather": weather.correct_weather,
    "update_from_join": weather.update_from_join,
}


def test_fall_back_hours_and_labels(spark):
    # 12:00 New York on 2019-05-07 is 16:00 UTC.
    now = dt.datetime(2019, 5, 7, 16, 0, tzinfo=dt.timezone.utc)
    times = [1557237600, 1557241200, 1572757200, 1572760800]
    df = spark.createDataFrame([(t,) for t in times], "t long")
    rows = df.select("t", T.epoch_to_local_text(F.col("t")).alias("txt"),
                     T.weather_label(F.timestamp_seconds("t"), T.instant(now)).alias("label")).collect()
    got = {r.t: (r.txt, r.label) for r in rows}
    assert got[1557237600] == ("2019-05-07 10:00:00", "observed")
    assert got[1557241200] == ("2019-05-07 11:00:00", "predicted")
    assert got[1572757200] == ("2019-11-03 01:00:00", "predicted")
    assert got[1572760800] == ("2019-11-03 01:00:00", "predicted")


def test_day_of_month_mode_uses_another_month(spark):
    avail = spark.createDataFrame(
        [(1, dt.datetime(2019, 5, 7, 10, 15), "10001", "predicted", 60.0)],
        "station_id long, time_interval timestamp, zip string, weather_status string, temperature double"
    ).withColumn("temperature", F.col("temperature").cast("decimal(5,2)"))
    for c in ("weather_summary", "precip_intensity", "humidity", "wind_speed", "wind_gust", "cloud_cover"):
        avail = avail.withColumn(c, F.lit(None).cast("decimal(5,2)" if c != "weather_summary" else "string"))
    w = spark.createDataFrame([("10001", dt.datetime(2019, 4, 7, 10, 0), "observed", 40.0)],
                              "zip string, timestamp timestamp, status string, temperature double")
    w = w.withColumn("temperature", F.col("temperature").cast("decimal(5,2)"))
    for c in ("summary", "precip_intensity", "humidity", "wind_speed", "wind_gust", "cloud_cover"):
        w = w.withColumn(c, F.lit(None).cast("decimal(5,2)" if c != "summary" else "string"))
    now = dt.datetime(2019, 6, 1)
    assert weather.weather_corrections(avail, w, now, "date").count() == 0
    fixed = weather.weather_corrections(avail, w, now, "day_of_month").collect()
    assert len(fixed) == 1 and fixed[0].weather_status == "observed"


def test_days_ago_shifts_requests_by_whole_days(spark, small):
    now = dt.datetime(2026, 11, 2, 12, 0, tzinfo=dt.timezone.utc)
    today = {r.zip: r.request_key for r in weather.weather_request_keys(spark, small, now=now).collect()}
    before = {r.zip: r.request_key for r in weather.weather_request_keys(spark, small, now=now, days_ago=2).collect()}
    assert today and set(today) == set(before)
    for z, key in today.items():
        assert int(key.rsplit(",", 1)[1]) - int(before[z].rsplit(",", 1)[1]) == 2 * 86400
        assert key.rsplit(",", 1)[0] == before[z].rsplit(",", 1)[0]
    a = {r.reply_id: r.request_epoch for r in weather.days_ago_epoch(spark, small).collect()}
    b = {r.reply_id: r.request_epoch for r in weather.days_ago_epoch(spark, small, days_ago=3).collect()}
    assert a and all(a[k] - b[k] == 3 * 86400 for k in a)
