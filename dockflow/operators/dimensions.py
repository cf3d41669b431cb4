"""Dimension lookups shared by the jobs: a station's place and the weather
of a zip and hour.

The dimensions are joined without broadcast hints.  Spark broadcasts a side
when its estimated size is under ``spark.sql.autoBroadcastJoinThreshold``,
and adaptive execution converts a shuffle join to a broadcast at run time
when the measured side is small; otherwise the join stays a shuffle join,
with skewed partitions split.  A dimension that outgrows memory therefore
changes the plan instead of failing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions.time import hour_start

WEATHER_MEASURES = ("precip_intensity", "temperature", "humidity", "wind_speed",
                    "wind_gust", "cloud_cover")


def first_place(places: DataFrame) -> DataFrame:
    """Each station's place row with the lowest place id (a station located
    twice still has one place).  Columns: station_id, place_id, zip, hood_1,
    hood_2, borough."""
    best = places.groupBy("station_id").agg(
        F.min(F.struct(F.col("id").alias("place_id"), "zip", "hood_1", "hood_2",
                       "borough")).alias("p"))
    return best.select("station_id", "p.place_id", "p.zip", "p.hood_1", "p.hood_2",
                       "p.borough")


def with_place(df: DataFrame, places: DataFrame) -> DataFrame:
    """Left-join each row's station place: zip, borough, hood = hood_1."""
    p = first_place(places).select("station_id", "zip", "borough",
                                   F.col("hood_1").alias("hood"))
    return df.join(p, "station_id", "left")


def with_hour_weather(df: DataFrame, weather: DataFrame, ts_col: str,
                      columns: dict) -> DataFrame:
    """Left-join the weather row of the same zip whose timestamp is the
    start of the UTC hour of ``ts_col``.  Same hour only; a NULL zip never
    matches.  ``columns`` maps weather column -> output name."""
    w = weather.select(F.col("zip").alias("_wzip"), F.col("timestamp").alias("_wts"),
                       *[F.col(src).alias(dst) for src, dst in columns.items()])
    out = df.withColumn("_hour", hour_start(F.col(ts_col)))
    out = out.join(w, (out["zip"] == w["_wzip"]) & (out["_hour"] == w["_wts"]), "left")
    return out.drop("_wzip", "_wts", "_hour")


AVAILABILITY_WEATHER = {"summary": "weather_summary",
                        **{m: m for m in WEATHER_MEASURES},
                        "status": "weather_status"}
