"""Stations in relation to each other: the closest ones, and trips between
neighbourhoods."""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.functions import time as T
from dockflow.operators import dimensions
from dockflow.plans.demand import station_changes
from dockflow.session import checkpoint_dir
from dockflow.sources import tables

EARTH_RADIUS = 6_371_000
#: Side of the smallest search cells in metres, and how much larger those of each further round are.
CELL, GROWTH = 64, 4
#: Relative error at which the sums of estimated trips count as met, and rounds of adjustment at most.
TOLERANCE, ROUNDS = 1e-12, 10_000


def distance_m(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance in metres between points in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    h = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon)
    return 2 * EARTH_RADIUS * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def nearest_points(points: DataFrame, neighbours: int) -> DataFrame:
    """The closest other points of each point (id, latitude, longitude as doubles).

    Space is cut into cubes.  Each round compares places with the points in the 27 cubes
    around them; places that have enough points within one cube's side are done, and the
    others go on with larger cubes.  As few lonely places are left where cubes are
    large, the pairs stay in proportion to the points.  Of points at one place only the
    lowest ids can be neighbours, however many there are.
    """
    checkpoint_dir(points.sparkSession)
    wanted = neighbours + 1  # a place's own points are among its closest
    place = ["latitude", "longitude"]
    rank = F.row_number().over(Window.partitionBy(*place).orderBy("id"))
    lat, lon = F.radians("latitude"), F.radians("longitude")
    cubes = [EARTH_RADIUS * c for c in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]
    near = points.withColumn("n", rank).where(F.col("n") <= wanted).select(
        F.col("id").alias("near_id"), *(F.col(c).alias(f"near_{c}") for c in place), F.array(*cubes).alias("at"), "n").checkpoint()
    left = near.where("n = 1").select(*(F.col(f"near_{c}").alias(c) for c in place), "at")
    found, side, last = None, CELL, False
    while not last:
        last = side > 2 * EARTH_RADIUS  # every cube now touches all others
        cell = lambda i: F.floor(F.element_at("at", i + 1) / side)
        around = left
        for i in range(3):
            around = around.withColumn(f"c{i}", F.explode(F.array(*(cell(i) + step for step in (-1, 0, 1)))))
        pairs = around.drop("at").join(near.select("near_id", "near_latitude", "near_longitude", *(cell(i).alias(f"c{i}") for i in range(3))),
                                       ["c0", "c1", "c2"])
        pairs = pairs.select(*place, "near_id", F.round(distance_m(*map(F.col, (*place, "near_latitude", "near_longitude"))))
                             .cast("long").alias("distance_m"))
        if not last:  # a metre less, so that rounding can't hide a closer point further out
            pairs = pairs.where(F.col("distance_m") < side - 1)
        order = Window.partitionBy(*place).orderBy("distance_m", "near_id")
        closest = pairs.withColumn("n", F.row_number().over(order)).where(F.col("n") <= wanted).checkpoint()
        done = closest.groupBy(*place).count().where(F.lit(last) | (F.col("count") == wanted)).select(*place)
        closest = closest.join(done, place)
        found = closest if found is None else found.union(closest)
        left = left.join(done, place, "left_anti").checkpoint()
        last, side = last or left.isEmpty(), side * GROWTH
    others = points.join(found.drop("n"), place).where("id != near_id")
    order = Window.partitionBy("id").orderBy("distance_m", "near_id")
    return (others.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
            .select("id", "rank", "near_id", "distance_m"))


def _located(registry: DataFrame) -> DataFrame:
    points = registry.select("id", F.col("latitude").cast("double"), F.col("longitude").cast("double"))
    return points.where("latitude between -90 and 90 and longitude is not null")


def nearest_stations(spark: SparkSession, base: str, neighbours: int = 5) -> DataFrame:
    """The closest other stations of each station, where riders can go when it is empty or full.

    Equal distances (in whole metres) rank by id.  Stations without usable coordinates are left out.
    """
    found = nearest_points(_located(tables.read_table(spark, base, tables.STATION_REGISTRY)), neighbours)
    return found.select(F.col("id").alias("station_id"), "rank", F.col("near_id").alias("neighbour_id"), "distance_m")


def neighborhood_flows(spark: SparkSession, base: str, reach_m: float = 2000) -> DataFrame:
    """Likely trips between neighbourhoods per hour, from the bikes taken and returned there.

    Trips are not recorded.  The estimate starts from a share that falls with distance,
    1 / (1 + metres / ``reach_m``)^2, and is scaled by row and by column until each
    neighbourhood's trips add up to its bikes taken and, as more bikes may be taken than
    returned in an hour, to its share of the bikes returned.
    """
    places = dimensions.first_place(tables.read_table(spark, base, tables.STATION_PLACES))
    hoods = places.select("station_id", F.col("hood_1").alias("hood")).where("hood is not null")
    centres = (_located(tables.read_table(spark, base, tables.STATION_REGISTRY)).withColumnRenamed("id", "station_id")
               .join(hoods, "station_id").groupBy("hood").agg(F.avg("latitude").alias("lat"), F.avg("longitude").alias("lon")))
    changes = station_changes(tables.read_table(spark, base, tables.KIOSK_READINGS)).join(hoods, "station_id")
    totals = changes.groupBy("hour", "hood").agg(F.sum("bikes_taken").alias("taken"), F.sum("bikes_returned").alias("returned"))
    return (totals.join(centres, "hood").withColumn("hour", F.unix_seconds("hour")).groupBy("hour")
            .applyInPandas(partial(_trips, reach_m=reach_m), "hour long, from_hood string, to_hood string, trips double")
            .withColumn("hour", F.timestamp_seconds("hour")))


def _trips(hour: pd.DataFrame, reach_m: float) -> pd.DataFrame:
    """Trips of one hour between all its neighbourhoods."""
    start, end = hour[hour["taken"] > 0], hour[hour["returned"] > 0]
    taken, returned = (x.to_numpy(float) for x in (start["taken"], end["returned"]))
    a, b = (np.radians(x[["lat", "lon"]].to_numpy(float)) for x in (start, end))
    h = (np.sin((a[:, None, 0] - b[None, :, 0]) / 2) ** 2
         + np.cos(a[:, None, 0]) * np.cos(b[None, :, 0]) * np.sin((a[:, None, 1] - b[None, :, 1]) / 2) ** 2)
    trips = (1 + 2 * EARTH_RADIUS * np.arcsin(np.sqrt(np.minimum(h, 1))) / reach_m) ** -2.0
    if trips.size:
        returned = returned * (taken.sum() / returned.sum())
        for _ in range(ROUNDS):
            trips *= (returned / trips.sum(axis=0))[None, :]
            sums = trips.sum(axis=1)
            trips *= (taken / sums)[:, None]
            if np.abs(sums / taken - 1).max() < TOLERANCE:
                break
    return pd.DataFrame({"hour": hour["hour"].iloc[0], "from_hood": np.repeat(start["hood"].to_numpy(object), len(end)),
                         "to_hood": np.tile(end["hood"].to_numpy(object), len(start)), "trips": trips.ravel()})
