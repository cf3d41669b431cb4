"""Nearest stations, trips between neighbourhoods, usual levels and empty spells: against SQL
and by the laws the results keep."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dockflow.plans import network, patterns, weather
from dockflow.sources import tables
from helpers import assert_same

CASES = {
    "nearest_stations": network.nearest_stations,
    "availability_quantiles": patterns.availability_quantiles,
    "empty_spell_survival": patterns.empty_spell_survival,
    "weather_to_refetch": weather.weather_to_refetch,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_matches_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    assert_same(CASES[name](spark, base), base, name)


def plain_distance(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    h = math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2
    return round(2 * network.EARTH_RADIUS * math.asin(min(1, math.sqrt(h))))


def test_nearest_points_anywhere_on_earth(spark):
    rng = random.Random(4)
    points = [(40.7 + rng.gauss(0, 0.02), -74 + rng.gauss(0, 0.02)) for _ in range(150)]  # a dense city
    points += [(40.7, -74.0)] * 20  # more at one place than neighbours are asked for
    points += [(90.0, 10.0), (89.99, -170.0), (-90.0, 0.0), (0.0, 179.999), (0.0, -179.999), (51.5, 0.1), (0.0, 0.0)]
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "id long, latitude double, longitude double")
    wanted = {(i, n, j, d) for i, p in enumerate(points) for n, (d, j) in enumerate(
        sorted((plain_distance(p, q), j) for j, q in enumerate(points) if i != j)[:3], 1)}
    assert set(map(tuple, network.nearest_points(df, 3).collect())) == wanted
    assert network.nearest_points(df.where("id in (3, 175)"), 3).count() == 2
    assert network.nearest_points(df.limit(0), 3).collect() == []


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_trips_add_up(spark, request, folder):
    base = request.getfixturevalue(folder)
    rows = network.neighborhood_flows(spark, base).collect()
    assert rows and all(r.trips >= 0 for r in rows)
    hoods = spark.read.parquet(f"{base}/station_places.parquet").groupBy("station_id").agg(F.min_by("hood_1", "id").alias("hood"))
    located = spark.read.parquet(f"{base}/station_registry.parquet").where("latitude is not null and longitude is not null")
    centred = hoods.join(located, hoods["station_id"] == located["id"]).select("hood").distinct()
    changes = network.station_changes(tables.read_table(spark, base, tables.KIOSK_READINGS))
    totals = changes.join(hoods, "station_id").join(centred, "hood").groupBy("hour", "hood").agg(
        F.sum("bikes_taken").alias("taken"), F.sum("bikes_returned").alias("returned")).collect()
    taken, returned, out, back = (defaultdict(float) for _ in range(4))
    for r in totals:
        taken[r.hour] += r.taken
        returned[r.hour] += r.returned
    for r in rows:
        out[r.hour, r.from_hood] += r.trips
        back[r.hour, r.to_hood] += r.trips
    for r in totals:
        if taken[r.hour] and returned[r.hour]:
            assert out[r.hour, r.hood] == pytest.approx(r.taken, rel=1e-9)
            assert back[r.hour, r.hood] == pytest.approx(r.returned * taken[r.hour] / returned[r.hour], rel=1e-9)


def test_quantiles_of_a_span_come_from_stored_summaries(spark, small, tmp_path):
    out = str(tmp_path / "daily_counts.parquet")
    patterns.write_daily_counts(spark, small, out)
    days = [r.day for r in spark.read.parquet(out).select("day").distinct().orderBy("day").collect()]
    stored = patterns.quantiles_of(spark.read.parquet(out), days[1], days[-2])
    local = F.to_date(F.from_utc_timestamp(F.col("created_at").cast("timestamp"), "America/New_York"))
    readings = tables.read_table(spark, small, tables.KIOSK_READINGS).where(local.between(days[1], days[-2]))
    direct = patterns.quantiles_of(patterns.daily_counts(readings))
    found = sorted(map(tuple, stored.collect()), key=str)
    assert found and found == sorted(map(tuple, direct.collect()), key=str)


def test_unfinished_spells_count_while_seen(spark):
    # Made-up station: empty for 10 minutes, then for 20, then from minute 50 to the end at 65.
    bikes = {0: 2, 5: 0, 15: 1, 20: 0, 40: 3, 50: 0, 65: 0}
    rows = [(m, 1, b, m * 60) for m, b in bikes.items()] + [(90, 2, 0, 0), (91, 2, 4, 600)]
    readings = spark.createDataFrame(rows, "id long, station_id long, available_bikes int, t long").withColumn("created_at", F.timestamp_seconds("t"))
    assert sorted(map(tuple, patterns.empty_spells(readings).collect())) == [(1, 10, True), (1, 15, False), (1, 20, True)]
