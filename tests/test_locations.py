"""Geocoder and location queries against their SQL statements, and the
place-resolution rules on hand-made replies."""

import json

import pytest
from pyspark.sql import functions as F

from dockflow.functions import geocode as G
from dockflow.plans import locations

CASES = {
    "read_geocodes": locations.read_geocodes,
    "flatten_components": locations.flatten_components,
    "component_has_type": locations.component_has_type,
    "first_component": locations.first_component,
    "second_neighborhood": locations.second_neighborhood,
    "location_fallbacks": locations.location_fallbacks,
    "enrich_station_locations": locations.enrich_station_locations,
    "anti_join_unlocated": locations.anti_join_unlocated,
    "count_locations": locations.count_locations,
    "geocode_request_keys": locations.geocode_request_keys,
    "lookup_keys": locations.lookup_keys,
}


def _reply(*results):
    return json.dumps({"status": "OK", "results": [{"address_components": r} for r in results]})


def _c(name, *types, long_name=None):
    return {"short_name": name, "long_name": long_name or name, "types": list(types)}


# Invented geocoder replies covering each resolution rule.
GOLDEN = [
    (_reply([_c("A", "neighborhood"), _c("A", "neighborhood"), _c("B", "neighborhood"),
             _c("C", "neighborhood"), _c("M", "sublocality"), _c("10019", "postal_code"),
             _c("10020", "postal_code")]),
     ("10019", "A", "B", "M")),
    (_reply([_c("Hudson County", "administrative_area_level_2"),
             _c("NJ", "administrative_area_level_1", long_name="New Jersey"),
             _c("07302", "postal_code")]),
     ("07302", "Hudson County", None, "New Jersey")),
    (_reply([_c("", "neighborhood"), _c("0", "neighborhood"), _c("A", "neighborhood"),
             _c("a", "neighborhood")]),
     (None, "A", "a", None)),
    (_reply([_c("X", "neighborhood", "sublocality")]), (None, "X", None, "X")),
    (json.dumps({"status": "ZERO_RESULTS", "results": []}), (None, None, None, None)),
    (json.dumps({"results": [{"address_components": None},
                             {"address_components": [_c("Z", "neighborhood")]}]}),
     (None, "Z", None, None)),
]


def test_place_rules(spark):
    df = spark.createDataFrame([(i, body) for i, (body, _) in enumerate(GOLDEN)], "i int, body string")
    parts = G.place_parts(G.components(G.component_lists(G.document(F.col("body"))["results"])))
    got = {r.i: (r.zip, r.hood_1, r.hood_2, r.borough)
           for r in df.select("i", *[parts[k].alias(k) for k in ("zip", "hood_1", "hood_2", "borough")]).collect()}
    for i, (_, want) in enumerate(GOLDEN):
        assert got[i] == want, (i, got[i], want)


def test_latest_decodable_reply_without_results_gives_empty_place(spark):
    # Made-up registry, places and replies: station 1 is unlocated and its
    # latest reply is valid JSON without a results list; station 2 only has
    # a truncated reply, so it stays unlocated.
    registry = spark.createDataFrame([(1, 40.7, -73.9), (2, 40.8, -73.8)],
                                     "id long, latitude double, longitude double")
    places = spark.createDataFrame([], "id long, station_id long")
    replies = spark.createDataFrame([
        (1, 1, "2026-01-01 00:00:00", _reply([_c("10001", "postal_code")])),
        (2, 1, "2026-01-02 00:00:00", json.dumps({"status": "OVER_QUERY_LIMIT"})),
        (3, 2, "2026-01-02 00:00:00", '{"results": [{"address_compo'),
    ], "reply_id long, station_id long, fetched_at string, body string").withColumn(
        "fetched_at", F.to_timestamp("fetched_at"))
    rows = locations.new_locations(registry, places, replies).collect()
    assert [(r.station_id, r.zip, r.hood_1, r.hood_2, r.borough) for r in rows] == [(1, None, None, None, None)]
