"""Station locations: which stations still need geocoding, the request keys,
reading geocoder replies, and turning them into place rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions import geocode as G
from dockflow.functions.text import coordinate_key
from dockflow.sources import geocodes, tables

PLACE_COLUMNS = ("zip", "hood_1", "hood_2", "borough")


def _replies(spark, base):
    return geocodes.decoded_replies(tables.read_table(spark, base, tables.GEOCODE_REPLIES))


def read_geocodes(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct reply: valid or not, status, result and component counts."""
    r = _replies(spark, base)
    valid = F.col("valid")
    return r.select("reply_id", "station_id", "fetched_at", "valid",
                    F.when(valid, F.col("status")).alias("status"),
                    F.when(valid, F.size("lists")).cast("int").alias("result_count"),
                    F.when(valid, F.size("components")).cast("int").alias("component_count"))


def flatten_components(spark: SparkSession, base: str) -> DataFrame:
    """Each valid reply's component short names in document order."""
    r = _replies(spark, base).where("valid")
    names = F.transform("components", lambda c: c["short_name"])
    return r.select("reply_id", "station_id", names.alias("short_names"),
                    F.size("components").cast("int").alias("component_count"))


def component_has_type(spark: SparkSession, base: str) -> DataFrame:
    """Every component of every valid reply with the five place-type tags."""
    r = _replies(spark, base).where("valid")
    res = r.select("reply_id", F.posexplode("lists").alias("result_index", "comps"))
    comp = res.select("reply_id", "result_index",
                      F.posexplode("comps").alias("component_index", "c"))
    c = F.col("c")
    return comp.select(
        "reply_id", F.col("result_index").cast("int").alias("result_index"),
        F.col("component_index").cast("int").alias("component_index"),
        G.has_type(c, G.POSTAL_CODE).alias("is_postal_code"),
        G.has_type(c, G.NEIGHBORHOOD).alias("is_neighborhood"),
        G.has_type(c, G.SUBLOCALITY).alias("is_sublocality"),
        G.has_type(c, G.COUNTY).alias("is_county"),
        G.has_type(c, G.STATE).alias("is_state"))


def first_component(spark: SparkSession, base: str) -> DataFrame:
    """First usable zip, neighbourhood, borough, county and state (long
    name) per valid reply, without fallbacks."""
    r = _replies(spark, base).where("valid")
    c = F.col("components")
    return r.select("reply_id",
                    G.first_name(c, G.POSTAL_CODE).alias("zip"),
                    G.first_name(c, G.NEIGHBORHOOD).alias("neighborhood"),
                    G.first_name(c, G.SUBLOCALITY).alias("borough"),
                    G.first_name(c, G.COUNTY).alias("county"),
                    G.first_name(c, G.STATE, "long_name").alias("state"))


def second_neighborhood(spark: SparkSession, base: str) -> DataFrame:
    """First and second distinct neighbourhood names per valid reply."""
    r = _replies(spark, base).where("valid")
    c = F.col("components")
    return r.select("reply_id", G.first_name(c, G.NEIGHBORHOOD).alias("hood_1"),
                    G.second_neighborhood(c).alias("hood_2"))


def location_fallbacks(spark: SparkSession, base: str) -> DataFrame:
    """The place a valid reply resolves to: zip, hood_1, hood_2, borough."""
    r = _replies(spark, base).where("valid")
    parts = G.place_parts(F.col("components"))
    return r.select("reply_id", "station_id", *[parts[k].alias(k) for k in PLACE_COLUMNS])


def unlocated_stations(registry: DataFrame, places: DataFrame) -> DataFrame:
    """Registered stations with no place row (an all-NULL row counts as
    located, so it is never retried)."""
    located = places.select("station_id").where(F.col("station_id").isNotNull())
    return registry.join(located, registry["id"] == located["station_id"], "left_anti")


def anti_join_unlocated(spark: SparkSession, base: str) -> DataFrame:
    """Registered stations that still need geocoding, with coordinates."""
    reg = tables.read_table(spark, base, tables.STATION_REGISTRY)
    places = tables.read_table(spark, base, tables.STATION_PLACES)
    return unlocated_stations(reg, places).select(F.col("id").alias("station_id"),
                                                  "latitude", "longitude")


def count_locations(spark: SparkSession, base: str) -> DataFrame:
    """Place rows per registered station, zero included."""
    reg = tables.read_table(spark, base, tables.STATION_REGISTRY).select(F.col("id").alias("station_id"))
    places = tables.read_table(spark, base, tables.STATION_PLACES)
    counts = places.groupBy("station_id").agg(F.count_distinct("id").alias("location_count"))
    return reg.join(counts, "station_id", "left").select(
        "station_id", F.coalesce("location_count", F.lit(0)).alias("location_count"))


def geocode_request_keys(spark: SparkSession, base: str) -> DataFrame:
    """Unlocated stations with the 'lat,lon' key to request them by."""
    u = anti_join_unlocated(spark, base)
    return u.select("station_id", coordinate_key(F.col("latitude"), F.col("longitude")).alias("request_key"))


def lookup_keys(spark: SparkSession, base: str) -> DataFrame:
    """Every registered station's 'lat,lon' geocoding key."""
    reg = tables.read_table(spark, base, tables.STATION_REGISTRY)
    return reg.select(F.col("id").alias("station_id"),
                      coordinate_key(F.col("latitude"), F.col("longitude")).alias("geocode_key"))


def new_locations(registry: DataFrame, places: DataFrame, replies: DataFrame) -> DataFrame:
    """Place parts for every unlocated station from its latest decodable
    reply (by fetched_at, then reply_id).  Stations without one get no row and
    stay unlocated for a later run."""
    todo = unlocated_stations(registry, places).select(F.col("id").alias("station_id"))
    # Any decodable reply counts; one without a results list resolves to an
    # all-NULL place, like an empty list.
    r = geocodes.decoded_replies(replies).where(F.col("is_json"))
    r = r.join(todo, "station_id", "left_semi")
    latest = r.groupBy("station_id").agg(
        F.max(F.struct("fetched_at", "reply_id", "components")).alias("w"))
    parts = G.place_parts(F.col("w.components"))
    return latest.select("station_id", *[parts[k].alias(k) for k in PLACE_COLUMNS])


def enrich_station_locations(spark: SparkSession, base: str) -> DataFrame:
    """Zip, neighbourhoods and borough for every station without a place row."""
    return new_locations(tables.read_table(spark, base, tables.STATION_REGISTRY),
                         tables.read_table(spark, base, tables.STATION_PLACES),
                         tables.read_table(spark, base, tables.GEOCODE_REPLIES))


def lookup_enrich(spark: SparkSession, base: str, fetch=None, rate_per_second: float = 50.0,
                  timeout: float = 10.0, partitions: int = 8) -> DataFrame:
    """Resolve the geocoding requests of every unlocated station.

    Stations already answered by a landed, parseable reply reuse it (the
    latest one); the rest are sent to ``fetch`` (by default no service is
    configured, so they land with an error and stay unlocated).  Returns
    station_id, request_key, source ('landed' or 'service'), body, error.
    """
    from dockflow.operators.lookup import lookup_enrich as resolve, unavailable_fetch
    requests = geocode_request_keys(spark, base)
    landed = geocodes.decoded_replies(tables.read_table(spark, base, tables.GEOCODE_REPLIES)).where("valid")
    latest = landed.groupBy("station_id").agg(F.max(F.struct("fetched_at", "reply_id", "body")).alias("w"))
    reused = requests.join(latest, "station_id", "inner").select(
        "station_id", "request_key", F.lit("landed").alias("source"), F.col("w.body").alias("body"),
        F.lit(None).cast("string").alias("error"))
    todo = requests.join(latest, "station_id", "left_anti")
    fetched = resolve(todo, fetch or unavailable_fetch, rate_per_second, timeout, partitions)
    asked = todo.join(fetched, "request_key", "left").select(
        "station_id", "request_key", F.lit("service").alias("source"), "body",
        F.when(F.col("request_key").isNull(), F.lit("no coordinates")).otherwise(F.col("error")).alias("error"))
    return reused.unionByName(asked)
