"""Weather jobs: which zips to fetch and from where, reading landed replies,
storing hourly weather per zip (observed or predicted), and correcting
availability rows that still carry a forecast.

Weather is keyed by (zip, instant): the two 01:00 hours of the fall-back
night are two rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions import time as T
from dockflow.functions.text import coordinate_key, status_class
from dockflow.operators import merge
from dockflow.operators.dimensions import WEATHER_MEASURES, first_place
from dockflow.plans.clock import resolve_now
from dockflow.sources import tables
from dockflow.sources import weather as W

WEATHER_COLUMNS = ("zip", "timestamp", "summary", "icon", *W.MEASURE_COLUMNS, "status")
WEATHER_VALUES = tuple(c for c in WEATHER_COLUMNS if c not in ("zip", "timestamp"))


def _replies(spark, base):
    return tables.read_table(spark, base, tables.WEATHER_REPLIES)


def _once(elements: DataFrame) -> DataFrame:
    return tables.once_per_key(elements, "reply_id", "position")


def read_weather(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct reply: valid or not, hour count, first and last time."""
    r = W.decoded_replies(_replies(spark, base))
    times = F.filter("times", lambda t: t.isNotNull())
    return r.select("reply_id", "zip", "fetched_at", "valid",
                    F.when(F.col("valid"), F.size("times")).cast("int").alias("hour_count"),
                    F.array_min(times).alias("first_time"),
                    F.array_max(times).alias("last_time"))


def explode_hourly_weather(spark: SparkSession, base: str) -> DataFrame:
    """Every hourly element with its reply's zip, time, labels and the
    eleven measures to 12 places."""
    e = W.hourly_elements(_replies(spark, base))
    return _once(e.select("reply_id", F.col("position").cast("int").alias("position"), "zip", "fetched_at",
                          W.element_time().alias("time"),
                          F.col("h.summary").alias("summary"),
                          F.col("h.icon").alias("icon"),
                          *[W.measure_exact(f).alias(c) for f, c in W.MEASURES]))


def epoch_to_local(spark: SparkSession, base: str, tz: str = T.CITY_ZONE) -> DataFrame:
    """Every hourly element's time as an instant and as local text in ``tz``."""
    e = W.hourly_elements(_replies(spark, base))
    t = W.element_time()
    return _once(e.select("reply_id", F.col("position").cast("int").alias("position"), t.alias("time"),
                          F.timestamp_seconds(t).alias("instant"),
                          T.epoch_to_local_text(t, tz).alias("local_text")))


def fixed_scale(spark: SparkSession, base: str) -> DataFrame:
    """Every hourly element's measures at the stored 2 places, and whether
    all of them fit."""
    e = W.hourly_elements(_replies(spark, base))
    cols = [W.stored_measure(f).alias(c) for f, c in W.MEASURES]
    fits = F.lit(True)
    for _, c in W.MEASURES:
        fits = fits & F.col(c).isNotNull()
    measures = _once(e.select("reply_id", F.col("position").cast("int").alias("position"), *cols))
    return measures.withColumn("fits", fits)


def weather_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Replies that cannot be decoded and hourly elements that cannot be
    stored, each with its first failure."""
    r = W.decoded_replies(_replies(spark, base))
    docs = r.where(~F.col("valid")).select("reply_id", "zip", F.lit(None).cast("int").alias("position"),
                                           F.lit("document").alias("reason"))
    e = W.hourly_elements(_replies(spark, base))
    elems = e.select("reply_id", "zip", F.col("position").cast("int").alias("position"),
                     W.reject_reason().alias("reason")).where(F.col("reason").isNotNull())
    return docs.unionByName(_once(elems))


def days_ago_epoch(spark: SparkSession, base: str, days_ago: int = 0) -> DataFrame:
    """Request time in epoch seconds, ``days_ago`` days before each fetch."""
    r = tables.once_per_key(_replies(spark, base).select("reply_id", "fetched_at"), "reply_id")
    return r.select("reply_id", "fetched_at",
                    T.days_ago_epoch(F.col("fetched_at"), days_ago).alias("request_epoch"))


def weather_candidates(replies: DataFrame) -> DataFrame:
    """Every storable hourly element of all valid replies, with the stored
    columns and the fetch it came from; status is relative to the fetch."""
    e = W.hourly_elements(replies).where(W.reject_reason().isNull())
    t = F.timestamp_seconds(W.element_time())
    return e.select("zip", t.alias("timestamp"), "fetched_at", "reply_id", "position",
                    F.col("h.summary").alias("summary"),
                    F.col("h.icon").alias("icon"),
                    *[W.stored_measure(f).alias(col) for f, col in W.MEASURES],
                    T.weather_label(t, F.col("fetched_at")).alias("status"))


def weather_updates(replies: DataFrame) -> DataFrame:
    """Per (zip, timestamp) the winning hourly element of all valid replies:
    latest fetched_at, then higher reply_id, then later position.  Elements
    that cannot be stored are left out."""
    c = weather_candidates(replies)
    best = c.groupBy("zip", "timestamp").agg(
        F.max(F.struct("fetched_at", "reply_id", "position",
                       *[F.col(x) for x in WEATHER_VALUES])).alias("w"))
    return best.select("zip", "timestamp", *[F.col(f"w.{x}").alias(x) for x in WEATHER_VALUES])


def weather_forecast_error(spark: SparkSession, base: str) -> DataFrame:
    """How far the last forecast of each zip and hour was from the weather
    observed later (forecast minus observed), from the replies of days that
    were asked for more than once."""
    c = weather_candidates(tables.read_table(spark, base, tables.WEATHER_REFETCHES))
    reading = F.struct("fetched_at", "reply_id", "position", *W.MEASURE_COLUMNS)
    both = c.groupBy("zip", "timestamp").agg(
        F.max(F.when(F.col("status") == "predicted", reading)).alias("f"),
        F.max(F.when(F.col("status") == "observed", reading)).alias("o"))
    errors = [(F.col(f"f.{m}") - F.col(f"o.{m}")).alias(f"{m}_error") for m in W.MEASURE_COLUMNS]
    return both.where("f IS NOT NULL AND o IS NOT NULL").select(
        "zip", "timestamp", F.col("f.fetched_at").alias("forecast_at"), F.col("o.fetched_at").alias("observed_at"),
        *errors)


def ingest_weather(spark: SparkSession, base: str) -> DataFrame:
    """Hourly weather rows the ingest upserts, one per (zip, timestamp)."""
    return weather_updates(_replies(spark, base)).select(*WEATHER_COLUMNS)


def merged_weather(stored: DataFrame, updates: DataFrame, now: Column | None = None) -> DataFrame:
    """The weather table after the upsert: update keys take all 14 values,
    whatever the old status; other stored rows stay."""
    if now is None:
        return merge.upsert(stored.select(*WEATHER_COLUMNS), updates, ["zip", "timestamp"],
                            WEATHER_VALUES)
    return merge.upsert(stored, updates, ["zip", "timestamp"], WEATHER_VALUES, now=now,
                        created_col="created_at", updated_col="updated_at")


def upsert_weather(spark: SparkSession, base: str) -> DataFrame:
    """The whole weather table after merging every landed reply."""
    stored = tables.read_table(spark, base, tables.WEATHER_HOURS)
    merged = merged_weather(stored, weather_updates(_replies(spark, base)))
    return merged.select(*WEATHER_COLUMNS)


def weather_status(spark: SparkSession, base: str, now=None) -> DataFrame:
    """Each stored weather hour labelled observed or predicted at ``now``
    (default: the table's latest update time)."""
    now = resolve_now(spark, base, now, tables.WEATHER_HOURS, "updated_at")
    w = tables.read_table(spark, base, tables.WEATHER_HOURS)
    return w.select("zip", "timestamp", T.weather_label(F.col("timestamp"), T.instant(now)).alias("label"))


def distinct_zips(spark: SparkSession, base: str) -> DataFrame:
    """Zips stations are located in (NULL as its own row), with station counts."""
    p = tables.read_table(spark, base, tables.STATION_PLACES)
    return p.groupBy("zip").agg(F.count_distinct("station_id").alias("station_count"))


def zip_samples(places: DataFrame) -> DataFrame:
    """Per non-NULL zip the station of its lowest place id."""
    p = places.where(F.col("zip").isNotNull())
    best = p.groupBy("zip").agg(F.min(F.struct("id", "station_id")).alias("s"))
    return best.select("zip", F.col("s.station_id").alias("station_id"), F.col("s.id").alias("place_id"))


def sample_station_per_zip(spark: SparkSession, base: str) -> DataFrame:
    """One representative station per zip: the earliest located one."""
    return zip_samples(tables.read_table(spark, base, tables.STATION_PLACES))


def join_zip_coordinates(spark: SparkSession, base: str) -> DataFrame:
    """Each zip's sample station with its registered coordinates."""
    s = zip_samples(tables.read_table(spark, base, tables.STATION_PLACES))
    reg = tables.read_table(spark, base, tables.STATION_REGISTRY).select(
        F.col("id").alias("station_id"), "latitude", "longitude")
    return s.join(reg, "station_id", "inner").select("zip", "station_id", "latitude", "longitude")


def weather_request_keys(spark: SparkSession, base: str, now=None, days_ago: int = 0) -> DataFrame:
    """One 'lat,lon,epoch' weather request per located zip, for the day
    ``days_ago`` days before ``now`` (default: the registry's latest
    update time)."""
    now = resolve_now(spark, base, now, tables.STATION_REGISTRY, "updated_at")
    z = join_zip_coordinates(spark, base).where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    epoch = T.days_ago_epoch(T.instant(now), days_ago)
    return z.select("zip", "station_id",
                    coordinate_key(F.col("latitude"), F.col("longitude"), epoch).alias("request_key"))


def weather_to_refetch(spark: SparkSession, base: str, now=None, tz: str = T.CITY_ZONE) -> DataFrame:
    """Zips and local days whose weather must be requested again, with the hours that are
    missing and those that are still forecasts.

    A zip needs the hours in which one of its stations has a reading and that began more
    than an hour before ``now`` (default: the latest reading), as later ones can't be observed yet.
    """
    now = resolve_now(spark, base, now, tables.DOCK_READINGS, "created_at")
    zips = first_place(tables.read_table(spark, base, tables.STATION_PLACES)).select("station_id", "zip").where("zip is not null")
    # One row per station and hour before the join, however often a station reports.
    hours = tables.read_table(spark, base, tables.DOCK_READINGS).select("station_id", T.hour_start(F.col("created_at")).alias("timestamp"))
    hours = hours.where(T.weather_label(F.col("timestamp"), T.instant(now)) == "observed").distinct()
    stored = tables.read_table(spark, base, tables.WEATHER_HOURS).select("zip", "timestamp", "status", F.lit(True).alias("stored"))
    needed = hours.join(zips, "station_id").select("zip", "timestamp").distinct().join(stored, ["zip", "timestamp"], "left")
    missing, forecast = F.col("stored").isNull(), status_class(F.col("status")) == "predicted"
    return (needed.where(missing | forecast).groupBy("zip", T.local_parts(F.col("timestamp"), tz)["local_date"].alias("day"))
            .agg(F.count(F.when(missing, 1)).alias("missing_count"), F.count(F.when(forecast, 1)).alias("forecast_count")))


# ---- forecast corrections on the availability table ----

def _availability_now(spark, base, now):
    return resolve_now(spark, base, now, tables.AVAILABILITY, "updated_at")


def stale_forecasts(availability: DataFrame, now) -> DataFrame:
    """Rows still carrying forecast weather for intervals before ``now``."""
    a = availability.where((F.col("time_interval") < T.instant(now)) & F.col("weather_status").isNotNull())
    return a.where(status_class(F.col("weather_status")) == F.lit("predicted"))


def filter_stale_forecasts(spark: SparkSession, base: str, now=None) -> DataFrame:
    now = _availability_now(spark, base, now)
    a = tables.read_table(spark, base, tables.AVAILABILITY)
    return stale_forecasts(a, now).select("station_id", "time_interval", "zip", "weather_status",
                                          "temperature")


def weather_pairs(availability: DataFrame, weather: DataFrame, match: str = "date") -> DataFrame:
    """Pair availability rows with weather rows of their zip: under 'date'
    the row at the start of the interval's UTC hour, under 'day_of_month'
    every row with the same UTC day of month and hour of day.  Weather
    columns are prefixed ``w_``."""
    w = weather.select(*[F.col(c).alias(f"w_{c}") for c in weather.columns])
    a = availability.where(F.col("zip").isNotNull())
    if match == "date":
        a = a.withColumn("_k", T.hour_start(F.col("time_interval")))
        cond = (a["zip"] == w["w_zip"]) & (a["_k"] == w["w_timestamp"])
    elif match == "day_of_month":
        wall_a = T.utc_wall_clock(F.unix_seconds(F.col("time_interval")))
        wall_w = T.utc_wall_clock(F.unix_seconds(F.col("w_timestamp")))
        a = a.withColumn("_d", F.dayofmonth(wall_a)).withColumn("_h", F.hour(wall_a))
        w = w.withColumn("_wd", F.dayofmonth(wall_w)).withColumn("_wh", F.hour(wall_w))
        cond = (a["zip"] == w["w_zip"]) & (a["_d"] == w["_wd"]) & (a["_h"] == w["_wh"])
    else:
        raise ValueError("match must be 'date' or 'day_of_month'")
    j = a.join(w, cond, "inner")
    return j.drop(*[c for c in ("_k", "_d", "_h", "_wd", "_wh") if c in j.columns])


def differs(a_status: Column, a_temp: Column, w_status: Column, w_temp: Column) -> Column:
    """Status (case and trailing blanks ignored) or temperature differ; a
    comparison involving NULL is not a difference."""
    s = status_class(a_status) != status_class(w_status)
    t = a_temp != w_temp
    return F.coalesce(s, F.lit(False)) | F.coalesce(t, F.lit(False))


def join_weather_revisions(spark: SparkSession, base: str, match: str = "date") -> DataFrame:
    a = tables.read_table(spark, base, tables.AVAILABILITY)
    w = tables.read_table(spark, base, tables.WEATHER_HOURS)
    p = weather_pairs(a, w, match)
    return p.select("station_id", "time_interval", F.col("w_timestamp").alias("weather_timestamp"),
                    F.col("weather_status").alias("old_status"), F.col("w_status").alias("new_status"),
                    F.col("temperature").alias("old_temperature"),
                    F.col("w_temperature").alias("new_temperature"))


def filter_changed_weather(spark: SparkSession, base: str, now=None) -> DataFrame:
    now = _availability_now(spark, base, now)
    a = stale_forecasts(tables.read_table(spark, base, tables.AVAILABILITY), now)
    p = weather_pairs(a, tables.read_table(spark, base, tables.WEATHER_HOURS), "date")
    p = p.where(differs(F.col("weather_status"), F.col("temperature"), F.col("w_status"),
                        F.col("w_temperature")))
    return p.select("station_id", "time_interval", F.col("weather_status").alias("old_status"),
                    F.col("w_status").alias("new_status"), F.col("temperature").alias("old_temperature"),
                    F.col("w_temperature").alias("new_temperature"))


CORRECTED = {"weather_summary": "w_summary", **{m: f"w_{m}" for m in WEATHER_MEASURES},
             "weather_status": "w_status"}


def weather_corrections(availability: DataFrame, weather: DataFrame, now,
                        match: str = "date") -> DataFrame:
    """New weather values for stale forecast rows whose stored weather now
    differs; under 'day_of_month' the latest qualifying weather row wins."""
    a = stale_forecasts(availability, now)
    p = weather_pairs(a, weather, match)
    p = p.where(differs(F.col("weather_status"), F.col("temperature"), F.col("w_status"),
                        F.col("w_temperature")))
    vals = [F.col(src).alias(dst) for dst, src in CORRECTED.items()]
    if match == "date":
        # Weather is unique per (zip, hour), so a row has at most one partner
        # and no aggregation (and no shuffle) is needed.
        return p.select("station_id", "time_interval", *vals)
    best = p.groupBy("station_id", "time_interval").agg(
        F.max(F.struct(F.col("w_timestamp").alias("ts"), *vals)).alias("w"))
    return best.select("station_id", "time_interval", *[F.col(f"w.{c}").alias(c) for c in CORRECTED])


def correct_weather(spark: SparkSession, base: str, now=None, match: str = "date") -> DataFrame:
    """Rows whose stale forecast is replaced, with their new weather."""
    now = _availability_now(spark, base, now)
    return weather_corrections(tables.read_table(spark, base, tables.AVAILABILITY),
                               tables.read_table(spark, base, tables.WEATHER_HOURS), now, match)


UPDATE_FROM_JOIN_COLUMNS = ("station_id", "time_interval", "station_name", "station_status", "zip",
                            "available_bikes", "available_docks", "weather_summary",
                            "precip_intensity", "temperature", "humidity", "wind_speed",
                            "wind_gust", "cloud_cover", "weather_status")


def corrected_availability(availability: DataFrame, corrections: DataFrame,
                           now: Column | None = None) -> DataFrame:
    """The availability table with corrections applied in place (no inserts);
    updated_at moves on corrected rows only."""
    upd = "updated_at" if "updated_at" in availability.columns and now is not None else None
    return merge.update_only(availability, corrections, ["station_id", "time_interval"],
                             list(CORRECTED), now=now, updated_col=upd)


def update_from_join(spark: SparkSession, base: str, now=None) -> DataFrame:
    """The whole availability table after applying the corrections."""
    now = _availability_now(spark, base, now)
    a = tables.read_table(spark, base, tables.AVAILABILITY)
    fixes = weather_corrections(a, tables.read_table(spark, base, tables.WEATHER_HOURS), now)
    return corrected_availability(a, fixes).select(*UPDATE_FROM_JOIN_COLUMNS)
