"""What is usual for a station: bikes and docks by hour of the day, how long it
stays empty, and the hours that were not usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.functions import time as T
from dockflow.operators.sequence import with_neighbour
from dockflow.plans.demand import one_per_instant, station_changes
from dockflow.sources import tables

COUNTS = {"bikes": "available_bikes", "docks": "available_docks"}
SHARES = (10, 50, 90)


def daily_counts(readings: DataFrame, tz: str = T.CITY_ZONE) -> DataFrame:
    """Summary of each station and local day: how many readings of each hour had each
    number of bikes and of docks.

    Summaries of any days add up, and their quantiles are exact.  A station has few
    different counts, so a summary is small however often it reports.
    Columns: station_id, day, hour_of_day, kind (bikes or docks), value, readings.
    Values that are missing or negative have NULL.
    """
    r = tables.once_per_reading(readings.select("id", "station_id", "created_at", *COUNTS.values()))
    local = T.local_parts(F.col("created_at"), tz)
    kinds = F.array(*(F.struct(F.lit(kind).alias("kind"), F.when(F.col(c) >= 0, F.col(c)).alias("value"))
                      for kind, c in COUNTS.items()))
    r = r.select("station_id", local["local_date"].alias("day"), local["local_hour"].alias("hour_of_day"), F.inline(kinds))
    return r.groupBy("station_id", "day", "hour_of_day", "kind", "value").agg(F.count("*").alias("readings"))


def quantiles_of(summaries: DataFrame, first_day=None, last_day=None) -> DataFrame:
    """Usual bikes and docks from daily summaries of a span of days, both ends included."""
    if first_day is not None:
        summaries = summaries.where(F.col("day") >= F.lit(first_day).cast("date"))
    if last_day is not None:
        summaries = summaries.where(F.col("day") <= F.lit(last_day).cast("date"))
    key = ["station_id", "is_weekend", "hour_of_day"]
    s = summaries.withColumn("is_weekend", F.weekday("day") >= 5)
    s = s.groupBy(*key, "kind", "value").agg(F.sum("readings").alias("readings"))
    group = Window.partitionBy(*key, "kind")
    known = F.when(F.col("value").isNotNull(), F.col("readings")).otherwise(0)
    s = s.withColumns({"upto": F.sum(known).over(group.orderBy("value")), "all": F.sum(known).over(group)})
    reached = lambda kind, share: F.min(F.when((F.col("kind") == kind) & (100 * F.col("upto") >= share * F.col("all")), F.col("value")))
    return s.groupBy(*key).agg(
        F.sum(F.when(F.col("kind") == "bikes", F.col("readings"))).alias("reading_count"),
        *(reached(kind, share).cast("int").alias(f"{kind}_p{share}") for kind in COUNTS for share in SHARES))


def availability_quantiles(spark: SparkSession, base: str, first_day=None, last_day=None) -> DataFrame:
    """Bikes and docks that a station has at least on 10, 50 and 90 % of readings, per hour of
    the day on weekdays and weekends."""
    return quantiles_of(daily_counts(tables.read_table(spark, base, tables.KIOSK_READINGS)), first_day, last_day)


def write_daily_counts(spark: SparkSession, base: str, out_path: str) -> None:
    """Write the summaries as a new table, from which ``quantiles_of`` answers any span."""
    counts = daily_counts(tables.read_table(spark, base, tables.KIOSK_READINGS))
    counts.hint("rebalance", F.col("day")).write.mode("errorifexists").partitionBy("day").parquet(out_path)


def empty_spells(readings: DataFrame) -> DataFrame:
    """Every spell without bikes: station_id, minutes, finished.

    A spell that is under way at a station's first reading has no known start and is left out.
    One that lasts to its last reading is unfinished.
    """
    r = one_per_instant(readings.where("available_bikes is not null"), "available_bikes")
    r = r.select("station_id", "created_at", (F.col("available_bikes") <= 0).alias("empty"))
    last = r.groupBy("station_id").agg(F.max("created_at").alias("last_at"))
    r = with_neighbour(r, "station_id", "created_at", ["empty"], "before")
    switches = r.where(F.col("empty") != F.col("before.empty")).select("station_id", "created_at", "empty")
    switches = with_neighbour(switches, "station_id", "created_at", ["created_at"], "next", after=True)
    end = F.coalesce("next.created_at", "last_at")
    length = F.floor((F.unix_micros(end) - F.unix_micros("created_at")) / 60_000_000)
    return switches.where("empty").join(last, "station_id").select(
        "station_id", length.alias("minutes"), F.col("next").isNotNull().alias("finished"))


def empty_spell_survival(spark: SparkSession, base: str) -> DataFrame:
    """How likely an emptied station is still empty after so many minutes.

    Unfinished spells count for as long as they were seen (the Kaplan-Meier estimate).
    """
    spells = empty_spells(tables.read_table(spark, base, tables.KIOSK_READINGS))
    lengths = spells.groupBy("station_id", "minutes").agg(
        F.count("*").alias("spells"), F.count(F.when(F.col("finished"), 1)).alias("ended"))
    longer = Window.partitionBy("station_id").orderBy(F.desc("minutes"))
    lengths = lengths.withColumn("at_risk", F.sum("spells").over(longer)).where("ended > 0")
    shorter = Window.partitionBy("station_id").orderBy("minutes")
    return lengths.select("station_id", "minutes", "at_risk", "ended",
                          F.product(1 - F.col("ended") / F.col("at_risk")).over(shorter).alias("still_empty"))


def unusual_demand(spark: SparkSession, base: str, factor: float = 5.0, tz: str = T.CITY_ZONE) -> DataFrame:
    """Hours in which far more or fewer bikes than usual were taken from or returned to a station.

    Usual is the median of the station's hours at the same time of day, weekdays and
    weekends apart.  An hour is listed if it is off by more than ``factor`` times the
    station's median deviation, which counts as 1 at least.
    """
    changes = station_changes(tables.read_table(spark, base, tables.KIOSK_READINGS))
    local = T.local_parts(F.col("hour"), tz)
    kinds = F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(f"bikes_{kind}").alias("actual")) for kind in ("taken", "returned")))
    hours = changes.select("station_id", "hour", local["local_hour"].alias("hour_of_day"),
                           (F.weekday(local["local_date"]) >= 5).alias("is_weekend"), F.inline(kinds))
    # A station has 24 rows a day here, however often it reports; both medians use this one shuffle.
    hours = hours.repartition("station_id", "kind")
    alike = Window.partitionBy("station_id", "kind", "is_weekend", "hour_of_day")
    hours = hours.withColumn("usual", F.median("actual").over(alike))
    off = F.abs(F.col("actual") - F.col("usual"))
    hours = hours.withColumn("spread", F.greatest(F.median(off).over(Window.partitionBy("station_id", "kind")), F.lit(1.0)))
    return hours.where(off > factor * F.col("spread")).select("station_id", "hour", "kind", "actual", "usual", "spread")
