"""Landed hourly weather replies (one per zip and day) and their hourly
elements."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions import payload as J
from dockflow.sources import tables

# Reply field -> stored column, for the eleven hourly measures.
MEASURES = (
    ("precipIntensity", "precip_intensity"),
    ("temperature", "temperature"),
    ("apparentTemperature", "apparent_temperature"),
    ("dewPoint", "dew_point"),
    ("humidity", "humidity"),
    ("windSpeed", "wind_speed"),
    ("windGust", "wind_gust"),
    ("cloudCover", "cloud_cover"),
    ("uvIndex", "uv_index"),
    ("visibility", "visibility"),
    ("ozone", "ozone"),
)
MEASURE_COLUMNS = tuple(c for _, c in MEASURES)
STORED_LIMIT = 1000  # DECIMAL(5,2) holds magnitudes below 1000


HOUR_FIELDS = ("time", "summary", "icon", *[field for field, _ in MEASURES])


def _hours(body: Column) -> Column:
    """The texts of a reply's hourly elements; NULL when it has no such list."""
    return J.document(body, "hourly:struct<data:array<string>>")["hourly"]["data"]


def decoded_replies(replies: DataFrame) -> DataFrame:
    """One row per distinct reply: reply_id, zip, fetched_at, ``valid`` and
    ``times`` (the integer times of its hours, NULL for others)."""
    times = F.transform(_hours(F.col("body")), lambda h: J.integer_at(J.record(h, ["time"]), "time"))
    r = replies.select("reply_id", "zip", "fetched_at", times.alias("times"))
    return tables.once_per_key(r.withColumn("valid", F.col("times").isNotNull()), "reply_id")


def hourly_elements(replies: DataFrame) -> DataFrame:
    """The hourly elements of each valid reply: reply_id, zip, fetched_at,
    position and the element ``h`` (its fields as texts).

    Copies of a reply give copies of its elements; collapse them on
    (reply_id, position) once the needed fields are chosen.
    """
    hours = F.transform(_hours(F.col("body")), lambda h: J.record(h, HOUR_FIELDS))
    # The outer form keeps Spark from testing the list, and so parsing it, beforehand.
    e = replies.select("reply_id", "zip", "fetched_at", F.posexplode_outer(hours).alias("position", "h"))
    return e.where(F.col("position").isNotNull())


def measure_text(field: str, h: str = "h") -> Column:
    return J.text_at(F.col(h), field)


def measure_exact(field: str, h: str = "h") -> Column:
    """The measure to 12 places (rounded half away from zero beyond)."""
    return J.decimal_at(F.col(h), field, 20, 12)


def measure_rounded(field: str, h: str = "h") -> Column:
    """The measure rounded half away from zero to 2 places, as a wide decimal."""
    return measure_text(field, h).try_cast("decimal(38,2)")


def is_number(field: str, h: str = "h") -> Column:
    return J.number_at(F.col(h), field).isNotNull()


def out_of_range(field: str, h: str = "h") -> Column:
    """Rounded magnitude 1000 or more (also numbers too large for a decimal)."""
    return J.rounded_magnitude_at_least(F.col(h), field, 2, STORED_LIMIT)


def stored_measure(field: str, h: str = "h") -> Column:
    """The measure as stored, DECIMAL(5,2); NULL when missing, unreadable
    or out of range."""
    r = measure_rounded(field, h)
    return F.when(is_number(field, h) & ~out_of_range(field, h), r).cast("decimal(5,2)")


def element_time(h: str = "h") -> Column:
    return J.integer_at(F.col(h), "time", "bigint")


def reject_reason(h: str = "h") -> Column:
    """First failing test of an hourly element, else NULL."""
    missing = [measure_text(f, h).isNull() for f, _ in MEASURES]
    wrong = [~is_number(f, h) for f, _ in MEASURES]
    big = [out_of_range(f, h) for f, _ in MEASURES]
    def any_of(tests):
        return F.greatest(*tests) if len(tests) > 1 else tests[0]
    return (F.when(element_time(h).isNull(), F.lit("time"))
            .when(any_of(missing), F.lit("missing"))
            .when(any_of(wrong), F.lit("type"))
            .when(any_of(big), F.lit("range")))
