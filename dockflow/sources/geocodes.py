"""Landed reverse-geocoder replies (one per request, keyed by station)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.functions import geocode as G
from dockflow.functions import payload as J
from dockflow.sources import tables


def decoded_replies(replies: DataFrame) -> DataFrame:
    """One row per distinct reply: its columns, ``is_json``, ``valid`` (JSON with
    a results list), ``status``, ``lists`` (the address components per result)
    and ``components`` (those of all results)."""
    r = replies.select("*", J.is_json(F.col("body")).alias("is_json"), G.document(F.col("body")).alias("doc"))
    r = r.select(*replies.columns, "is_json", F.col("doc.results").isNotNull().alias("valid"),
                 F.col("doc.status").alias("status"), G.component_lists(F.col("doc.results")).alias("lists"))
    return tables.once_per_key(r, "reply_id").withColumn("components", G.components(F.col("lists")))
