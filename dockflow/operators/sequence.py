"""Rows next to each other in time, per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions import time as T


def with_neighbour(rows: DataFrame, key: str, at: str, values, name: str, after: bool = False) -> DataFrame:
    """Add ``name``: a struct of ``values`` from the key's row before (or
    ``after``) each row in ``at`` order; NULL where there is none.

    ``at`` is a timestamp, unique per key.  Rows are compared inside days, and
    each day hands only its edge row to the next, so that no task holds the
    whole history of a busy key.
    """
    shift, edge = (F.lead, F.min) if after else (F.lag, F.max)
    rows = rows.withColumn("_day", T.utc_date(F.col(at)))
    value = F.struct(*values)
    edges = rows.groupBy(key, "_day").agg(edge(F.struct(F.col(at).alias("at"), value.alias("value"))).alias("_edge"))
    edges = edges.select(key, "_day", shift("_edge").over(Window.partitionBy(key).orderBy("_day"))["value"].alias("_edge"))
    inside = rows.withColumn(name, shift(value).over(Window.partitionBy(key, "_day").orderBy(at)))
    joined = inside.join(edges, [key, "_day"])
    return joined.withColumn(name, F.coalesce(name, "_edge")).drop("_day", "_edge")
