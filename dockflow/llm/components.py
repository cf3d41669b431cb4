"""Connected components of a graph held in a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.shared import Scratch


def connected_components(scratch: Scratch, edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (a, b: long) to the smallest node it can
    reach: columns node, component.

    Every round links each node's larger neighbours, then its smaller ones, to
    the smallest node known around it (alternating large and small stars).
    Long chains shrink by half and more each round.  A hub's neighbours are
    never gathered: minima are aggregated before the shuffle, and the join that
    hands them back is one whose skewed partitions Spark splits.
    """
    stars = scratch.save(_oriented(edges.where("a != b")).distinct())
    seen = None
    while (now := _checksum(stars)) != seen:
        seen = now
        both = stars.union(stars.select("b", "a"))
        larger = _to_smallest(both).where("a > b").distinct()
        smaller = _to_smallest(larger).where("a != b")
        tops = larger.groupBy("a").agg(F.min("b").alias("b"))
        stars = scratch.save(smaller.union(tops).distinct())
    return (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(stars.select("b", "b").distinct()))


def _oriented(edges: DataFrame) -> DataFrame:
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link each neighbour b of a node a to the smallest node in a's star."""
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    return (edges.join(low, "a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b")))


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
