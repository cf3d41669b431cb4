"""Pieces the text operators share: intermediate tables, row identity and a
fixed-size membership filter that can travel to every task."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.session import checkpoint_dir


class Scratch:
    """Intermediate Parquet tables in the shared checkpoint folder.

    A saved table cuts the lineage, is computed once however often it is read
    and outlives lost executors.  Results are lazy and read these tables, so
    they stay until the checkpoint folder's own retention removes them.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{checkpoint_dir(spark).rstrip('/')}/text-{uuid.uuid4().hex}"
        self.saved = 0

    def save(self, df: DataFrame) -> DataFrame:
        self.saved += 1
        path = f"{self.folder}/{self.saved}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def identity() -> list[Column]:
    """Columns ``ident`` and ``text_hash`` that name a document row.

    ``ident`` is the doc_id, or for rows without one a value made from their
    text; ``text_hash`` tells apart rows that share a doc_id.  Only whole
    repeated rows have both in common.
    """
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    return [F.coalesce(F.col("doc_id").cast("long"), text_hash).alias("ident"),
            text_hash.alias("text_hash")]


class HashFilter:
    """A bitmap of 64-bit hashes with a fixed size: 2**bits bits.

    It answers "may this hash be in the set?".  A hash in the set is never
    missed; others pass now and then, so an exact join follows.  The size does
    not depend on the set, which makes it safe to send to every task.
    """

    def __init__(self, hashes: DataFrame, column: str, bits: int = 24):
        self.shift = np.uint64(64 - bits)
        slot = F.shiftrightunsigned(F.col(column), 64 - bits)
        words = (hashes.select(slot.alias("slot"))
                 .groupBy(F.shiftright("slot", 6).alias("word"))
                 .agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("mask"))
                 .toArrow())
        self.words = np.zeros(1 << (bits - 6), np.uint64)
        self.words[words["word"].to_numpy()] = words["mask"].to_numpy().view(np.uint64)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        slot = hashes.view(np.uint64) >> self.shift
        bit = self.words[(slot >> np.uint64(6)).view(np.int64)] >> (slot & np.uint64(63))
        return (bit & np.uint64(1)).astype(bool)
