"""Choose good documents by importance resampling.

Two generative models over hashed n-grams are counted: one of documents that
are labelled good, one of the whole corpus.  A document's importance is the log
ratio of its probability under the two, and documents are drawn without
replacement in proportion to it: each log ratio gets Gumbel noise and the k
largest sums are kept.

Besides words, n-grams run over word shapes (letters in lower case, letters in
upper case, digits, each other sign; a word that repeats the one before has a
shape of its own), because noise is told by its form even where its words are new.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.hashing import BLOCK, mix, powers, raw_bytes, slices
from dockflow.llm.shared import Scratch, identity

BUCKETS = 1 << 14
#: Good documents that the target model is counted from, at most.
TARGET_SAMPLE = 20_000
#: Added to every bucket's count of the target model, and in proportion to the
#: corpus model's, so that rare n-grams hardly count.
SMOOTHING = 20.0
#: Documents at most this much likelier under the corpus model are worth drawing.
TOLERANCE = float(np.log(100))
#: n-grams of a text follow from each other, so their log ratios don't simply add up: n of
#: them count as n * EVIDENCE / (n + EVIDENCE) independent ones.
EVIDENCE = 30
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_KIND = np.arange(256, dtype=np.uint8)
_KIND[48:58], _KIND[65:91], _KIND[97:123], _KIND[128:] = 48, 65, 97, 97
_FOLD = np.uint64(0xD6E8FEB86659FD93)


def importance(docs: DataFrame, labels: DataFrame, k: int | None = None, seed: int = 0,
               evidence: float | None = EVIDENCE) -> DataFrame:
    """Score every document and mark the ``k`` drawn ones.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality (1: good); other
    columns are ignored.  ``evidence`` damps each log ratio by the same rule at every length, so
    that a slight lean of a long text's topic or language doesn't decide; with None, documents
    are drawn by the exact log ratio.  Without ``k``, as many are drawn as have a weight
    of ``-TOLERANCE`` or more: all but those that are clearly unlike the target.  Noise depends on ``seed`` and the document alone: a rerun draws the same, and repeated rows are
    drawn together.

    Returns a row per row of ``docs``: ident and text_hash (see
    ``shared.identity``), doc_id, log_ratio (exact), key (its damped value with noise) and kept.
    A text without words has a log ratio of 0 and is drawn by its noise.
    """
    scratch = Scratch(docs.sparkSession)
    weights = _log_ratios(docs, labels)
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "ident", "text_hash"), 11) + 0.5) / 2.0 ** 53
    scored = scratch.save(
        docs.select(*identity(), F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .mapInArrow(_scorer(weights, evidence), "ident long, text_hash long, doc_id long, log_ratio double, weight double")
        .withColumn("key", F.col("weight") - F.log(-F.log(uniform))))
    if k is None:
        k = scored.where(F.col("weight") >= -TOLERANCE).count()
    return scored.drop("weight").withColumn("kept", F.col("key") >= kth_largest(scored, "key", k))


def kth_largest(df: DataFrame, column: str, k: int) -> float:
    """The k-th largest value of a column; infinity for k = 0.

    A histogram over the value range is narrowed to the bin that holds the
    k-th value until that bin is a single value; no sort and no large result.
    """
    low, high, rows = df.agg(F.min(column), F.max(column), F.count(column)).first()
    if k <= 0 or not rows:
        return float("inf")
    left = min(k, rows)
    while low < high:
        bin_ = F.least(F.floor((F.col(column) - low) / (high - low) * 1000), F.lit(999))
        bins = (df.where(F.col(column).between(low, high)).groupBy(bin_.alias("bin"))
                .agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
                .orderBy(F.desc("bin")).collect())
        for row in bins:
            if left <= row["n"]:
                low, high = row["low"], row["high"]
                break
            left -= row["n"]
    return low


def _log_ratios(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Log ratio of each bucket's probability: good documents to all documents."""
    good = (labels.where("quality = 1 and doc_id is not null")
            .select(F.col("doc_id").cast("long").alias("good")).distinct()
            .orderBy(F.xxhash64("good"), "good").limit(TARGET_SAMPLE))
    # The sample has a fixed largest size, so every task can have it.
    marked = (docs.select("doc_id", F.col("text").cast("string"))
              .join(F.broadcast(good), F.col("doc_id") == F.col("good"), "left"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for part in slices(batch):
                buckets, bounds = ngrams(part.column("text"))
                target = np.repeat(part.column("target").to_numpy(zero_copy_only=False), np.diff(bounds))
                totals[0] += np.bincount(buckets, minlength=BUCKETS)
                totals[1] += np.bincount(buckets[target], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), *map(pa.array, totals)],
                                         ["bucket", "everything", "target"])

    rows = (marked.select("text", F.col("good").isNotNull().alias("target"))
            .mapInArrow(count, "bucket long, everything long, target long")
            .groupBy("bucket").agg(F.sum("everything").alias("everything"), F.sum("target").alias("target"))
            .toArrow())
    counts = np.zeros((2, BUCKETS))
    at = rows["bucket"].to_numpy()
    counts[0, at], counts[1, at] = rows["everything"].to_numpy(), rows["target"].to_numpy()
    totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    raw, target = np.log(counts / totals + SMOOTHING / totals[1])
    return target - raw


def _scorer(weights: np.ndarray, evidence: float | None):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                buckets, bounds = ngrams(part.column("text"))
                sums = np.concatenate(([0.0], np.cumsum(weights[buckets])))
                ratios = sums[bounds[1:]] - sums[bounds[:-1]]
                damped = ratios if evidence is None else ratios * evidence / (np.diff(bounds) + evidence)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("ident", "text_hash", "doc_id")), pa.array(ratios), pa.array(damped)],
                    ["ident", "text_hash", "doc_id", "log_ratio", "weight"])

    return score


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams of a column of texts, and each text's range in them:
    single words, single shapes and pairs of shapes, where words are whatever
    stands between white space."""
    texts = pc.fill_null(texts, "")
    data, offsets = raw_bytes(texts)
    inside = ~_SPACE[data]
    before = np.concatenate((np.zeros(1, bool), inside))[:len(data)]
    opens, closes = inside & ~before, before & ~inside
    at = offsets[:-1][offsets[:-1] < len(data)]
    opens[at], closes[at] = inside[at], before[at] & (at > 0)
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    if len(data) and inside[-1]:
        ends = np.append(ends, len(data))
    bounds = np.searchsorted(starts, offsets)
    kind = _KIND[data]
    changes = np.concatenate((np.ones(min(len(data), 1), bool), kind[1:] != kind[:-1])) | opens
    word = _sums(data, np.ones(len(data), bool), starts, ends)
    shape = _sums(kind, changes, starts, ends)
    again = np.zeros(len(starts), bool)
    again[1:] = word[1:] == word[:-1]
    again[bounds[:-1][bounds[:-1] < len(starts)]] = False
    shape[again] = np.uint64(1)
    pair = shape * _FOLD + np.concatenate((np.zeros(min(len(shape), 1), np.uint64), shape[:-1]))
    pair[bounds[:-1][bounds[:-1] < len(starts)]] = np.uint64(2)
    each = np.stack([mix(word), mix(shape + np.uint64(3)), mix(pair + np.uint64(5))], axis=1).ravel()
    return (each % np.uint64(BUCKETS)).astype(np.int64), bounds * 3


def _sums(values: np.ndarray, use: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the used bytes of every word.

    Exponents start anew every BLOCK bytes; a word across such a place gets
    another hash, which a statistic over many words can bear.
    """
    power, inverse = powers(BLOCK)
    rank = np.cumsum(use) % BLOCK
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((values + np.uint64(1)) * power[rank] * use)))
    return (sums[ends] - sums[starts]) * inverse[rank[starts]]


def good_documents(spark: SparkSession, base: str) -> DataFrame:
    """Importance of every document in ``base``, and whether it is kept."""
    return importance(spark.read.parquet(f"{base}/documents.parquet"),
                      spark.read.parquet(f"{base}/labels.parquet")).drop("ident", "text_hash")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are drawn, with all their columns."""
    rejected = importance(docs, labels).where("not kept").select("ident", "text_hash").distinct()
    ident, text_hash = identity()
    return docs.join(rejected, (ident == rejected["ident"]) & (text_hash == rejected["text_hash"]), "left_anti")
