"""Toxicity scores from a factorization machine over hashed terms.

Terms are words and word beginnings, so inflected and joined forms of a root
count as the root.  Besides a weight per term the model learns a short vector
per term; the products of two terms' vectors score pairs, such as an insult
together with the group it is aimed at, that single weights cannot tell apart
from harmless uses of either.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.hashing import slices, words

#: Labelled documents to learn from, at most, of each class.
SAMPLE = 4_000
SLOTS = 1 << 20
HEADS = (4, 5, 6, 7, 8)
FACTORS = 8
#: Terms in fewer labelled documents are not learnt.
MIN_DOCS = 3
BALANCE = 4
THRESHOLD = 0.7


class Machine(NamedTuple):
    """``column`` maps a term's slot to its place in ``weight`` and ``factors``, or -1."""

    column: np.ndarray
    bias: float
    weight: np.ndarray
    factors: np.ndarray

    def score(self, terms: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability of label 1 for rows of terms; row i has ``terms[bounds[i]:bounds[i + 1]]``."""
        return _chance(self.bias, self.weight, self.factors, terms, bounds)[0]


def _chance(bias, weight, factors, terms, bounds) -> tuple[np.ndarray, np.ndarray]:
    own = factors[terms]
    sums = _row_sums(own, bounds)
    pairs = (sums ** 2 - _row_sums(own ** 2, bounds)).sum(axis=1) / 2
    margin = bias + _row_sums(weight[terms], bounds) + pairs
    return 1 / (1 + np.exp(-np.clip(margin, -50, 50))), sums


def _row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    out = np.zeros((len(bounds) - 1, *values.shape[1:]), np.float32)
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        out[filled] = np.add.reduceat(values, bounds[filled], axis=0)
    return out


def learn(docs: DataFrame, labels: DataFrame) -> Machine:
    """Fit the machine to documents with a label (doc_id, toxic 0 or 1).

    At most ``SAMPLE`` documents of each class are used, chosen by a hash of
    their doc_id; labels other than 0 and 1 and rows without doc_id or label are
    left out.  Without both classes every text scores the share of label 1,
    or 0 if there are no labels.
    """
    chosen = [labels.where(F.col("toxic") == label)
              .select(F.col("doc_id").cast("long").alias("labelled"), F.lit(label).alias("toxic"))
              .where("labelled is not null").distinct()
              .orderBy(F.xxhash64("labelled"), "labelled").limit(SAMPLE) for label in (0, 1)]
    # Both samples have a fixed largest size, so every task can have them.
    sample = F.broadcast(chosen[0].union(chosen[1]))

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                slots, bounds = _slots(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("toxic"), pa.ListArray.from_arrays(bounds.astype(np.int32), slots.astype(np.int32))],
                    ["toxic", "slots"])

    rows = (docs.select("doc_id", F.col("text").cast("string")).join(sample, F.col("doc_id") == F.col("labelled"))
            .select("text", "toxic")
            .mapInArrow(terms, "toxic int, slots array<int>").toArrow().combine_chunks())
    toxic = rows["toxic"].to_numpy().astype(np.float32)
    lists = rows["slots"].to_pandas()
    return _fit(lists, toxic)


def _fit(lists, toxic: np.ndarray) -> Machine:
    column = np.full(SLOTS, -1, np.int32)
    positive = toxic.sum()
    if not 0 < positive < len(toxic):
        share = toxic.mean() if len(toxic) else 0.0
        bias = np.log((share + 1e-6) / (1 - share + 1e-6))
        return Machine(column, float(bias), np.zeros(1, np.float32), np.zeros((1, FACTORS), np.float32))
    owner = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    slots = np.concatenate(lists.to_list())
    found = [np.bincount(slots[toxic[owner] == label], minlength=SLOTS) for label in (0, 1)]
    rates = [found[0] / (len(toxic) - positive), found[1] / positive]
    lift = np.abs(rates[1] - rates[0]) / np.sqrt(rates[0] + rates[1] + 10 / len(toxic))
    known = np.flatnonzero(found[0] + found[1] >= MIN_DOCS)
    column[known] = np.arange(len(known))
    use = column[slots] >= 0
    bounds = np.searchsorted(owner[use], np.arange(len(lists) + 1))
    return _descend(column[slots[use]], bounds, toxic, column, lift[known].astype(np.float32))


def _descend(terms: np.ndarray, bounds: np.ndarray, y: np.ndarray, column: np.ndarray, scale: np.ndarray,
             steps: int = 400, batch: int = 200, rate: float = 0.03, decay: float = 2e-5) -> Machine:
    """Minimise the log loss by Adam steps over parts of the sample.

    Each toxic document counts BALANCE times, as toxic ones are few.  A term moves
    in proportion to ``scale``, how much it tells the classes apart by itself.
    """
    share = np.where(y > 0, BALANCE, 1).astype(np.float32)
    share /= share.mean()
    random, count, step = np.random.default_rng(0), len(scale), 0
    values = [np.zeros(1, np.float32), np.zeros(count, np.float32),
              random.normal(0, 0.01, (count, FACTORS)).astype(np.float32)]
    mean, square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    parts = -(-len(y) // batch)
    for _ in range(-(-steps // parts)):
        for rows in np.array_split(random.permutation(len(y)), parts):
            step += 1
            bias, weight, factors = values[0], values[1] * scale, values[2] * scale[:, None]
            size = np.diff(bounds)[rows]
            cuts = np.concatenate(([0], np.cumsum(size)))
            own = terms[np.arange(cuts[-1]) + np.repeat(bounds[rows] - cuts[:-1], size)]
            chance, sums = _chance(bias, weight, factors, own, cuts)
            error = (chance - y[rows]) * share[rows] / len(rows)
            each = np.repeat(error, size)
            total = np.bincount(own, each, count).astype(np.float32)
            cross = np.stack([np.bincount(own, np.repeat(error * s, size), count) for s in sums.T], axis=1)
            slopes = [error.sum(keepdims=True), total * scale + decay * values[1],
                      (cross.astype(np.float32) - total[:, None] * factors) * scale[:, None] + decay * values[2]]
            for i, slope in enumerate(slopes):
                mean[i] += 0.1 * (slope - mean[i])
                square[i] += 0.001 * (slope ** 2 - square[i])
                values[i] = values[i] - rate * (mean[i] / (1 - 0.9 ** step)) / (
                    np.sqrt(square[i] / (1 - 0.999 ** step)) + 1e-4)
    return Machine(column, float(values[0][0]), values[1] * scale, values[2] * scale[:, None])


def _slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Different slots of each text's terms, and each text's range in them.

    A beginning that is the whole word has the word's slot.
    """
    found = words(texts, HEADS)
    owner = np.repeat(np.arange(len(texts)), np.diff(found.bounds)) * SLOTS
    length = found.ends - found.starts
    kinds = [found.hashes, *(h[length > size] for h, size in zip(found.heads, HEADS))]
    owners = [owner, *(owner[length > size] for size in HEADS)]
    pairs = np.unique(np.concatenate([o + (h >> np.uint64(44)).astype(np.int64) for o, h in zip(owners, kinds)]))
    return pairs % SLOTS, np.searchsorted(pairs, np.arange(len(texts) + 1) * SLOTS)


def toxicity(docs: DataFrame, machine: Machine, threshold: float = THRESHOLD) -> DataFrame:
    """Score every whole text: doc_id, score and predicted (1 from ``threshold`` on).

    Only ``text`` is looked at.  NULL and empty texts have the score of a text
    without known terms.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                slots, bounds = _slots(part.column("text"))
                place = machine.column[slots]
                use = place >= 0
                kept = np.concatenate(([0], np.cumsum(use)))
                scores = machine.score(place[use], kept[bounds]).astype(np.float64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                    ["doc_id", "score", "predicted"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(score, "doc_id long, score double, predicted int"))


def held_out(doc_id: str) -> Column:
    """Whether a document is kept from learning: a third of all, by checksum of the id."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 3 == 1


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document in ``base``, learnt from the labels that are not held out."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    machine = learn(docs, spark.read.parquet(f"{base}/labels.parquet").where(~held_out("doc_id")))
    return toxicity(docs, machine).select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")
