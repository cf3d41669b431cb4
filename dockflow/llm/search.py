"""Rank all documents for each of many search texts.

A document's score is the sum of the impacts of the terms it shares with a search text.
Most documents can't reach the best ones and are skipped by bounds on that sum (MaxScore):
documents that hold only terms of little impact are never scored.  The sum of the terms'
largest impacts is a loose bound, because they seldom come together.  Therefore the
documents that hold two neighbouring terms are looked up beforehand, and their
largest joint impact is kept per pair; a search combines these into the tightest bound.

Scores need statistics of all documents, so three passes run over short lists of terms that
the first one takes from the texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.llm.hashing import slices, words
from dockflow.llm.shared import HashFilter, Scratch

BEST = 10
#: Terms of the search texts that are answered in one go; they travel to every task.
BLOCK_TERMS = 200_000
_LAST = np.iinfo(np.int64).max


class Queries(NamedTuple):
    """A block of search texts.  Text i has the terms ``terms[starts[i]:starts[i + 1]]``
    (places in ``hashes``) from light to heavy; ``weights`` are those of ``hashes``."""

    items: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    hashes: np.ndarray
    weights: np.ndarray
    documents: int
    occurrences: int

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Every two terms that stand next to each other in a search text, and for each
        place in ``terms`` the number of its pair with the term before."""
        left, right = self.terms[:-1].copy(), self.terms[1:]
        first = self.starts[1:-1]
        left[first - 1] = right[first - 1]  # no pair across two texts
        pairs, which = np.unique(np.stack([left, right], axis=1), axis=0, return_inverse=True)
        return pairs, np.concatenate((np.zeros(1, np.int64), which.ravel()))


def search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` highest-scoring documents of each item: item_id, rank (from 1), doc_id, score.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are ignored.
    Terms are runs of ASCII letters, digits and characters outside ASCII.  A term in many
    documents weighs little, and its repeats count less and less, the less the longer the
    document.  Documents with a score of 0 are left out.  Equal scores rank by doc_id, NULL last.
    Repeated documents rank side by side; repeated items are answered once, and texts that share
    an item_id each have a ranking.  Items and documents without terms have no rows.
    """
    scratch = Scratch(docs.sparkSession)
    asked = scratch.save(_item_terms(items))
    lists = scratch.save(_term_lists(docs, HashFilter(asked, "term")))
    documents, occurrences = lists.agg(F.count("*"), F.sum("size")).first()
    held = lists.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("held"))
    asked = scratch.save(asked.join(held, "term"))
    blocks = max(1, math.ceil(asked.count() / BLOCK_TERMS))
    found = None
    for block in range(blocks):
        rows = asked.where(F.pmod("item", F.lit(blocks)) == block).orderBy("item", F.desc("held"), "term")
        queries = _queries(rows.select("item", "term", "held").toArrow(), documents, occurrences or 0)
        bounds = (lists.mapInArrow(partial(_joint_impacts, queries=queries, best=best), "pair long, most long, sure long")
                  .groupBy("pair").agg(F.max("most").alias("most"), F.max("sure").alias("sure")).toArrow())
        part = lists.mapInArrow(partial(_ranked, queries=queries, best=best, bounds=bounds),
                                "item long, doc_id long, score long")
        found = part if found is None else found.union(part)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    names = asked.select("item", "item_id").distinct()
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).join(names, "item")
            .select("item_id", "rank", "doc_id", "score"))


def _item_terms(items: DataFrame) -> DataFrame:
    """The distinct terms of each item, a row each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = words(part.column("text"), ascii_only=True)
                row = np.repeat(np.arange(len(part)), np.diff(found.bounds))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c).take(pa.array(row)) for c in ("item", "item_id")), pa.array(found.hashes.view(np.int64))],
                    ["item", "item_id", "term"])

    return (items.select(F.xxhash64("item_id", "text").alias("item"), F.col("item_id").cast("long"), F.col("text").cast("string"))
            .distinct().mapInArrow(run, "item long, item_id long, term long").distinct())


def _term_lists(docs: DataFrame, wanted: HashFilter) -> DataFrame:
    """Per document with terms: doc_id, size (all its terms), and how often it has each wanted one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = words(part.column("text"), ascii_only=True)
                use = wanted.may_hold(found.hashes)
                row = np.repeat(np.arange(len(part)), np.diff(found.bounds))[use]
                terms, which = np.unique(found.hashes[use], return_inverse=True)
                key, counts = np.unique(row * max(len(terms), 1) + which, return_counts=True)
                row, which = np.divmod(key, max(len(terms), 1))
                ends = np.searchsorted(row, np.arange(len(part) + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(ends, x) for x in (terms.view(np.int64)[which], counts)]
                size = np.diff(found.bounds)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(size), *lists],
                                                 ["doc_id", "size", "terms", "counts"]).filter(pa.array(size > 0))

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, size long, terms array<long>, counts array<long>"))


def _queries(rows: pa.Table, documents: int, occurrences: int) -> Queries:
    item, term, held = (rows[c].to_numpy() for c in ("item", "term", "held"))
    hashes, first, terms = np.unique(term, return_index=True, return_inverse=True)
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held[first].tolist()]
    opens = np.flatnonzero(np.diff(item, prepend=item[:1] - 1))
    return Queries(item[opens], np.append(opens, len(item)), terms, hashes, np.array(weights, np.int64), documents, occurrences)


class Impacts:
    """What each term adds to the scores of a batch of documents, by term."""

    def __init__(self, batch: pa.RecordBatch, queries: Queries):
        lists = batch.column("terms")
        term, count = lists.values.to_numpy(), batch.column("counts").values.to_numpy()
        row = np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy()))
        place = np.minimum(np.searchsorted(queries.hashes, term), len(queries.hashes) - 1)
        use = queries.hashes[place] == term
        place, row, count = place[use], row[use], count[use]
        long = 10 + 90 * batch.column("size").to_numpy() * queries.documents // queries.occurrences
        impact = queries.weights[place] * (1_000_000_000 * count // (1000 * count + 8 * long[row]))
        order = np.argsort(place, kind="stable")
        self.rows, self.impacts = row[order], impact[order]
        self.starts = np.searchsorted(place[order], np.arange(len(queries.hashes) + 1)).tolist()

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that hold a term, and its impacts there."""
        part = slice(self.starts[term], self.starts[term + 1])
        return self.rows[part], self.impacts[part]


def _joint_impacts(batches: Iterator[pa.RecordBatch], queries: Queries, best: int) -> Iterator[pa.RecordBatch]:
    """Per pair of terms the largest joint impact, and one that ``best`` documents reach.

    A pair of a term with itself stands for the term alone.
    """
    pairs = queries.pairs()[0] if len(queries.items) else np.zeros((0, 2), np.int64)
    pairs = np.concatenate((pairs, np.repeat(np.arange(len(queries.hashes)), 2).reshape(-1, 2)))
    most, sure = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
    for batch in batches if len(pairs) else ():
        impacts = Impacts(batch, queries)
        sizes = np.diff(impacts.starts)
        for i in np.flatnonzero(sizes[pairs].all(axis=1)).tolist():
            (rows, joint), (others, more) = sorted(map(impacts.of, pairs[i].tolist()), key=lambda x: len(x[0]))
            if pairs[i, 0] != pairs[i, 1]:
                at = np.searchsorted(others, rows)
                at[at == len(others)] = 0
                both = others[at] == rows
                joint = joint[both] + more[at[both]]
            if len(joint):
                most[i] = max(most[i], joint.max())
            if len(joint) >= best:
                sure[i] = max(sure[i], np.partition(joint, -best)[-best])
    known = np.flatnonzero(most)
    yield pa.RecordBatch.from_arrays([pa.array(known), pa.array(most[known]), pa.array(sure[known])], ["pair", "most", "sure"])


def prefix_bounds(alone: np.ndarray, joint: np.ndarray) -> np.ndarray:
    """The tightest bound on the sum of the first i impacts, for every i.

    ``alone[i]`` bounds one impact and ``joint[i]`` the sum of i and the one before it;
    each impact is counted alone or in one pair.
    """
    bounds = [0]
    for i, (one, two) in enumerate(zip(alone.tolist(), joint.tolist())):
        bounds.append(min(bounds[i] + one, bounds[i - 1] + two) if i else one)
    return np.array(bounds, np.int64)


def _ranked(batches: Iterator[pa.RecordBatch], queries: Queries, best: int, bounds: pa.Table) -> Iterator[pa.RecordBatch]:
    """The best documents of this partition for each search text."""
    if not len(queries.items):
        return
    pairs, pair_of = queries.pairs()
    most, sure = np.zeros((2, len(pairs) + len(queries.hashes)), np.int64)
    at = bounds["pair"].to_numpy()
    most[at], sure[at] = bounds["most"].to_numpy(), bounds["sure"].to_numpy()
    alone = most[len(pairs):][queries.terms]
    # Where one of the two is missing, the other still counts.
    joint = np.maximum(most[pair_of], np.maximum(alone, np.concatenate((alone[:1], alone[:-1]))))
    plans = []
    for a, b in zip(queries.starts, queries.starts[1:]):
        reached = max(sure[len(pairs):][queries.terms[a:b]].max(), sure[pair_of[a + 1:b]].max(initial=0))
        plans.append((queries.terms[a:b].tolist(), prefix_bounds(alone[a:b], joint[a:b]), max(int(reached), 1)))
    found = [(np.zeros(0, np.int64),) * 2] * len(plans)
    for batch in batches:
        impacts = Impacts(batch, queries)
        ids = batch.column("doc_id").fill_null(_LAST).to_numpy()
        for i, (terms, limits, reached) in enumerate(plans):
            rows, scores = _best_in(impacts, len(batch), terms, limits, reached)
            scores, docs = np.concatenate((found[i][0], scores)), np.concatenate((found[i][1], ids[rows]))
            order = np.lexsort((docs, -scores))[:best]
            found[i] = scores[order], docs[order]
            if len(order) == best:
                plans[i] = terms, limits, max(reached, int(scores[order[-1]]))
    sizes = [len(scores) for scores, _ in found]
    scores, docs = (np.concatenate(x) for x in zip(*found))
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.repeat(queries.items, sizes)), pa.array(docs, mask=docs == _LAST), pa.array(scores)],
        ["item", "doc_id", "score"])


def _best_in(impacts: Impacts, size: int, terms: list[int], limits: np.ndarray,
             reached: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a batch with a score of ``reached`` or more, and their scores."""
    light = int(np.searchsorted(limits, reached)) - 1  # so many terms can't reach it together
    scores = np.zeros(size, np.int64)
    for term in terms[light:]:
        rows, more = impacts.of(term)
        scores[rows] += more
    rows = np.flatnonzero(scores)
    for i in range(light - 1, -1, -1):
        rows = rows[scores[rows] >= reached - limits[i + 1]]
        if not len(rows):
            break
        holders, more = impacts.of(terms[i])
        if len(holders):
            at = np.searchsorted(holders, rows)
            at[at == len(holders)] = 0
            held = holders[at] == rows
            scores[rows[held]] += more[at[held]]
    rows = rows[scores[rows] >= reached]
    return rows, scores[rows]


def ranked_documents(spark: SparkSession, base: str) -> DataFrame:
    """The ten documents in ``base`` that match each benchmark item best."""
    return search(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/benchmark.parquet"))
