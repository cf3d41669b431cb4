"""Find documents that contain benchmark items, also in another order.

A document and an item are compared where they share a run of a few words.
Greedy string tiling then covers the item with the longest common runs, each
word used once, and the covered share decides.  Because tiles may lie in any
order, passages that were cut up and rearranged are found as well.  Only tiles
that lie close together count, as common phrases all over a long document are no
leak.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.hashing import mix, run_hashes, slices, words
from dockflow.llm.shared import HashFilter, Scratch, identity

#: Words of the shortest tile, and the covered share of an item that counts as a leak.
MIN_TILE, COVERAGE = 4, 0.5
#: Tiles count within so many times the item's words, and a leak has LEAST words of the item or all of them.
STRETCH, LEAST = 2, 8
_FOLD = np.uint64(0xD6E8FEB86659FD93)
_ARRAYS = "places array<int>, tokens array<long>"


def benchmark_coverage(docs: DataFrame, benchmark: DataFrame, min_tile: int = MIN_TILE, least: float = 0) -> DataFrame:
    """How much of each benchmark item the documents hold.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns are
    ignored.  Returns a row per document row and item with a common run of
    ``min_tile`` words: ident and text_hash (see ``shared.identity``), doc_id,
    item_id, coverage (share of the item's words in tiles) and tiles (array of
    first word in the document, first word in the item, and words), both for the
    stretch of ``STRETCH`` times the item's words that covers most.  Repeated
    rows give one.  Pairs that share too few runs to cover ``least`` of the item are left
    out before their words are compared; others may still cover less.  Items with fewer words than a tile match only documents that
    have the same words and no others; texts without words match nothing.
    """
    scratch = Scratch(docs.sparkSession)
    items = scratch.save(_item_seeds(benchmark, min_tile))
    seeds = (items.select(F.explode("seeds").alias("seed"), "item", F.size("tokens").alias("words"))
             .groupBy("seed", "item", "words").agg(F.count("*").alias("places")))
    # Only the parts of documents around possible seeds leave their task.
    near = scratch.save(_around_seeds(docs, HashFilter(seeds, "seed"), min_tile))
    # A run covers min_tile words of the item at most, wherever it stands there.
    pairs = (near.select("ident", "text_hash", F.explode("seeds").alias("seed")).join(seeds, "seed")
             .groupBy("ident", "text_hash", "item", "words").agg(F.sum("places").alias("places"))
             .where(F.col("places") * min_tile >= F.col("words") * least).select("ident", "text_hash", "item"))
    both = (near.dropDuplicates(["ident", "text_hash"]).drop("seeds").join(pairs, ["ident", "text_hash"])
            .join(items.select("item", "item_id", F.col("tokens").alias("item_tokens")), "item"))

    def tile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            tiles = [densest_tiles(places, tokens.view(np.uint64), item.view(np.uint64), min_tile)
                     for places, tokens, item in zip(rows["places"], rows["tokens"], rows["item_tokens"])]
            rows["coverage"] = [sum(t["words"] for t in found) / len(item)
                                for found, item in zip(tiles, rows["item_tokens"])]
            rows["tiles"] = tiles
            yield rows[["ident", "text_hash", "doc_id", "item_id", "coverage", "tiles"]]

    return both.mapInPandas(tile, "ident long, text_hash long, doc_id long, item_id long, coverage double, "
                                  "tiles array<struct<doc_word:int,item_word:int,words:int>>")


def densest_tiles(places: np.ndarray, tokens: np.ndarray, item: np.ndarray, min_tile: int) -> list[dict]:
    """Tiles of the stretch of a document that covers most of ``item``."""
    size = min(min_tile, len(item))
    joined = np.concatenate((np.diff(places) == 1, [False]))
    starts, hashes = _runs(tokens, joined, np.ones(len(tokens), bool), size)
    hits = starts[np.isin(hashes, _runs(item, None, np.ones(len(item), bool), size)[1])]
    # A stretch begins with a common run; one that ends with the same run as the stretch before adds nothing.
    last = np.searchsorted(places[hits] + size, places[hits] + STRETCH * len(item), side="right")
    first = np.flatnonzero(np.diff(last, prepend=0))
    begins, ends = hits[first], hits[last[first] - 1] + size
    shared = np.zeros(len(tokens), bool)
    for k in range(size):
        shared[hits + k] = True
    sums = np.concatenate(([0], np.cumsum(shared)))
    most = np.minimum(sums[ends] - sums[begins], len(item))
    best, covered = [], 0
    for i in np.argsort(-most, kind="stable"):
        if most[i] <= covered:
            break
        part = slice(begins[i], ends[i])
        tiles = greedy_tiles(places[part], tokens[part], item, min_tile)
        if (total := sum(t["words"] for t in tiles)) > covered:
            best, covered = tiles, total
    return best


def greedy_tiles(places: np.ndarray, tokens: np.ndarray, item: np.ndarray, min_tile: int) -> list[dict]:
    """Cover ``item`` with the longest runs it shares with a document.

    ``tokens`` are the document's words at ``places``.  Lengths are tried from
    long to short: running hashes of all unmarked runs of a length are
    compared, equal runs are marked in both texts, and marked words are out.
    """
    left, free = np.ones(len(tokens), bool), np.ones(len(item), bool)
    joined = np.concatenate((np.diff(places) == 1, [False])) if len(places) else np.zeros(0, bool)
    min_tile, tiles = min(min_tile, len(item)), []
    size = _longest_run(tokens, joined, left, item, free, min_tile)
    while size >= min_tile:
        a, b = _runs(tokens, joined, left, size), _runs(item, None, free, size)
        order = np.argsort(b[1], kind="stable")
        starts, hashes = b[0][order], b[1][order]
        for start, first, last in zip(a[0], np.searchsorted(hashes, a[1]),
                                      np.searchsorted(hashes, a[1], side="right")):
            if not left[start:start + size].all():
                continue
            for other in starts[first:last]:
                if free[other:other + size].all():
                    left[start:start + size] = free[other:other + size] = False
                    tiles.append({"doc_word": int(places[start]), "item_word": int(other), "words": size})
                    break
        size = min(size - 1, _longest_run(tokens, joined, left, item, free, min_tile))
    return tiles


def _longest_run(tokens, joined, left, item, free, min_tile: int) -> int:
    """Length of the longest common run of unmarked words, by doubling and halving."""
    def common(size: int) -> bool:
        return bool(np.isin(_runs(item, None, free, size)[1], _runs(tokens, joined, left, size)[1]).any())

    if not common(min_tile):
        return 0
    low, high = min_tile, len(item) + 1
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if common(middle) else (low, middle)
    return low


def _runs(tokens: np.ndarray, joined: np.ndarray | None, free: np.ndarray, size: int):
    """Starts and running hashes of all unmarked runs of ``size`` words."""
    count = len(tokens) - size + 1
    if count <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    open_ = free.astype(np.int64)
    sums = np.concatenate(([0], np.cumsum(open_)))
    usable = sums[size:] - sums[:count] == size
    if joined is not None and size > 1:
        links = np.concatenate(([0], np.cumsum(joined)))
        usable &= links[size - 1:size - 1 + count] - links[:count] == size - 1
    starts = np.flatnonzero(usable)
    return starts, run_hashes(tokens, size)[starts]


def _seeds(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the run of ``size`` words from each word on, and whether it is whole.

    A text with fewer words has one run of all its words."""
    out, whole = np.zeros(len(hashes), np.uint64), np.ones(len(hashes), bool)
    runs = run_hashes(hashes, size)
    out[:len(runs)] = runs
    for k in range(1, size):
        tail = bounds[1:] - k
        whole[tail[tail >= bounds[:-1]]] = False
    for k in range(1, size):
        short = bounds[:-1][np.diff(bounds) == k]
        value = np.full(len(short), k, np.uint64)
        for i in range(k):
            value = value * _FOLD + hashes[short + i]
        out[short], whole[short] = mix(value), True
    return out, whole


def _item_seeds(benchmark: DataFrame, min_tile: int) -> DataFrame:
    """Words and seeds of every item with words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = words(part.column("text"))
                seeds, whole = _seeds(found.hashes, found.bounds, min_tile)
                rows = [(item, item_id, found.hashes[a:b], seeds[a:b][whole[a:b]])
                        for item, item_id, a, b in zip(part.column("ident").to_pylist(), part.column("item_id").to_pylist(),
                                                       found.bounds, found.bounds[1:]) if b > a]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                     _lists([r[2] for r in rows]), _lists([r[3] for r in rows])],
                    ["item", "item_id", "tokens", "seeds"])

    return (benchmark.select(F.xxhash64("item_id", "text").alias("ident"), F.col("item_id").cast("long"),
                             F.col("text").cast("string")).distinct()
            .mapInArrow(run, "item long, item_id long, tokens array<long>, seeds array<long>"))


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array([a.view(np.int64) for a in arrays], pa.list_(pa.int64()))


def _around_seeds(docs: DataFrame, wanted: HashFilter, min_tile: int) -> DataFrame:
    """The words of each document that lie in runs which a benchmark item may have."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = words(part.column("text"))
                seeds, whole = _seeds(found.hashes, found.bounds, min_tile)
                hit = wanted.may_hold(seeds) & whole
                near = hit.copy()
                for k in range(1, min_tile):
                    near[k:] |= hit[:max(len(hit) - k, 0)]
                near_at, hit_at = map(np.flatnonzero, (near, hit))
                cut = [np.searchsorted(at, found.bounds) for at in (near_at, hit_at)]
                rows = np.flatnonzero(np.diff(cut[0]))
                places = [near_at[cut[0][i]:cut[0][i + 1]] for i in rows]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c).take(pa.array(rows)) for c in ("ident", "text_hash", "doc_id")),
                     pa.array([(p - found.bounds[i]).astype(np.int32) for p, i in zip(places, rows)], pa.list_(pa.int32())),
                     _lists([found.hashes[p] for p in places]),
                     _lists([np.unique(seeds[hit_at[cut[1][i]:cut[1][i + 1]]]) for i in rows])],
                    ["ident", "text_hash", "doc_id", "places", "tokens", "seeds"])

    return (docs.select(*identity(), F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, f"ident long, text_hash long, doc_id long, {_ARRAYS}, seeds array<long>"))


def is_leak(coverage: float = COVERAGE) -> Column:
    """Whether a row of ``benchmark_coverage`` is a leak: the document holds that share of
    the item, and ``LEAST`` words of it or all."""
    held = F.aggregate("tiles", F.lit(0), lambda total, tile: total + tile["words"])
    return (F.col("coverage") >= coverage) & ((held >= LEAST) | (F.col("coverage") >= 1))


def without_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``docs`` without the rows that hold at least ``coverage`` of a benchmark item in one stretch."""
    leaks = (benchmark_coverage(docs, benchmark, least=coverage).where(is_leak(coverage))
             .select("ident", "text_hash").distinct())
    ident, text_hash = identity()
    return docs.join(leaks, (ident == leaks["ident"]) & (text_hash == leaks["text_hash"]), "left_anti")


def leaked_documents(spark: SparkSession, base: str) -> DataFrame:
    """Documents in ``base`` that hold at least half of a benchmark item, with
    the item, the covered share and where the common passages are."""
    found = benchmark_coverage(spark.read.parquet(f"{base}/documents.parquet"),
                               spark.read.parquet(f"{base}/benchmark.parquet"), least=COVERAGE)
    return found.where(is_leak()).drop("ident", "text_hash")
