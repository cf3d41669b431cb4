"""Near-duplicate documents: a Jaccard join over runs of five words.

MinHash values are cut into bands; texts that agree on a whole band are
candidates, and every candidate pair is then checked on its complete sets of
word runs.  Texts with the same words are handled once, however many copies
there are.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.llm.components import connected_components
from dockflow.llm.hashing import mix, shingles, slices, words
from dockflow.llm.shared import HashFilter, Scratch, identity

SHINGLE = 5
THRESHOLD = 0.8
RECALL = 0.999
MAX_HASHES = 160
#: Word runs and texts that one task compares with each other at a time.
UNIT_SHINGLES, UNIT_TEXTS = 1_000_000, 2_048


def choose_bands(threshold: float = THRESHOLD, recall: float = RECALL,
                 max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """(bands, rows): the longest bands with which a pair at the threshold still
    shares one with probability ``recall``, within ``max_hashes`` values."""
    best = (math.ceil(math.log(1 - recall) / math.log(1 - threshold)), 1)
    for rows in range(2, max_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-threshold ** rows))
        if bands * rows > max_hashes:
            break
        best = (bands, rows)
    return best


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD,
                    recall: float = RECALL) -> DataFrame:
    """Group documents whose sets of five-word runs have a Jaccard similarity of
    ``threshold`` or more.

    Returns a row per row of ``docs`` (doc_id, text; other columns are ignored):
    ident and text_hash (see ``shared.identity``), doc_id, class_id (the smallest ident
    that a chain of similar documents reaches), text_id (the smallest ident
    with the same words), copies (documents with the same words), links
    (other documents similar to this one, copies included) and linked_texts
    (different texts similar to this one).

    Texts of one to four words are compared whole; texts without any word, NULL
    and empty ones included, are similar only to identical ones.
    """
    scratch = Scratch(docs.sparkSession)
    bands = choose_bands(threshold, recall)
    sketches = scratch.save(_sketches(docs, *bands))
    candidates = connected_components(scratch, _band_links(sketches))
    texts = (sketches.groupBy("key")
             .agg(F.min("ident").alias("text_id"), F.count("*").alias("copies"),
                  F.max("size").alias("size")))
    members = scratch.save(texts.join(candidates.withColumnRenamed("node", "key"), "key"))
    found = scratch.save(_verified(docs, members, scratch.save(_parts(sketches, members)), threshold))
    joined = connected_components(
        scratch, found.where("key != root").select(F.col("key").alias("a"), F.col("root").alias("b")))
    links = (found.groupBy("key")
             .agg(F.sum("texts").alias("linked_texts"), F.sum("docs").alias("linked_docs"))
             .where("linked_texts > 0")
             .join(joined.withColumnRenamed("node", "key"), "key"))
    table = texts.join(links, "key", "left")
    classes = table.where("component is not null").groupBy("component").agg(F.min("text_id").alias("class_id"))
    table = (table.join(classes, "component", "left")
             .select("key", "text_id", "copies", F.coalesce("class_id", "text_id").alias("class_id"),
                     (F.coalesce("linked_docs", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("linked_texts", F.lit(0)).alias("linked_texts")))
    return (sketches.select("ident", "text_hash", "doc_id", "key").join(table, "key")
            .select("ident", "text_hash", "doc_id", "class_id", "text_id", "copies", "links",
                    "linked_texts"))


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without near-duplicates: of each class the document with the
    smallest ident stays, once, with all its columns."""
    similar = near_duplicates(docs, **options).where("links > 0")
    # Whole repeated rows share their name: one of those that stay is enough.
    named = similar.groupBy("ident", "text_hash").agg(F.max(F.col("ident") == F.col("class_id")).alias("leads"))
    first = named.where("leads").groupBy("ident").agg(F.min("text_hash").alias("first"))
    named = (named.join(first, "ident", "left")
             .select("ident", "text_hash", F.coalesce(F.col("leads") & (F.col("text_hash") == F.col("first")), F.lit(False)).alias("stays")))
    ident, text_hash = identity()
    # Rows travel as one column, so their own columns can have any names.
    rows = docs.select(F.struct("*").alias("row"), ident.alias("own"), text_hash.alias("own_hash"))
    judged = rows.join(named, (F.col("own") == F.col("ident")) & (F.col("own_hash") == F.col("text_hash")), "left")
    once = Window.partitionBy("own", "own_hash").orderBy("own", "own_hash")
    return (judged.where("stays is null or stays").withColumn("n", F.row_number().over(once))
            .where("n = 1 or stays is null").select("row.*"))


def _sketches(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """Per document: key (hash of all its words), size (distinct word runs) and
    a hash per band."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                key, hashes, bounds, size = _runs(part.column("text"))
                bands_of = _band_hashes(hashes, bounds, bands, rows)
                lists = pa.ListArray.from_arrays(
                    np.concatenate(([0], np.cumsum((size > 0) * bands))).astype(np.int32),
                    bands_of[size > 0].ravel().view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part.column("ident"), part.column("text_hash"), part.column("doc_id"),
                     pa.array(key.view(np.int64)), pa.array(size), lists],
                    ["ident", "text_hash", "doc_id", "key", "size", "bands"])

    return (docs.select(*identity(), F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "ident long, text_hash long, doc_id long, key long, size long, "
                             "bands array<long>"))


def _runs(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """key, word-run hashes, their range per text, and their number per text."""
    found = words(texts)
    whole = np.concatenate((np.zeros(1, np.uint64), np.cumsum(
        mix(found.hashes ^ mix(_places(found.bounds))))))
    key = mix(whole[found.bounds[1:]] - whole[found.bounds[:-1]])
    hashes, bounds = shingles(found, SHINGLE)
    for i in np.flatnonzero(np.diff(found.bounds) == 0):  # no words: the text itself counts
        text = texts[int(i)].as_py() or ""
        key[i] = mix(np.frombuffer(_digest(text), np.uint64))[0]
    return key, hashes, bounds, np.diff(bounds)


def _digest(text: str) -> bytes:
    return hashlib.blake2b(text.encode(), digest_size=8, person=b"no words").digest()


def _places(bounds: np.ndarray) -> np.ndarray:
    """For every word its number within its text."""
    counts = np.diff(bounds)
    return (np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts)).astype(np.uint64)


def _band_hashes(hashes: np.ndarray, bounds: np.ndarray, bands: int, rows: int) -> np.ndarray:
    full = np.flatnonzero(np.diff(bounds))
    out = np.zeros((len(bounds) - 1, bands), np.uint64)
    if not len(full):
        return out
    starts, low = bounds[full], hashes.astype(np.uint32)
    factors = mix(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
    for band in range(bands):
        value = np.full(len(full), band + 1, np.uint64)
        for row in range(rows):
            i = 2 * (band * rows + row)
            least = np.minimum.reduceat(low * factors[i] ^ factors[i + 1], starts)
            value = mix(value ^ (least.astype(np.uint64) + (value << np.uint64(32))))
        out[full, band] = value
    return out


def _band_links(sketches: DataFrame) -> DataFrame:
    """Link every text to the smallest text in each of its band buckets."""
    banded = sketches.select("key", F.explode("bands").alias("band"))
    shared = (banded.groupBy("band").agg(F.min("key").alias("b"), F.max("key").alias("top"))
              .where("b < top").select("band", "b"))
    return banded.join(shared, "band").where("key != b").select(F.col("key").alias("a"), "b").distinct()


def _parts(sketches: DataFrame, members: DataFrame) -> DataFrame:
    """The sets of texts to compare with each other: key, text_id, copies, size,
    part (a name for the set), blocks (how many tasks' worth it has) and, if
    the part is a band's bucket, place (the band's number) and bands.

    A part is a whole group of candidates if one task can hold it.  A larger group may be
    a chain of texts that hardly resemble each other, so it is compared bucket by
    bucket where that takes fewer copies of its texts.  Groups of true copies
    share most of their buckets and are cheaper to compare as a whole.
    """
    size = [F.count("*").alias("n"),
            F.ceil(F.greatest(F.sum("size") / UNIT_SHINGLES, F.count("*") / UNIT_TEXTS)).alias("blocks")]
    groups = members.groupBy("component").agg(*size)
    large = members.join(groups.where("blocks > 1").select("component"), "component")
    banded = (sketches.select("key", "ident", "bands").join(large, "key").where("ident = text_id")
              .dropDuplicates(["key"])
              .select("component", "key", "text_id", "copies", "size", "bands", F.posexplode("bands").alias("place", "part")))
    buckets = banded.groupBy("component", "part").agg(*size).where("n > 1")
    chains = (buckets.groupBy("component").agg(F.sum(F.col("n") * F.col("blocks")).alias("copied"))
              .join(groups, "component").where("copied < n * blocks").select("component"))
    columns = ["key", "text_id", "copies", "size", "part", "blocks", "place", "bands"]
    whole = (members.join(groups, "component").join(chains, "component", "left_anti")
             .withColumns({"part": F.col("component"), "place": F.lit(0), "bands": F.lit(None).cast("array<long>")}))
    split = banded.join(buckets.join(chains, "component").drop("n"), ["component", "part"])
    return whole.select(columns).union(split.select(columns))


def _verified(docs: DataFrame, members: DataFrame, parts: DataFrame, threshold: float) -> DataFrame:
    """Check all pairs of texts within each part on their full sets.

    A part is cut into blocks of bounded size and every pair of blocks is a
    unit of work, so no task holds more than two blocks; small parts share a
    unit.  Pairs are counted where they are found and never leave the task:
    the result has per text and unit the number of similar texts and documents,
    and a root that similar texts have in common.
    """
    total = parts.agg(F.sum("size")).first()[0] or 0
    units = max(1, math.ceil(4 * total / UNIT_SHINGLES))
    planned = parts.withColumn("block", F.pmod(F.xxhash64("key"), "blocks").cast("int"))
    sets = _full_sets(docs, members).join(planned, ["key", "text_id"])
    alone = F.col("blocks") == 1
    other = F.explode(F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int")))
    dealt = (sets.withColumn("other", other)
             .withColumn("unit", F.when(alone, F.pmod(F.xxhash64("part"), F.lit(units)))
                         .otherwise(F.col("part")))
             .select("unit", F.when(alone, -1).otherwise(F.least("block", "other")).alias("one"),
                     F.when(alone, -1).otherwise(F.greatest("block", "other")).alias("two"),
                     "part", "place", "bands", "block", "key", "copies", "runs"))

    def compare(unit: pd.DataFrame) -> pd.DataFrame:
        unit = unit.drop_duplicates(["part", "key"])
        cross = unit["one"].iloc[0] != unit["two"].iloc[0]
        out = [_similar(part, threshold, cross) for _, part in unit.groupby("part", sort=False)]
        return pd.concat(out)

    return (dealt.groupBy("unit", "one", "two")
            .applyInPandas(compare, "key long, root long, texts long, docs long"))


def _full_sets(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Word runs of one document per candidate text: text_id, key, runs."""
    wanted = HashFilter(members.select(F.xxhash64("text_id").alias("h")), "h")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(wanted.may_hold(batch.column("h").to_numpy())))
            for part in slices(batch):
                key, hashes, bounds, _ = _runs(part.column("text"))
                sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("ident"), pa.array(key.view(np.int64)), pa.array(sets, pa.binary())],
                    ["text_id", "key", "runs"])

    ident, _ = identity()
    return (docs.select(ident, F.col("text").cast("string"))
            .withColumn("h", F.xxhash64("ident"))
            .mapInArrow(run, "text_id long, key long, runs binary"))


def _similar(group: pd.DataFrame, threshold: float, cross: bool) -> pd.DataFrame:
    """Count each text's similar texts; with ``cross``, only across two blocks.

    In a band's bucket a pair counts only if it shares no earlier band.
    """
    keys, copies = group["key"].to_numpy(), group["copies"].to_numpy()
    sets = [np.frombuffer(x, np.uint64) for x in group["runs"]]
    sizes = np.array([len(x) for x in sets])
    n = len(sets)
    if n == 2:
        common = len(np.intersect1d(*sets, assume_unique=True))
        near = np.array([[False, True], [True, False]]) & (common >= threshold * (sizes.sum() - common))
    else:
        near = _overlaps(sets, sizes)
        near = near >= threshold * (sizes[:, None] + sizes[None, :] - near) - 1e-6
        np.fill_diagonal(near, False)
    if cross:
        block = group["block"].to_numpy()
        near &= block[:, None] != block[None, :]
    for place in range(group["place"].iloc[0]):
        band = np.array([x[place] for x in group["bands"]])
        near &= band[:, None] != band[None, :]
    root, frontier = np.full(n, -1), None
    for i in range(n):
        if root[i] < 0:
            root[i], frontier = i, np.array([i])
            while len(frontier):
                reached = near[frontier].any(axis=0) & (root < 0)
                root[reached], frontier = i, np.flatnonzero(reached)
    return pd.DataFrame({"key": keys, "root": keys[root], "texts": near.sum(axis=1),
                         "docs": near @ copies})


def _overlaps(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Size of the intersection of every two sets, by products of 0/1 matrices
    over the values that occur more than once."""
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, value, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    column = (np.cumsum(shared) - 1)[value]
    use = shared[value]
    owner, column = owner[use], column[use]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    width = max(256, 8_000_000 // len(sets))
    for begin in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [begin, begin + width])
        part = np.zeros((len(sets), min(width, int(shared.sum()) - begin)), np.float32)
        part[owner[a:b], column[a:b] - begin] = 1
        out += part @ part.T
    return out


def near_duplicate_classes(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate class and number of links of every document in ``base``."""
    return near_duplicates(spark.read.parquet(f"{base}/documents.parquet")).drop("ident", "text_hash")
