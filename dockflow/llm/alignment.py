"""Align the tokens of two tokenizers over the same text.

Which bytes each token covers is a sparse 0/1 matrix per tokenizer, tokens by bytes.
The product of one with the other's transpose gives the overlap links.  Where no overlap
crosses the end of a token, both tokenizers have a border: these borders cut the tokens into
groups, and products of the matrices of ids by groups give the links within groups.

Both tokenizers always have a border where a space follows other characters, so texts
are aligned word by word, and repeated words once.  Per id pair the documents that hold
it are counted; the counts then rank each document's own links.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache, partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.llm.byte_pairs import VOCABULARY_FILE, BytePairs
from dockflow.llm.hashing import slices
from dockflow.llm.resampling import kth_largest
from dockflow.llm.shared import Scratch, identity

PIECE_FILE = "piece_bpe_32k.model"
#: Words that a process remembers before it drops the least used, and bytes of text aligned at a time.
MEMO_WORDS, SLICE = 300_000, 1 << 21
#: Id pairs whose counts every task gets; those of the others are joined.
COMMON_PAIRS = 1_000_000
#: A word ends before a space, unless that follows other white space.
_UNITS = re.compile(r" *[^ ]+(?:(?<=\s) +[^ ]*)*| +")


class Sparse(NamedTuple):
    """A sparse matrix in compressed rows: row i has ``values[k]`` in column
    ``columns[k]`` for k in ``starts[i]:starts[i + 1]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int


def compressed(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, height: int, width: int) -> Sparse:
    """Build compressed rows from entries in any order; entries for one place add up."""
    key = rows * width + columns
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.diff(key, prepend=-1))
    values = np.add.reduceat(values[order], first) if len(key) else values
    rows, columns = np.divmod(key[first], max(width, 1))
    return Sparse(np.searchsorted(rows, np.arange(height + 1)), columns, values, width)


def product(a: Sparse, b: Sparse) -> Sparse:
    """a times b, row by row: every entry of a row of ``a`` takes the row of ``b`` that its
    column names, and what falls on the same column adds up."""
    sizes = b.starts[a.columns + 1] - b.starts[a.columns]
    before = np.cumsum(sizes) - sizes
    take = np.arange(sizes.sum()) + np.repeat(b.starts[a.columns] - before, sizes)
    height = len(a.starts) - 1
    rows = np.repeat(np.repeat(np.arange(height), np.diff(a.starts)), sizes)
    return compressed(rows, b.columns[take], np.repeat(a.values, sizes) * b.values[take], height, b.width)


def transposed(a: Sparse) -> Sparse:
    rows = np.repeat(np.arange(len(a.starts) - 1), np.diff(a.starts))
    return compressed(a.columns, rows, a.values, a.width, len(a.starts) - 1)


def coverage(ends: np.ndarray) -> Sparse:
    """Tokens by bytes, for tokens that follow each other and end at ``ends``."""
    size = int(ends[-1]) if len(ends) else 0
    return Sparse(np.concatenate(([0], ends)), np.arange(size), np.ones(size, np.int64), size)


def groups(overlap: Sparse) -> tuple[np.ndarray, np.ndarray]:
    """The group of every token of both sides, from their overlap links.

    A token opens a group if all tokens that it overlaps come after those that the
    token before it overlaps.
    """
    low, high = overlap.columns[overlap.starts[:-1]], overlap.columns[overlap.starts[1:] - 1]
    opens = np.concatenate(([True], low[1:] > high[:-1]))[:len(low)]
    left = np.cumsum(opens) - 1
    right = np.zeros(overlap.width, np.int64)
    right[overlap.columns] = np.repeat(left, np.diff(overlap.starts))
    return left, right


class Aligner:
    """Two tokenizers, and what their alignment gave for the words seen so far."""

    def __init__(self, byte_path: str, piece_path: str):
        self.bytes = BytePairs(byte_path, marks=False, memo=100_000)
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        if any("▁" in name.lstrip("▁") for name in names):
            raise ValueError("the vocabulary has pieces that go on after a space")
        self.piece_bytes = [bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode()
                            for i, name in enumerate(names)]
        self.space = [self.pieces.piece_to_id("▁")]
        self.width, self.height = len(names), max(self.bytes.token_bytes) + 1
        self.lengths_a = np.array([len(self.bytes.token_bytes.get(i, b"")) for i in range(self.height)])
        self.lengths_b = np.array(list(map(len, self.piece_bytes)))
        # Every id with what may follow it where groups are written out.
        self.written = [f"{i}{after}".encode() for ids, end in ((self.height, "|"), (self.width, ";"))
                        for i in range(ids) for after in (",", end)]
        self.known: dict[str, int] = {}
        self.texts: list[bytes | None] = []
        self.used, self.sizes = np.zeros(0, np.int64), np.zeros((0, 4), np.int64)
        none = np.zeros(0, np.int64)
        self.links = Sparse(np.zeros(1, np.int64), none, none, self.height * self.width)

    def forget(self) -> None:
        """Keep the most used third of the words."""
        keep = np.sort(np.argsort(-self.used, kind="stable")[:MEMO_WORDS // 3])
        names = list(self.known)
        self.known = {names[i]: n for n, i in enumerate(keep.tolist())}
        self.texts = [self.texts[i] for i in keep.tolist()]
        self.used, self.sizes = self.used[keep] // 2, self.sizes[keep]
        one = np.ones(len(keep), np.int64)
        self.links = product(Sparse(np.arange(len(keep) + 1), keep, one, len(names)), self.links)

    def learn(self, units: list[str]) -> None:
        """Align words that are not known yet, all in one product."""
        a = [self.bytes.encode_words(unit) for unit in units]
        b = self.pieces.encode([unit[1:] for unit in units], num_threads=1)  # it puts a space in front
        b = [ids or self.space for ids in b]
        same = [b"".join(map(self.piece_bytes.__getitem__, ids)) == unit.encode() for ids, unit in zip(b, units)]
        at = np.flatnonzero(same)
        if len(at) < len(units):
            a, b = ([ids[i] for i in at.tolist()] for ids in (a, b))
        ids_a = np.frombuffer(b"".join(a), "<u4").astype(np.int64)
        ids_b = np.fromiter(chain.from_iterable(b), np.int64)
        unit_a, unit_b = (np.repeat(np.arange(len(at)), np.fromiter(map(len, ids), np.int64, len(at)) // size)
                          for ids, size in ((a, 4), (b, 1)))
        overlap = product(coverage(np.cumsum(self.lengths_a[ids_a])), transposed(coverage(np.cumsum(self.lengths_b[ids_b]))))
        in_a, in_b = groups(overlap)

        # Rows are the distinct ids of each word, however often a long group repeats them.
        key_a, row_a = np.unique(unit_a * self.height + ids_a, return_inverse=True)
        key_b, row_b = np.unique(unit_b * self.width + ids_b, return_inverse=True)
        count = int(in_a[-1]) + 1 if len(in_a) else 0
        links = product(compressed(row_a, in_a, np.ones(len(row_a), np.int64), len(key_a), count),
                        compressed(in_b, row_b, np.ones(len(row_b), np.int64), count, len(key_b)))
        unit, first = np.divmod(np.repeat(key_a, np.diff(links.starts)), self.height)
        links = compressed(at[unit], first * self.width + key_b[links.columns] % self.width, links.values,
                           len(units), self.links.width)

        for unit in units:
            self.known[unit] = len(self.known)
        sizes, texts = np.zeros((len(units), 4), np.int64), [None] * len(units)
        opens = np.flatnonzero(np.diff(in_a, prepend=-1))
        for column, owner in enumerate((unit_a, unit_b, unit_a[opens])):
            sizes[at, column] = np.bincount(owner, minlength=len(at))
        sizes[:, 3] = _sums(links.values, links.starts)
        for i, text in zip(at.tolist(), self._groups_text(ids_a, in_a, unit_a, ids_b, in_b, len(at))):
            texts[i] = text
        self.texts += texts
        self.sizes = np.concatenate((self.sizes, sizes))
        self.used = np.concatenate((self.used, np.zeros(len(units), np.int64)))
        self.links = Sparse(np.concatenate((self.links.starts, self.links.starts[-1] + links.starts[1:])),
                            np.concatenate((self.links.columns, links.columns)),
                            np.concatenate((self.links.values, links.values)), links.width)

    def _groups_text(self, ids_a, in_a, unit_a, ids_b, in_b, units: int) -> list[bytes]:
        """Each word's groups as text: ids of one side, a bar, ids of the other."""
        place_a = np.arange(len(ids_a)) + np.searchsorted(in_b, in_a)
        place_b = np.arange(len(ids_b)) + np.searchsorted(in_a, in_b, side="right")
        parts = np.empty(len(ids_a) + len(ids_b), np.int64)
        parts[place_a] = 2 * ids_a + (np.diff(in_a, append=-1) != 0)
        parts[place_b] = 2 * (self.height + ids_b) + (np.diff(in_b, append=-1) != 0)
        written = list(map(self.written.__getitem__, parts.tolist()))
        ends = np.concatenate(([0], np.cumsum(np.fromiter(map(len, written), np.int64, len(written)))))
        begins = ends[place_a[np.flatnonzero(np.diff(unit_a, prepend=-1))]].tolist() + [int(ends[-1])]
        text = b"".join(written)
        return [text[a:b - 1] for a, b in zip(begins, begins[1:])]

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], Sparse]:
        """Sizes and checksum of every text's groups, and its links by id pair."""
        split = [_UNITS.findall(f" {text}") if text else [] for text in texts]
        if len(self.known) > MEMO_WORDS:
            self.forget()
        every = list(chain.from_iterable(split))
        known = list(map(self.known.get, every))
        if None in known:
            self.learn(list(dict.fromkeys(unit for unit, i in zip(every, known) if i is None)))
            known = list(map(self.known.__getitem__, every))
        at = np.array(known, np.int64)
        self.used += np.bincount(at, minlength=len(self.used))
        starts = np.cumsum([0, *map(len, split)])
        written = list(map(self.texts.__getitem__, known))
        whole, sums = np.zeros(len(texts), bool), []
        for i, (a, b) in enumerate(zip(starts.tolist(), starts[1:].tolist())):
            words = written[a:b]
            whole[i] = a < b and None not in words
            sums.append(hashlib.sha256(b";".join(words)).hexdigest() if whole[i] else "")
        text = np.repeat(np.arange(len(texts)), np.diff(starts))
        use = whole[text]
        uses = compressed(text[use], at[use], np.ones(use.sum(), np.int64), len(texts), len(self.texts))
        sizes = np.stack([_sums(self.sizes[at, k] * use, starts) for k in range(4)])
        return sizes, sums, product(uses, self.links)


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of each row of compressed values."""
    sums = np.concatenate(([0], np.cumsum(values)))[starts]
    return sums[1:] - sums[:-1]


@cache
def aligner(byte_path: str, piece_path: str) -> Aligner:
    """One aligner per Python process, so that tasks share what it remembers."""
    return Aligner(byte_path, piece_path)


def aligned(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """Align two tokenizers over every text and rate the links by their use in all documents.

    ``docs`` has doc_id and text; other columns are ignored.  The first tokenizer reads a
    space and the text; the second adds that space itself.  Returns per row doc_id, n_a and n_b
    (tokens), n_groups, n_links (pairs of tokens that share a group), n_best (links whose id
    pair occurs in most documents among those with the same first id), count_sum (documents
    that hold a link's id pair, summed over links) and groups_sha256.  NULL and empty texts,
    and those that a tokenizer changes, have no tokens: zeros and an empty checksum.  Repeated rows
    count as documents of their own.
    """
    scratch = Scratch(docs.sparkSession)
    found = scratch.save(docs.select(*identity(), F.col("doc_id").cast("long"), F.col("text").cast("string"))
                         .mapInArrow(partial(_align, byte_path=byte_path, piece_path=piece_path),
                                     "ident long, text_hash long, doc_id long, n_a long, n_b long, n_groups long, n_links long, "
                                     "groups_sha256 string, pairs array<long>, links array<long>"))
    width = sentencepiece.SentencePieceProcessor(model_file=piece_path).get_piece_size()
    counts = found.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs"))
    most = F.max("docs").over(Window.partitionBy(F.floor(F.col("pair") / width)))
    counts = scratch.save(counts.select("pair", "docs", (F.col("docs") == most).alias("best")))
    least = kth_largest(counts, "docs", COMMON_PAIRS + 1) if counts.count() > COMMON_PAIRS else 0
    common = counts.where(F.col("docs") > least).orderBy("pair").toArrow()  # at most COMMON_PAIRS rows
    rated = found.mapInArrow(partial(_rate, pairs=common["pair"].to_numpy(), docs=common["docs"].to_numpy(),
                                     best=common["best"].to_numpy()),
                             "ident long, text_hash long, doc_id long, n_a long, n_b long, n_groups long, n_links long, "
                             "groups_sha256 string, n_best long, count_sum long, rare array<struct<pair:long,links:long>>")
    if least == 0:
        more = rated.withColumns({"more_best": F.lit(0), "more_sum": F.lit(0)})
    else:
        rated = scratch.save(rated)
        rare = (rated.select("ident", "text_hash", "rare").where(F.size("rare") > 0).distinct()
                .select("ident", "text_hash", F.inline("rare")).join(counts, "pair").groupBy("ident", "text_hash")
                .agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("more_best"),
                     F.sum(F.col("links") * F.col("docs")).alias("more_sum")))
        more = rated.join(rare, ["ident", "text_hash"], "left")
    total = lambda known, rest: (F.col(known) + F.coalesce(rest, F.lit(0))).cast("long").alias(known)
    return more.select("doc_id", "n_a", "n_b", "n_groups", "n_links", total("n_best", "more_best"),
                       total("count_sum", "more_sum"), "groups_sha256")


def _align(batches: Iterator[pa.RecordBatch], byte_path: str, piece_path: str) -> Iterator[pa.RecordBatch]:
    tool = aligner(byte_path, piece_path)
    for batch in batches:
        for part in slices(batch, limit=SLICE):
            sizes, sums, links = tool.align([text or "" for text in part.column("text").to_pylist()])
            lists = [pa.ListArray.from_arrays(links.starts.astype(np.int32), x) for x in (links.columns, links.values)]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in ("ident", "text_hash", "doc_id")), *map(pa.array, sizes), pa.array(sums, pa.string()), *lists],
                ["ident", "text_hash", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "links"])


def _rate(batches: Iterator[pa.RecordBatch], pairs: np.ndarray, docs: np.ndarray,
          best: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sum the counts of each row's links; pairs that are not given are passed on."""
    pairs, docs, best = np.append(pairs, 1 << 62), np.append(docs, 0), np.append(best, False)
    for batch in batches:
        lists = batch.column("pairs")
        starts, found, links = lists.offsets.to_numpy(), lists.values.to_numpy(), batch.column("links").values.to_numpy()
        at = np.searchsorted(pairs, found)
        known = pairs[at] == found
        sums = [np.concatenate(([0], np.cumsum(np.where(known, links * factor[at], 0)))) for factor in (best, docs)]
        gone = np.concatenate(([0], np.cumsum(~known)))[starts].astype(np.int32)
        rare = pa.ListArray.from_arrays(gone, pa.StructArray.from_arrays([found[~known], links[~known]], ["pair", "links"]))
        names = ["ident", "text_hash", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
        yield pa.RecordBatch.from_arrays(
            [*map(batch.column, names), *(pa.array(s[starts[1:]] - s[starts[:-1]]) for s in sums), rare],
            [*names, "n_best", "count_sum", "rare"])


def aligned_documents(spark: SparkSession, base: str) -> DataFrame:
    """Alignment of two vocabularies over all documents in ``base``, with the tokenizers from
    the folder in the environment variable TOKENIZER_DIR."""
    folder = os.environ["TOKENIZER_DIR"]
    return aligned(spark.read.parquet(f"{base}/documents.parquet"),
                   os.path.join(folder, VOCABULARY_FILE), os.path.join(folder, PIECE_FILE))
