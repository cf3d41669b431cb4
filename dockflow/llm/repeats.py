"""Remove passages that occurred before, in the same or another document.

A passage is a run of a fixed number of words.  Passages begin at places that
depend only on the words around them, so one pasted into the middle of a line or
wrapped differently is compared with its first occurrence; they also begin and
end with lines, so that repeated lines go whole.  Passage digests are grouped over
the whole corpus; the earliest document keeps each passage, and later ones are
removed with their original offsets on record.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.hashing import Words, mix, raw_bytes, run_hashes, slices, words
from dockflow.llm.shared import HashFilter, Scratch, identity

#: Words that must have stood together before.
MIN_WORDS = 25
#: A passage begins at one place in so many, between words, and MAX_GAP words after the last one at the latest.
PLACE_WORDS, MAX_GAP = 4, 32
_FACTOR = np.uint64(0xC2B2AE3D27D4EB4F)


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove every run of at least ``min_words`` words that an earlier document,
    or the same document further up, already has in one piece.

    Up to a few words at either end of a run that begins or ends inside a line may
    stay, and a run hardly longer than ``min_words`` there may stay whole.
    Documents rank by doc_id (see ``shared.identity`` for rows without one; rows
    with equal doc_ids count as one document and keep each other's passages).
    Case, punctuation and spacing are ignored in the comparison.

    Returns all rows and columns of ``docs`` with the shortened ``text`` and a
    column ``removed``: an array of (start, end), the characters of the original
    text that went.  A column of that name in ``docs`` is replaced.  NULL texts
    stay NULL, and texts may end up empty.
    """
    scratch = Scratch(docs.sparkSession)
    ident, text_hash = identity()
    named = docs.select(ident, text_hash, F.col("text").cast("string"))
    known = scratch.save(
        named.select("ident", "text").mapInArrow(_passages_of(min_words), "ident long, passage long")
        .groupBy("passage").agg(F.min("ident").alias("first"), F.max("ident").alias("last"))
        .where("first < last").select("passage", "first"))
    suspects = named.select("ident", "text").mapInArrow(
        _passages_of(min_words, HashFilter(known, "passage")), "ident long, passage long")
    later = (suspects.join(known, "passage").where("ident > first")
             .groupBy("ident").agg(F.collect_set("passage").alias("_known")))
    # Rows travel as one column, so their own columns can have any names.
    rows = docs.select(F.struct("*").alias("row"), ident.alias("own"), F.col("text").cast("string").alias("old"))
    cut = (rows.join(later, rows["own"] == later["ident"], "left")
           .select("row", _cut(min_words)("old", "_known").alias("cut")))
    return cut.select(*(F.col("cut.text") if c == "text" else F.col("row").getField(c).alias(c)
                        for c in docs.columns if c != "removed"), "cut.removed")


def passages(texts: pa.Array, size: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a column of texts, hashes and first words of its passages of
    ``size`` words, and per text its range of passages."""
    found = words(texts)
    h, n = found.hashes, len(found.hashes)
    data, _ = raw_bytes(pc.utf8_lower(pc.fill_null(texts, "")))
    lines = np.searchsorted(np.flatnonzero(data == 10), found.starts)
    begins = np.zeros(n + 1, bool)
    begins[1:n] = (mix(h[:-1] * _FACTOR ^ h[1:]) % np.uint64(PLACE_WORDS) == 0) | (lines[1:] != lines[:-1])
    begins[found.bounds] = True
    gaps = np.flatnonzero(begins)
    for i in np.flatnonzero(np.diff(gaps) > MAX_GAP):
        begins[gaps[i]:gaps[i + 1]:MAX_GAP] = True
    # The last passage of each line ends with it.
    stops = np.concatenate((np.flatnonzero(lines[1:] != lines[:-1]) + 1, found.bounds[1:])) - size
    begins[stops[stops >= 0]] = True
    at = np.flatnonzero(begins[:max(n - size + 1, 0)])
    at = at[at + size <= found.bounds[np.searchsorted(found.bounds, at, side="right")]]
    return found, run_hashes(h, size)[at], at, np.searchsorted(at, found.bounds)


def _passages_of(size: int, wanted: HashFilter | None = None):
    """Pairs (ident, passage), of all passages or of those that may be wanted."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                _, hashes, _, bounds = passages(part.column("text"), size)
                ident = np.repeat(part.column("ident").to_numpy(), np.diff(bounds))
                if wanted:
                    use = wanted.may_hold(hashes)
                    ident, hashes = ident[use], hashes[use]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ident), pa.array(hashes.view(np.int64))], ["ident", "passage"])

    return run


def _cut(min_words: int):
    @F.arrow_udf("text string, removed array<struct<start:long,end:long>>")
    def shorten(texts: pa.Array, known: pa.Array) -> pa.Array:
        new, spans = [], []
        for part in slices(pa.RecordBatch.from_arrays([texts, known], ["text", "known"])):
            _shorten(part.column(0), part.column(1), min_words, new, spans)
        return pa.StructArray.from_arrays(
            [pa.array(new, pa.string()), pa.array(spans, pa.list_(pa.struct(
                [("start", pa.int64()), ("end", pa.int64())])))], ["text", "removed"])

    return shorten


def _shorten(texts: pa.Array, known: pa.Array, min_words: int, new: list, spans: list) -> None:
    found, hashes, at, bounds = passages(texts, min_words)
    _, offsets = raw_bytes(pc.utf8_lower(pc.fill_null(texts, "")))
    for i, text in enumerate(texts.to_pylist()):
        own = slice(bounds[i], bounds[i + 1])
        begins = at[own][_repeated(hashes[own], at[own], known[i], min_words)]
        gone = []
        if len(begins):
            apart = np.flatnonzero(np.diff(begins) > min_words)
            first, last = begins[np.append(0, apart + 1)], begins[np.append(apart, -1)] + min_words - 1
            text, gone = _without(text, list(zip((found.starts[first] - offsets[i]).tolist(),
                                                 (found.ends[last] - offsets[i]).tolist())))
        new.append(text)
        spans.append(gone)


def _repeated(hashes: np.ndarray, at: np.ndarray, known: pa.Scalar, size: int) -> np.ndarray:
    """Passages that an earlier document has, or that this one has before they begin."""
    _, first, same = np.unique(hashes, return_index=True, return_inverse=True)
    repeated = at - at[first[same]] >= size
    if known.is_valid:
        repeated |= np.isin(hashes, known.values.to_numpy().view(np.uint64))
    return repeated


def _without(text: str, byte_spans: list[tuple[int, int]]) -> tuple[str, list[dict]]:
    """Cut byte ranges out of a text; also returns them in characters.

    The punctuation and space that follow a removed run go with it.
    """
    data = text.encode()
    if len(text.lower().encode()) != len(data):  # lower case has other lengths: count in it
        return _without_by_character(text, byte_spans)
    kept, spans, at, chars = [], [], 0, 0
    for begin, end in byte_spans:
        before = data[at:begin].decode()
        gone = data[begin:end].decode()
        rest = data[end:end + 16].decode(errors="ignore")
        tail = len(rest) - len(rest.lstrip(" .,;:!?\n"))
        kept.append(before)
        start = chars + len(before)
        chars = start + len(gone) + tail
        spans.append({"start": start, "end": chars})
        at = end + tail
    return "".join(kept) + data[at:].decode(), spans


def _without_by_character(text: str, byte_spans: list[tuple[int, int]]) -> tuple[str, list[dict]]:
    ends = np.cumsum([len(c.lower().encode()) for c in text])
    kept, spans, at = [], [], 0
    for begin, end in byte_spans:
        start, stop = (int(x) for x in np.searchsorted(ends, [begin, end - 1], side="right"))
        kept.append(text[at:start])
        at = stop + 1
        spans.append({"start": start, "end": at})
    return "".join(kept) + text[at:], spans


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """All documents in ``base`` without the passages that came before."""
    return remove_repeats(spark.read.parquet(f"{base}/documents.parquet"))
