"""Document fingerprints: a Merkle tree over sections, paragraphs and sentences.

Blank lines separate sections and line breaks separate paragraphs.  A paragraph
is cut after sentence ends, and runs without one after 40 characters, so that
an edit inside a long paragraph changes few leaves.  Equal roots mean equal
texts; where roots differ, the branches that differ show where the edit is.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEAF = re.compile(r"[^.!?]{1,40}[.!?]*|[.!?]+")
LEAF_BYTES = 4
#: Neighbouring documents are compared in ranges of about this many, in at most
#: MAX_RANGES ranges, whose limits every task knows.
RANGE_ROWS, MAX_RANGES = 5_000, 20_000
_NO_ID = -2**63


def fingerprint(text: str | None) -> str:
    """The root of the text's tree, then a short digest of each leaf:
    ``root:leaf leaf.leaf..leaf`` with "." between paragraphs and ".." between
    sections.  NULL counts as empty text.
    """
    sections, tree = hashlib.sha256(), []
    for section in (text or "").split("\n\n"):
        paragraphs, branch = hashlib.sha256(), []
        for paragraph in section.split("\n"):
            leaves = [hashlib.sha256(leaf.encode()).digest()
                      for leaf in LEAF.findall(paragraph)]
            paragraphs.update(hashlib.sha256(b"".join(leaves)).digest())
            branch.append(b"".join(x[:LEAF_BYTES] for x in leaves).hex(" ", LEAF_BYTES) if leaves else "")
        sections.update(paragraphs.digest())
        tree.append(".".join(branch))
    return f"{sections.hexdigest()}:{'..'.join(tree)}"


def leaves(print_: str) -> Counter:
    """The leaf digests of a fingerprint, with how often each occurs."""
    return Counter(print_.partition(":")[2].replace(".", " ").split())


def likeness(one: str, other: str) -> float:
    """Share of leaves that two fingerprints have in common, from 0 to 1.

    Fingerprints with equal roots have 1; an empty text has nothing in common
    with any other.
    """
    return 1.0 if one.partition(":")[0] == other.partition(":")[0] else _shared(leaves(one), leaves(other))


def _shared(one: Counter, other: Counter) -> float:
    few, many = sorted((one, other), key=len)
    common = sum(min(n, many[leaf]) for leaf, n in few.items() if leaf in many)
    total = one.total() + other.total()
    return 2 * common / total if total else 0.0


def differing_paragraphs(one: str, other: str) -> list[tuple[int, int]]:
    """(section, paragraph) places where the trees of two texts differ."""
    def branches(print_: str) -> dict[tuple[int, int], str]:
        return {(i, j): paragraph for i, section in enumerate(print_.partition(":")[2].split(".."))
                for j, paragraph in enumerate(section.split("."))}

    a, b = branches(one), branches(other)
    return sorted(place for place in a.keys() | b.keys() if a.get(place) != b.get(place))


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint of every row of ``docs`` (doc_id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([fingerprint(x.as_py()) for x in batch.column(1)], pa.string())],
                ["doc_id", "fingerprint"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, fingerprint string"))


def edit_sensitivity(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and the same text with its second half replaced by
    the beginning of the next document's, to see how far fingerprints tell edits.

    The next document is the one with the next smaller doc_id; after the last
    comes the first.  Rows with equal doc_ids follow each other by their text,
    and rows without one come last.  NULL texts count as empty.  A single row is
    its own next.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next (likeness to the edited text and to the next).
    """
    return (_dealt_in_ranges(docs).mapInArrow(
        _compare_neighbours, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                             "edited_fingerprint string, near_edited double, near_next double"))


def _dealt_in_ranges(docs: DataFrame) -> DataFrame:
    """Ranges of doc_ids, each in falling order in one partition and followed by
    its guest: the row that comes next but belongs to another range.

    Limits are found from the doc_ids alone and are doc_ids themselves, so the
    first row of a range is known beforehand and each text is shuffled once.
    """
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID))
    ids = docs.select(order.alias("order"))
    ranges = min(MAX_RANGES, max(1, ids.count() // RANGE_ROWS))
    shares = [i / ranges for i in range(1, ranges)]
    *limits, last = ids.agg(F.percentile_approx("order", [*shares, 1.0], 20 * ranges)).first()[0] or [0]
    limits = np.unique(np.array([x for x in limits if x < last], np.int64))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("order").to_numpy()
            home = np.searchsorted(limits, at)
            yield _with(batch, home, False)
            first = np.append(limits, last)[home] == at
            if first.any():
                yield _with(batch.filter(pa.array(first)), (home[first] + 1) % (len(limits) + 1), True)

    return (docs.select(F.col("doc_id").cast("long"), order.alias("order"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
            .mapInArrow(deal, "doc_id long, order long, text string, range long, guest boolean")
            .repartition("range")
            .sortWithinPartitions("range", "guest", F.desc("order"), "text"))


def _with(batch: pa.RecordBatch, home: np.ndarray, guest: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [*batch.columns, pa.array(home), pa.array(np.full(len(home), guest))],
        ["doc_id", "order", "text", "range", "guest"])


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    before = None
    for batch in batches:
        out = []
        for doc_id, text, home, guest in zip(
                batch.column("doc_id").to_pylist(), batch.column("text"),
                batch.column("range").to_pylist(), batch.column("guest").to_pylist()):
            if guest and before is None:
                continue  # only the first guest is anyone's next
            text = text.as_py()
            print_ = fingerprint(text)
            now = (home, doc_id, text, print_, leaves(print_))
            if before is not None and before[0] == home:
                out.append(_edited(*before[1:], *now[2:]))
            before = None if guest else now
        yield pa.RecordBatch.from_pylist(out, schema=_COMPARED)


def _edited(doc_id: int | None, text: str, print_: str, own: Counter,
            next_text: str, next_print: str, next_leaves: Counter) -> dict:
    half = len(text) // 2
    edited = text[:len(text) - half] + next_text[:half]
    edited_print = fingerprint(edited)
    return {"doc_id": doc_id, "n_chars": len(text),
            "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
            "fingerprint": print_, "edited_fingerprint": edited_print,
            "near_edited": 1.0 if edited == text else _shared(own, leaves(edited_print)),
            "near_next": 1.0 if print_ == next_print else _shared(own, next_leaves)}


_COMPARED = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                       ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                       ("near_edited", pa.float64()), ("near_next", pa.float64())])


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of all documents in ``base`` and of their half-edited texts."""
    return edit_sensitivity(spark.read.parquet(f"{base}/documents.parquet"))
