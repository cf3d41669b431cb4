"""Pack tokenised documents into fixed-length training sequences.

Documents are tokenised where they lie; only piece lengths are shuffled.  The
pieces are dealt into shards of bounded size, and each shard is packed by the
sum-of-squares rule: a piece goes where the squared numbers of open sequences
per remaining gap add up to the least, which keeps gaps varied and so leaves
room for whatever comes next.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CAPACITY = 4096
END_OF_DOCUMENT = 1
#: Pieces packed together; each shard leaves about one sequence part empty.
SHARD_PIECES = 16_000
MEMO_WORDS = 1_000_000
TOKENIZER_FILE = "word_bpe_49k.json"
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY,
         end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Assign every piece of every document to a sequence and a place in it.

    A document's ids end with ``end_id``; documents longer than ``capacity``
    are cut into pieces of that length, the last one shorter.  NULL and empty
    texts have the end id alone.  Repeated rows are packed as often as they
    occur.  Other columns are ignored.

    Returns doc_id, piece, start, length, ids_crc32 (of the ids as unsigned
    little-endian 32-bit numbers), sequence_id and offset (gapless from 0).
    """
    # A text has no more tokens than bytes, so this bounds the pieces of any mix of lengths.
    most = docs.agg(F.sum(1 + F.floor(F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)) / capacity))).first()[0]
    shards = max(1, math.ceil((most or 0) / SHARD_PIECES))
    pieces = tokenized_pieces(docs, tokenizer_path, capacity, end_id)

    def place(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["length", "doc_id", "piece", "ids_crc32"],
                                  ascending=[False, True, True, True], ignore_index=True)
        sequence, offset = sum_of_squares(shard["length"].to_numpy(), capacity)
        shard["sequence_id"] = shard["shard"] + sequence * shards
        shard["offset"] = offset
        return shard.drop(columns="shard")

    return (pieces.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shards)))
            .groupBy("shard").applyInPandas(place, f"{PIECES}, sequence_id long, offset long"))


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length, placed in the given order.

    With N(g) the number of open sequences with gap g, a piece of length s in a
    sequence with gap g changes the sum of N(g)**2 by 2 (N(g - s) - N(g) + 1),
    or by 1 - 2 N(g) where it fills the sequence.  The least change wins, then the
    smallest gap.  A new sequence is opened where no open one has room.
    """
    count = np.zeros(capacity + 1, np.int64)
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    opened = 0
    for i, size in enumerate(lengths.tolist()):
        change = 2 * (count[:capacity + 1 - size] - count[size:] + 1)
        change[0] = 1 - 2 * count[size]
        change[count[size:] == 0] = np.iinfo(np.int64).max
        gap = size + int(change.argmin())
        if count[gap]:
            count[gap] -= 1
            sequence[i] = open_at[gap].pop()
        else:
            gap, sequence[i] = capacity, opened
            opened += 1
        offset[i] = capacity - gap
        if gap > size:
            count[gap - size] += 1
            open_at[gap - size].append(int(sequence[i]))
    return sequence, offset


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Length and checksum of the ids of every piece of every document."""
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordEncoder(tokenizer_path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start:start + 4 * capacity]
                    rows.append((doc_id, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(
                    zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, PIECES))


class WordEncoder:
    """Token ids of a text as bytes, each word encoded once.

    The tokenizer drops white space and never joins text across it, so a text's
    ids are those of its words in turn.  The memo is bounded; words beyond it
    are encoded anew.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.memo: dict[str, bytes] = {}
        self.as_bytes = _byte_letters()

    def __call__(self, text: str) -> bytes:
        known, out = self.memo.get, []
        for word in text.replace("\n", " ").split(" "):
            ids = known(word)
            out.append(self.encode(word) if ids is None else ids)
        return b"".join(out)

    def encode(self, word: str) -> bytes:
        letters = word.rstrip(".,!%$&*#")
        if letters.isalpha() and max(letters) <= "ÿ":  # one word of the vocabulary's own splitting
            plain = letters.lower()
            ids = self.memo.get(plain)
            if ids is None:
                ids = _packed([t.id for t in self.model.tokenize(plain.encode().decode("latin-1")
                                                                  .translate(self.as_bytes))])
                self.keep(plain, ids)
            if len(letters) < len(word):
                mark = word[len(letters):]
                ids += self.memo.get(mark) or self.encode(mark)
        else:
            ids = _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        self.keep(word, ids)
        return ids

    def keep(self, word: str, ids: bytes) -> None:
        if len(self.memo) < MEMO_WORDS and len(word) <= 64:
            self.memo[word] = ids


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in byte-level vocabularies:
    printable Latin-1 characters for themselves, the others from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in plain)
    return {b: 256 + i for i, b in enumerate(others)}


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents in ``base`` packed into sequences of 4096 tokens, with the
    tokenizer from the folder in the environment variable TOKENIZER_DIR."""
    return pack(spark.read.parquet(f"{base}/documents.parquet"),
                os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
