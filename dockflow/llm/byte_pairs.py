"""Encode text with a byte-level BPE vocabulary while it streams by, and decode it.

Merge rules apply in order of rank, so later text can change earlier tokens, but only
so far back: ``sufficient_lookahead`` derives from the rules how many bytes.  Tokens
that end further back are emitted at once, and only what follows them is held.  The
decoder is a state machine over bytes that gives out characters as they complete.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from itertools import repeat
from typing import Any

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY_FILE = "byte_bpe_50k.json"
#: Characters that a text is fed in at a time, and of a run without a break that are merged at a time.
PIECE, WINDOW = 1 << 16, 1024
#: Words whose ids a process remembers, at most twice as many.
MEMO_WORDS = 400_000
#: How texts are cut before merging; merges never cross these cuts.  Letters and numbers
#: are those of the regex package, which may know a newer Unicode version than others.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Coarser parts: where white space follows other characters, ``WORDS`` always cuts.
_PARTS = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
#: Characters of following text that can change where ``WORDS`` cuts.
_REACH = 3
_NO_RULE, _ID = 1 << 62, (1 << 24) - 1


def sufficient_lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """Bytes of following text after which no token can change any more.

    ``merges`` are the rules by rank, each with one letter per byte.  Compare a text's
    merges under two continuations.  They agree up to a border, at first the end of the
    known text.  Only a rule (u, v) that applies across the border in one of them moves it,
    by the length of u, and then the token right of it begins with u.  A later rule can move
    it again only if its own v began with such a token.  The longest chain of such moves is
    the answer; rules come by rank, so one pass finds it.
    """
    moved: dict[str, int] = {}  # by the token that a border was moved across
    first: dict[str, str] = {}  # the left part that each token was made of
    for left, right in merges:
        far, begin = 0, right
        while begin:
            far, begin = max(far, moved.get(begin, 0)), first.get(begin)
        moved[left] = max(moved.get(left, 0), far + len(left))
        if first.setdefault(left + right, left) != left:
            raise ValueError(f"two rules make the token {left + right!r}")
    return max(moved.values(), default=0)


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies:
    printable Latin-1 characters for themselves, the others from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: chr(b if b in plain else next(others)) for b in range(256)}


class Memo(dict):
    """What ``make`` gives for a word, remembered.  When full, it keeps the words that
    were used since it was last full."""

    def __init__(self, make: Callable[[str], Any], size: int):
        super().__init__()
        self.make, self.size, self.older = make, size, {}

    def __missing__(self, word: str) -> Any:
        made = self.older.pop(word, None)
        if made is None:
            made = self.make(word)
        if len(word) <= 64:
            if len(self) >= self.size:
                self.older = dict(self)
                self.clear()
            self[word] = made
        return made


class BytePairs:
    """A byte-level BPE vocabulary from a ``tokenizers`` file.

    With ``marks``, the file's special strings inside texts get their own ids; otherwise
    they are ordinary text.  Ids travel as little-endian unsigned 32-bit numbers.
    """

    def __init__(self, path: str, marks: bool = True, memo: int = MEMO_WORDS):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        ids, added = spec["model"]["vocab"], spec["added_tokens"]
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"]) for t in added):
            raise ValueError("special strings with white space or conditions around them are not supported")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        letters = byte_letters()
        back = {letter: byte for byte, letter in letters.items()}
        self.lookahead = sufficient_lookahead(merges)
        self.single = [ids[letters[byte]] for byte in range(256)]
        self.rules = {(ids[a], ids[b]): rank << 24 | ids[a + b] for rank, (a, b) in enumerate(merges)}
        self.token_bytes = {i: bytes(back[letter] for letter in token) for token, i in ids.items()}
        self.token_bytes |= {t["id"]: t["content"].encode() for t in added}
        self.marks = {t["content"]: t["id"].to_bytes(4, "little") for t in added} if marks else {}
        self.mark = re.compile("|".join(map(re.escape, self.marks)) or "(?!)")
        self.reach = max(_REACH, *map(len, self.marks), 0)
        self.words = Memo(self._word, memo)
        self.parts = Memo(self.encode_words, memo)

    def encode(self, pieces: Iterable[str]) -> Iterator[bytes]:
        """Ids of a text that arrives in pieces, as soon as they are final."""
        held = ""
        for piece in pieces:
            text, begin = held + piece, 0
            for mark in self.mark.finditer(text):
                yield self._closed(_PARTS.findall(text[begin:mark.start()])) + self.marks[mark[0]]
                begin = mark.end()
            parts = _PARTS.findall(text[begin:] if begin else text)
            held = parts.pop() if parts else ""
            yield self._closed(parts)
            if len(held) > 2 * WINDOW:
                ids, held = self._begun(held)
                yield ids
        yield self._closed([held])

    def decode(self, pieces: Iterable[bytes]) -> Iterator[str]:
        """The text of ids that arrive in pieces, each character once its last byte is there.
        Bytes that belong to no character become U+FFFD."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in pieces:
            yield state.decode(b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())))
        yield state.decode(b"", True)

    def encode_words(self, text: str) -> bytes:
        """Ids of a whole short text without special strings."""
        return b"".join(map(self.words.__getitem__, WORDS.findall(text)))

    def _closed(self, parts: list[str]) -> bytes:
        return b"".join(map(self.parts.__getitem__, parts))

    def _begun(self, part: str) -> tuple[bytes, str]:
        """Final ids of a long part that goes on, and the text that they leave over."""
        out, begin = [], 0
        for word in WORDS.finditer(part):
            if word.end() > len(part) - self.reach:
                ids, rest = self._run(word[0])
                return b"".join([*out, ids]), rest + part[word.end():]
            out.append(self.words[word[0]])
            begin = word.end()
        return b"".join(out), part[begin:]

    def _word(self, word: str) -> bytes:
        ids, rest = self._run(word) if len(word) > WINDOW else (b"", word)
        return ids + packed(self._merged(rest.encode()))

    def _run(self, word: str) -> tuple[bytes, str]:
        """Ids of a word's beginning that lie beyond the lookahead, and its last characters."""
        out, size = [], WINDOW
        while len(word) > size:
            raw = word[:size].encode()
            ids, end, cut = self._merged(raw), 0, (0, 0)
            for n, token in enumerate(ids, 1):
                end += len(self.token_bytes[token])
                if end > len(raw) - self.lookahead:
                    break
                if raw[end] & 0xC0 != 0x80:  # between two characters
                    cut = n, end
            if not cut[0]:
                size *= 2
                continue
            out += ids[:cut[0]]
            word, size = raw[cut[1]:].decode() + word[size:], WINDOW
        return packed(out), word

    def _merged(self, raw: bytes) -> list[int]:
        """Apply the rules to a run of bytes: always the one of least rank, leftmost first."""
        rule, ids = self.rules.get, list(map(self.single.__getitem__, raw))
        ranks = list(map(rule, zip(ids, ids[1:]), repeat(_NO_RULE)))
        while ranks and (best := min(ranks)) < _NO_RULE:
            i = ranks.index(best)
            ids[i:i + 2] = [best & _ID]
            del ranks[i]
            if i:
                ranks[i - 1] = rule((ids[i - 1], ids[i]), _NO_RULE)
            if i < len(ranks):
                ranks[i] = rule((ids[i], ids[i + 1]), _NO_RULE)
        return ids


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit numbers."""
    return struct.pack(f"<{len(ids)}I", *ids)


@cache
def vocabulary(path: str, marks: bool = True) -> BytePairs:
    """One vocabulary per Python process, so that tasks share what it remembers."""
    return BytePairs(path, marks)


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """Encode every text and decode its ids again.

    ``docs`` has doc_id and text; other columns are ignored.  Returns per row doc_id,
    n_tokens, ids_sha256 (of the ids as little-endian unsigned 32-bit numbers) and
    decoded_sha256 (of the decoded text in UTF-8).  NULL and empty texts have no ids;
    repeated rows give equal rows.  ``path`` must exist on every machine.
    """
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(partial(_digests, path=path),
                        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"))


def _digests(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    pairs = vocabulary(path)
    for batch in batches:
        rows = []
        for text in batch.column(1):
            text, ids, decoded, size = text.as_py() or "", hashlib.sha256(), hashlib.sha256(), 0

            def emitted() -> Iterator[bytes]:
                nonlocal size
                for part in pairs.encode(text[i:i + PIECE] for i in range(0, len(text), PIECE)):
                    ids.update(part)
                    size += len(part)
                    yield part

            for part in pairs.decode(emitted()):
                decoded.update(part.encode())
            rows.append((size // 4, ids.hexdigest(), decoded.hexdigest()))
        columns = list(zip(*rows)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(columns[0], pa.int64()), *(pa.array(c, pa.string()) for c in columns[1:])],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Number and checksum of every document's tokens, and the checksum of the text they
    decode to, with the vocabulary from the folder in the environment variable TOKENIZER_DIR."""
    return round_trip(spark.read.parquet(f"{base}/documents.parquet"),
                      os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
