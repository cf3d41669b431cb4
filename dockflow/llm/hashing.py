"""Vectorised word hashing over Arrow text columns.

A word is a run of letters and digits; characters outside ASCII count as letters
unless they are punctuation or spaces.  In scripts written without spaces between
words, each character is a word.  Words are compared in lower case.  All functions
work on whole columns of text without creating a Python object per word.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_FOLD = np.uint64(0xD6E8FEB86659FD93)
IS_WORD = np.zeros(256, bool)
IS_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
#: Scripts written without spaces: South-East Asian ones, kana, bopomofo and Chinese characters.
_UNSPACED = [(0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19DF), (0x1A20, 0x1AAF),
             (0x2E80, 0x2FDF), (0x3005, 0x3007), (0x3021, 0x312F), (0x31A0, 0x31BF), (0x31F0, 0x31FF), (0x3400, 0x4DBF),
             (0x4E00, 0x9FFF), (0xA980, 0xA9FF), (0xAA60, 0xAA7F), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF)]
_GAP, _LETTER, _ALONE, _MARK = range(4)
_known = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Words(NamedTuple):
    """Words of a text column: hash and byte range of each, and per text the
    range ``bounds[i]:bounds[i + 1]`` of its words.  ``heads`` has one array of
    hashes of the words' first bytes for each requested length."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    heads: list[np.ndarray]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes evenly."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: str = "text",
           limit: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes) // limit
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(sizes)]
    for begin, end in zip(cuts, cuts[1:]):
        if end > begin:
            yield batch.slice(begin, end - begin)


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column without NULLs, and where each text begins."""
    wide = isinstance(texts, pa.LargeStringArray)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def words(texts: pa.Array, heads: tuple[int, ...] = (), ascii_only: bool = False) -> Words:
    """Hash every word of a text column (NULL counts as empty).

    With ``ascii_only``, only A to Z are lower-cased and every character outside ASCII
    is a letter."""
    texts = pc.fill_null(texts, "")
    data, offsets = raw_bytes((pc.ascii_lower if ascii_only else pc.utf8_lower)(texts))
    parts, begin = [], 0
    while begin < len(data):
        end = begin + BLOCK
        while end < len(data):  # no word is cut in two
            gap = np.flatnonzero(~IS_WORD[data[end:end + 4096]])
            end += gap[0] if len(gap) else 4096
            if len(gap):
                break
        end = min(end, len(data))
        first, last = np.searchsorted(offsets, [begin, end])
        parts.append(_block(data[begin:end], offsets[first:last] - begin, begin, heads, ascii_only))
        begin = end
    if not parts:
        none = np.empty(0, np.uint64)
        return Words(none, none.view(np.int64), none.view(np.int64),
                     np.zeros(len(texts) + 1, np.int64), [none] * len(heads))
    hashes, starts, ends, *more = (np.concatenate(x) for x in zip(*parts))
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), more)


@cache
def _kinds() -> np.ndarray:
    """Kind of every character: a gap, part of a word, a word of its own, or a mark
    that belongs to such a word."""
    kinds = np.full(0x110000, _LETTER, np.uint8)
    for begin, end in _UNSPACED:
        kinds[begin:end + 1] = _ALONE
    for code in range(0x80, 0x20000):
        category = unicodedata.category(chr(code))
        if category[0] in "PZ" or category == "Cc" or code in (0x200B, 0x2060, 0xFEFF):
            kinds[code] = _GAP
        elif kinds[code] == _ALONE and category[0] == "M":
            kinds[code] = _MARK
        elif kinds[code] == _ALONE and category == "Nd":
            kinds[code] = _LETTER
    return kinds


def _beyond_ascii(data: np.ndarray, inside: np.ndarray, breaks: np.ndarray) -> None:
    """Take gaps outside ASCII from ``inside``, and mark in ``breaks`` where a word
    begins without a gap."""
    lead = np.flatnonzero(data >= 0xC0)
    if not len(lead):
        return
    first = data[lead].astype(np.int32)
    size = 2 + (first >= 0xE0) + (first >= 0xF0)
    code = first & (0x7F >> size)
    for k in range(1, 4):
        more = size > k
        code[more] = code[more] << 6 | data[lead[more] + k] & 0x3F
    kind = _kinds()[code]
    gap = kind == _GAP
    for k in range(4):
        inside[lead[gap & (size > k)] + k] = False
    after = (lead + size)[kind >= _ALONE]
    breaks[after[after < len(data)]] = True
    breaks[lead[kind == _ALONE]] = True
    breaks[lead[kind == _MARK]] = False


def _block(data: np.ndarray, text_starts: np.ndarray, begin: int,
           heads: tuple[int, ...], ascii_only: bool) -> tuple[np.ndarray, ...]:
    inside, breaks = IS_WORD[data], np.zeros(len(data), bool)
    if not ascii_only:
        _beyond_ascii(data, inside, breaks)
    breaks[text_starts] = True
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    opens, closes = inside & (~before | breaks), before & (~inside | breaks)
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    if inside[-1]:
        ends = np.append(ends, len(data))
    power, inverse = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=sums[1:])
    undo, base = inverse[starts], sums[starts]
    out = [mix((sums[ends] - base) * undo), starts + begin, ends + begin]
    for size in heads:
        stop = np.minimum(starts + size, ends)
        out.append(mix((sums[stop] - base) * undo + np.uint64(size)))
    return tuple(out)


def powers(n: int) -> list[np.ndarray]:
    """At least ``n`` powers of the hash base, and of its inverse, modulo 2**64."""
    if len(_known[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _known[i] = np.multiply.accumulate(steps)
    return _known


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the run of ``size`` words from each word on, as far as they fit."""
    count = max(len(hashes) - size + 1, 0)
    value, power, done, part, factor = np.zeros(count, np.uint64), hashes, 0, 1, int(_FOLD)
    while count:  # runs of 1, 2, 4 ... words, joined by the bits of size
        if size & part:
            value = value * np.uint64(factor) + power[done:done + count]
            done += part
        if done == size:
            break
        power = power[:len(power) - part] * np.uint64(factor) + power[part:]
        factor, part = factor * factor % 2**64, part * 2
    return mix(value)


def shingles(found: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and each text's range in them.

    A text with fewer words has one shingle of all its words; a text without
    words has none.
    """
    h, bounds = found.hashes, found.bounds
    counts = np.diff(bounds)
    out, keep = np.zeros(len(h), np.uint64), np.ones(len(h), bool)
    for k in range(size):
        out[:len(h) - k] = out[:len(h) - k] * _FOLD + h[k:]
    for k in range(1, size):
        tail = bounds[1:] - k
        keep[tail[tail >= bounds[:-1]]] = False
        short = bounds[:-1][counts == k]
        value = np.full(len(short), k, np.uint64)
        for i in range(k):
            value = value * _FOLD + h[short + i]
        out[short], keep[short] = value, True
    kept = np.concatenate(([0], np.cumsum(keep)))
    return mix(out[keep]), kept[bounds]
