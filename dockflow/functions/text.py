"""Text expressions: status classes, collation keys and request keys."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _folding() -> tuple[str, str]:
    """Lower-case Latin and Greek letters with marks, and the plain letters they stand for.

    Built from the Unicode decomposition of each letter.  Combining marks come
    last and have no counterpart, so that TRANSLATE drops them.
    """
    plain = {"đ": "d", "ħ": "h", "ı": "i", "ł": "l", "ø": "o", "ŧ": "t"}  # strokes don't decompose
    for code in (*range(0xDF, 0x250), *range(0x370, 0x400), *range(0x1E00, 0x2000)):
        base = unicodedata.normalize("NFD", chr(code))[0]
        if base != chr(code) and base.islower():
            plain[chr(code)] = base
    return "".join(plain) + "".join(map(chr, range(0x300, 0x370))), "".join(plain.values())


def status_class(c: Column) -> Column:
    """Reading status compared ignoring letter case and trailing blanks
    ('IN SERVICE', 'In Service  ' and 'in service' are one class)."""
    return F.lower(F.rtrim(c))


def collation_key(c: Column) -> Column:
    """Text compared ignoring case, accents and trailing blanks."""
    return F.rtrim(F.translate(F.lower(c), *_folding()))


def decimal_text(c: Column, scale: int = 8) -> Column:
    """A number as plain decimal text with exactly ``scale`` places
    (sign only when negative, never an exponent)."""
    return c.cast(f"decimal(38,{scale})").cast("string")


def coordinate_key(lat: Column, lon: Column, *more: Column) -> Column:
    """'lat,lon[,more...]' with 8-place coordinates.  NULL when any part is
    NULL: a missing coordinate is never skipped or written as text."""
    parts = [decimal_text(lat), F.lit(","), decimal_text(lon)]
    for extra in more:
        parts += [F.lit(","), extra.cast("string")]
    return F.concat(*parts)
