"""Reading typed fields out of JSON texts.

A landed document is parsed once, in the task that reads it, into the few
fields a job names.  Its list is kept as the texts of its elements, which are
parsed one by one, so an odd element spoils neither the others nor the
document, and no part has a size limit of its own.  Where an object repeats a
key, the last value counts.

Fields are read as their JSON text and then cast, so a number written as JSON
text counts as that number, and a value that is not an integer (1.5, 1e2,
true) never passes as one.  Numbers of more than 17 digits are rounded to the
nearest double.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, computing ``value`` once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def _only_value(text: Column, item: str, end_item: Column, end_of: Callable[[Column], Column],
                use: Callable[[Column], Column]) -> Column:
    """``use`` of the value of ``text``; NULL unless it holds exactly one.

    The parser stops after the first complete value.  So the text is parsed as
    the first item of a list whose second is the text's own hash: broken,
    missing, further or trailing values all keep the hash from that place.
    """
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(","), end_item, F.lit("]")), f"array<{item}>", STRICT)
    whole = lambda p: (F.size(p) == 2) & (end_of(F.get(p, 1)) == _hash(text))
    return once(parsed, lambda p: F.when(whole(p), use(F.get(p, 0))))


def _hash(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def is_json(text: Column) -> Column:
    """The text is exactly one JSON value, of any kind."""
    quoted = F.concat(F.lit('"'), _hash(text), F.lit('"'))
    return F.coalesce(_only_value(text, "string", quoted, lambda e: e, lambda v: F.lit(True)), F.lit(False))


def reencode(text: Column) -> Column:
    """The value of a JSON text written anew; NULL when it is not one JSON value."""
    quoted = F.concat(F.lit('"'), _hash(text), F.lit('"'))
    return _only_value(text, "string", quoted, lambda e: e, lambda v: v)


def document(text: Column, fields: str) -> Column:
    """The named ``fields`` (``name:type, ...``) of a JSON object; NULL when the
    text is not exactly one JSON object."""
    end = F.concat(F.lit('{"document_end":"'), _hash(text), F.lit('"}'))
    return _only_value(text, f"struct<{fields},document_end:string>", end,
                       lambda e: e["document_end"], lambda v: v)


def record(text: Column, fields) -> Column:
    """The named fields of one list element, as texts; all NULL when it is not
    an object."""
    return F.from_json(text, ", ".join(f"{f} string" for f in fields), STRICT)


def text_at(v: Column, field: str) -> Column:
    """The field as text: strings unchanged, numbers and other values as their
    JSON text; NULL when missing or JSON null."""
    return v[field]


def number_at(v: Column, field: str) -> Column:
    """The text of a number, by the rules for numbers in JSON; NULL for anything
    else, such as 1.5f, NaN or Infinity written as text."""
    t = text_at(v, field)
    return F.when(t.rlike(r"^-?(0|[1-9][0-9]*)([.][0-9]+)?([eE][+-]?[0-9]+)?$"), t)


def integer_at(v: Column, field: str, type_name: str = "bigint") -> Column:
    """An integer field (also when written as JSON text); NULL when missing,
    null, fractional, out of range for ``type_name`` or not a number."""
    return number_at(v, field).try_cast(type_name)


def decimal_at(v: Column, field: str, precision: int = 20, scale: int = 12) -> Column:
    """A number rounded half away from zero to ``scale`` places."""
    return number_at(v, field).try_cast(f"decimal({precision},{scale})")


def boolean_at(v: Column, field: str) -> Column:
    """true or false, also when written as JSON text; NULL for anything else."""
    t = F.lower(text_at(v, field))
    return F.when(t.isin("true", "false"), t == "true")


def present_but_not_int(v: Column, field: str, type_name: str = "int") -> Column:
    """True when the field holds a value that is not an integer in range."""
    return text_at(v, field).isNotNull() & integer_at(v, field, type_name).isNull()


def rounded_magnitude_at_least(v: Column, field: str, scale: int, limit: int) -> Column:
    """True when the number at ``field``, rounded half away from zero to
    ``scale`` places, has magnitude ``limit`` or more (also when it is too
    large for any decimal)."""
    t = number_at(v, field)
    rounded = t.try_cast(f"decimal(38,{scale})")
    huge = F.abs(t.try_cast("double")) >= F.lit(float(limit))
    return F.coalesce(F.abs(rounded) >= F.lit(limit), huge, F.lit(False))
