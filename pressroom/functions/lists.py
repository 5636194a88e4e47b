"""Parsers for the list-valued text columns of the reading logs.

A list arrives as a JSON array (``["a","b"]``, ``[1,2]``), as comma-separated
text (``a, b``) or as bracketed comma-separated text (``[a, b]``). Each row is
parsed on its own: JSON first, then the delimited form, so one odd row never
changes how the others are read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text import strip_white_space

_JSON_STRINGS = T.ArrayType(T.StringType())

# Integers are an optional sign and decimal digits; "1.5" is not an integer.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def _json_entries(text: Column) -> Column:
    # text without a bracket is no array; that is found out far sooner than by a failing parser
    return F.when(text.contains("["), F.from_json(text, _JSON_STRINGS))


def _delimited_entries(text: Column) -> Column:
    return F.split(F.regexp_replace(text, r"[\[\]]", ""), ",")


def parse_id_list(text: Column, encoding: str | None = None) -> Column:
    """Article ids of a history, in order with repeats.

    Each id is stripped of white space; empty ids and JSON nulls are dropped.
    NULL text gives NULL, empty text or ``[]`` an empty list. With ``encoding``
    (``"json"`` or ``"delimited"``) only that form is read: text that is no JSON
    array is then NULL under ``"json"``.
    """
    readers = {"json": _json_entries, "delimited": _delimited_entries}
    raw = F.coalesce(*(read(text) for read in ([readers[encoding]] if encoding else readers.values())))
    stripped = F.transform(raw, strip_white_space)
    return F.filter(stripped, lambda x: x.isNotNull() & (x != ""))


def _entries_keep_positions(text: Column) -> Column:
    bare = strip_white_space(F.regexp_replace(text, r"[\[\]]", ""))
    delimited = F.when(bare == "", F.array().cast(_JSON_STRINGS)).otherwise(_delimited_entries(text))
    return F.transform(F.coalesce(_json_entries(text), delimited), strip_white_space)


def parse_number_list(text: Column, kind: str) -> Column:
    """Numbers of an engagement list; an entry that is not a ``kind`` is NULL in place.

    ``kind`` is ``"int"``, ``"bigint"`` or ``"double"``. Lengths are kept, so
    the list stays aligned with the history.
    """
    entries = _entries_keep_positions(text)
    pattern = DECIMAL_PATTERN if kind == "double" else INTEGER_PATTERN
    return F.transform(entries, lambda x: F.when(x.rlike(pattern), x.try_cast(kind)))
