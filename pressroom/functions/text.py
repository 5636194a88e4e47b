"""String expressions shared by the cleaning and feature steps.

All of them are built-in Spark column expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space property, written as a regex character class that
# Java (Spark) and RE2 (DuckDB) both accept: tab through carriage return,
# space, next line, no-break space, ogham space mark, en quad through hair
# space, line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space.
WHITE_SPACE_CLASS = (
    r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# The same characters one by one.
WHITE_SPACE = "".join(
    map(chr, [*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)

# A term is a maximal run of two or more Unicode letters, decimal digits or
# underscores.
TERM_PATTERN = r"[\p{L}\p{Nd}_]{2,}"


def strip_white_space(col: Column) -> Column:
    """Remove Unicode white space at both ends; without a list of characters Spark only removes spaces."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def normalize_id(col: Column) -> Column:
    """Strip white space from an id and turn an empty result into NULL."""
    stripped = strip_white_space(col)
    return F.when(stripped != "", stripped)


def is_blank(col: Column) -> Column:
    """True for a non-NULL value that is empty once edge white space is removed."""
    return col.isNotNull() & (strip_white_space(col) == "")


def content_text(title: Column, caption: Column) -> Column:
    """Title, one space, caption; a NULL part counts as empty, nothing is trimmed."""
    return F.concat_ws(" ", F.coalesce(title, F.lit("")), F.coalesce(caption, F.lit("")))


def terms(text: Column) -> Column:
    """Lower-cased terms of a text, in order, repeats kept; NULL text gives none."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TERM_PATTERN), 0)
