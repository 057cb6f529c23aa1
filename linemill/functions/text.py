"""Column expressions for splitting and decoding text.

Everything here returns a ``Column`` built from Spark's built-in functions, so
it stays inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from linemill.functions.columns import as_column

# Line terminators recognised when a whole file is cut into lines.
LINE_BREAK_PATTERN = r"\r\n|\r|\n"


def split_fields(col: Column | str, sep: str) -> Column:
    """Split a string on a single separator character, as text-processing jobs do.

    Leading and inner empty fields are kept, trailing empty fields are dropped.
    An empty string gives one empty field; a string made only of separators
    gives no fields.  A null string gives null.

    >>> # "a  b " on " " -> ["a", "", "b"];  "" -> [""];  "   " -> []
    """
    if len(sep) != 1:
        raise ValueError("sep must be a single character")
    c = as_column(col)
    stripped = F.rtrim(c, F.lit(sep))
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, re.escape(sep), -1))
    )


def drop_final_cr(col: Column | str) -> Column:
    """Remove one carriage return at the very end of a line, if there is one."""
    c = as_column(col)
    return F.when(c.endswith("\r"), F.substring(c, F.lit(1), F.length(c) - 1)).otherwise(c)


def space_tokens(col: Column | str) -> Column:
    """Tokens of a line split on the space character only (see ``split_fields``)."""
    return split_fields(col, " ")


def key_before(col: Column | str, sep: str) -> Column:
    """Text before the first ``sep``; the whole line when it has none."""
    return F.split(as_column(col), re.escape(sep), 2).getItem(0)


def value_after(col: Column | str, sep: str) -> Column:
    """Text after the first ``sep``; the empty string when the line has none."""
    c = as_column(col)
    parts = F.split(c, re.escape(sep), 2)
    return F.when(c.isNull(), F.lit(None)).otherwise(F.coalesce(F.try_element_at(parts, F.lit(2)), F.lit("")))


def key_before_space(col: Column | str) -> Column:
    """Text before the first space; the whole line when it has none."""
    return key_before(col, " ")


def value_after_space(col: Column | str) -> Column:
    """Text after the first space; the empty string when the line has none."""
    return value_after(col, " ")


def utf8_text(col: Column | str) -> Column:
    """Decode binary content as UTF-8, replacing ill-formed bytes with U+FFFD.

    One replacement character stands for each maximal ill-formed subpart, the
    practice the Unicode standard recommends; a byte-order mark is kept as
    U+FEFF.
    """
    return F.make_valid_utf8(as_column(col).cast("string"))


def text_lines(col: Column | str) -> Column:
    """Cut a text into lines at LF, CRLF or a lone CR.

    A last line without a terminator counts; text ending in a terminator has no
    extra empty line; the empty text has no lines.
    """
    parts = F.split(as_column(col), LINE_BREAK_PATTERN, -1)
    return F.when(
        F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)
    ).otherwise(parts)
