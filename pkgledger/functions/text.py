"""Text helpers used to parse tool output and recipes as JVM-side expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII letters only, so case folding never touches non-ASCII characters.
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_lower(c: str | Column) -> Column:
    """Lower-case ASCII letters only (the ``LIKE`` rule of the catalog store)."""
    return F.translate(col(c), _UPPER, _LOWER)


def trim_ws(c: str | Column) -> Column:
    """Strip leading and trailing white space, carriage returns included."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def fields(c: str | Column) -> Column:
    """Split a line into white-space separated fields; a blank line gives ``[]``."""
    t = trim_ws(c)
    return F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, r"\s+"))


def field(arr: Column, n: int) -> Column:
    """The ``n``-th field (1-based) of an array, null when absent."""
    return F.get(arr, n - 1)


def lines(c: str | Column) -> Column:
    """Split text at line feeds, keeping carriage returns; a final line feed ends
    the last line instead of starting an empty one, and empty text has no lines."""
    c = col(c)
    return F.when(c == "", F.array().cast("array<string>")).otherwise(
        F.split(F.regexp_replace(c, r"\n\z", ""), "\n"))


def unquote(c: str | Column) -> Column:
    """Remove one pair of surrounding matching single or double quotes."""
    c = col(c)
    quoted = (F.length(c) >= 2) & c.rlike(r"""^(?s)(".*"|'.*')\z""")
    return F.when(quoted, c.substr(F.lit(2), F.length(c) - 2)).otherwise(c)
