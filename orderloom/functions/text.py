"""Text functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The characters stripped from both ends of text: the 29 code points that count as
# white space in Python's ``str.strip()``. U+200B (zero width space) is not one of them.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: str | Column) -> Column:
    """Remove leading and trailing white space; null stays null, blank becomes empty.

    ``trim`` removes only the space character and regex ``\\s`` misses most of these
    code points, so the set is spelled out.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE))


def normalize_label(c: str | Column) -> Column:
    """Strip white space and lower-case, for comparing spellings of a label."""
    return F.lower(strip_whitespace(c))


def text_columns(df: DataFrame) -> list[str]:
    """Names of the string columns of ``df``, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.StringType, T.VarcharType, T.CharType))]


def strip_text_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Strip every text column (or the given ones) in place, keeping column order."""
    names = text_columns(df) if columns is None else columns
    if not names:
        return df
    return df.withColumns({name: strip_whitespace(name) for name in names})


def sql_strip(expr: str) -> str:
    """SQL text that strips ``WHITESPACE`` from both ends of ``expr`` (for the reference
    queries written in SQL)."""
    chars = "||".join(f"chr({ord(ch)})" for ch in WHITESPACE)
    return f"trim({expr}, {chars})"
