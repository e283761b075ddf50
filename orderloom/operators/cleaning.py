"""Cleaning: exact-repeat removal, whitespace stripping, date coercion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderloom.functions.dates import coerce_timestamp
from orderloom.functions.text import strip_text_columns


def distinct_rows(df: DataFrame, by: str | None = None) -> DataFrame:
    """Keep rows that are equal in every column once; null counts as equal to null.

    Rows are dealt out before they are compared. A task so remembers the rows of its share of
    the shuffle, not those of a whole input split, and a large group of copies takes one entry.
    With ``by`` they are dealt out by that column alone, so that grouping by it needs no other
    shuffle; few rows should share a value.
    """
    return df.repartition(*[F.col(f"`{c}`") for c in ([by] if by else df.columns)]).dropDuplicates()


def clean_table(df: DataFrame, date_column: str = "OrderDate", by: str | None = None) -> DataFrame:
    """Clean an extract: drop exact repeats, then strip white space from every text
    column, then parse ``date_column`` when it holds text.

    Repeats are dropped before stripping, so rows that become equal only through
    stripping all stay; nothing is deduplicated afterwards. A ``date_column`` that is
    already a timestamp is left as it is; no other date column is touched. ``by`` is that of
    ``distinct_rows``; the result stays dealt out by it.
    """
    out = strip_text_columns(distinct_rows(df, by))
    if date_column in out.columns:
        dtype = out.schema[date_column].dataType
        if isinstance(dtype, (T.StringType, T.VarcharType, T.CharType)):
            out = out.withColumn(date_column, coerce_timestamp(date_column))
    return out
