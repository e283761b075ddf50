"""Column functions used across the jobs."""

from orderloom.functions.dates import (
    coerce_timestamp,
    date_from_parts,
    date_key,
    days_between,
    month_start,
    strict_timestamp,
    timestamp_to_date,
)
from orderloom.functions.text import (
    WHITESPACE,
    normalize_label,
    strip_text_columns,
    strip_whitespace,
    text_columns,
)

__all__ = [
    "WHITESPACE",
    "coerce_timestamp",
    "date_from_parts",
    "date_key",
    "days_between",
    "month_start",
    "normalize_label",
    "strict_timestamp",
    "strip_text_columns",
    "strip_whitespace",
    "text_columns",
    "timestamp_to_date",
]
