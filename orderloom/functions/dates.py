"""Date and timestamp functions.

All timestamps are zone-less (``timestamp_ntz``): the sales systems record local times,
and a zoned type could move a row to another day when sessions differ in time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layouts accepted by ``coerce_timestamp`` besides ISO-8601 (which a plain cast to
# ``timestamp_ntz`` reads): year/month/day with slashes, and month/day/year with slashes,
# each optionally followed by a time of day. Each is rewritten into ISO order by a
# pattern (match, replacement) and then cast, so no time zone is involved.
TIMESTAMP_LAYOUTS = (
    (r"^(\d{4})/(\d{1,2})/(\d{1,2})", "$1-$2-$3"),
    (r"^(\d{1,2})/(\d{1,2})/(\d{4})", "$3-$1-$2"),
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coerce_timestamp(c: str | Column, layouts=TIMESTAMP_LAYOUTS) -> Column:
    """Parse text to ``timestamp_ntz``; values that fit no layout (or name no real
    date) become null. Use it on text columns; timestamps need no parsing."""
    value = F.trim(_col(c))
    candidates = [value.try_cast("timestamp_ntz")]
    for pattern, replacement in layouts:
        rewritten = F.regexp_replace(value, pattern, replacement)
        candidates.append(F.when(value.rlike(pattern), rewritten.try_cast("timestamp_ntz")))
    return F.coalesce(*candidates)


def strict_timestamp(value) -> _dt.datetime | None:
    """Parse a bound given by a caller; absent or empty means no bound, malformed raises.

    A date-only value means its midnight.
    """
    if value is None:
        return None
    if isinstance(value, _dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    text = str(value).strip()
    if not text:
        return None
    try:
        return _dt.datetime.fromisoformat(text).replace(tzinfo=None)
    except ValueError as err:
        raise ValueError(f"malformed timestamp bound: {value!r}") from err


def date_from_parts(year: str | Column, month: str | Column, day: str | Column) -> Column:
    """Midnight of the calendar day year-month-day, or null when a part is null or the
    parts do not form a real (proleptic Gregorian) date."""
    return F.try_make_timestamp_ntz(
        years=_col(year), months=_col(month), days=_col(day),
        hours=F.lit(0), mins=F.lit(0), secs=F.lit(0),
    )


def timestamp_to_date(c: str | Column) -> Column:
    """The calendar day of a timestamp; null stays null."""
    return F.to_date(_col(c))


def date_key(c: str | Column) -> Column:
    """A day as the integer yyyymmdd (null stays null)."""
    d = F.to_date(_col(c))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.to_date(_col(c)), "month")


def days_between(later: str | Column, earlier: str | Column) -> Column:
    """(later - earlier) in days as a double, fractions kept."""
    micros = F.timestamp_diff("MICROSECOND", _col(earlier), _col(later))
    return micros.cast("double") / F.lit(86_400_000_000.0)


def ntz_literal(value: _dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal. Built from ISO text, so the wall-clock value never
    passes through the time zone of the Python process or the session."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
