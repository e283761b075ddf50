import datetime as dt

import pytest

from orderloom.functions import (
    WHITESPACE,
    coerce_timestamp,
    date_from_parts,
    date_key,
    days_between,
    strict_timestamp,
    strip_whitespace,
    text_columns,
)


def test_whitespace_set_is_pythons():
    every_space = sorted(chr(i) for i in range(0x110000) if chr(i).isspace())
    assert sorted(WHITESPACE) == every_space
    assert len(WHITESPACE) == 29
    assert "​" not in WHITESPACE


def test_strip_whitespace(spark):
    # Made-up padded text for the test.
    rows = [("\ta b ",), ("  ",), (None,), ("​a",), ("　x ",), ("a  b",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(strip_whitespace("s")).collect()]
    assert got == ["a b", "", None, "​a", "x", "a  b"]
    assert got == [None if r[0] is None else r[0].strip() for r in rows]


def test_coerce_timestamp_text(spark):
    # Made-up date text, some of it deliberately malformed.
    df = spark.createDataFrame([("2024-01-05",), ("2024-02-30",), ("junk",), ("2024-01-05 13:30:00",),
                                ("2024/1/5",), ("01/05/2024 08:15:00",), ("02/30/2024",), (None,)], "s string")
    got = [r[0] for r in df.select(coerce_timestamp("s")).collect()]
    assert got == [dt.datetime(2024, 1, 5), None, None, dt.datetime(2024, 1, 5, 13, 30),
                   dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 5, 8, 15), None, None]


def test_date_from_parts(spark):
    df = spark.createDataFrame([(2020, 2, 29), (2019, 2, 29), (2019, 2, 30), (2019, None, 5), (2024, 13, 1),
                                (2024, 4, 31)], "y int, m int, d int")
    got = [r[0] for r in df.select(date_from_parts("y", "m", "d")).collect()]
    assert got == [dt.datetime(2020, 2, 29), None, None, None, None, None]


def test_strict_timestamp_bounds():
    assert strict_timestamp(None) is None
    assert strict_timestamp("") is None
    assert strict_timestamp("  ") is None
    assert strict_timestamp("2024-06-30") == dt.datetime(2024, 6, 30)
    assert strict_timestamp(dt.date(2024, 6, 30)) == dt.datetime(2024, 6, 30)
    with pytest.raises(ValueError):
        strict_timestamp("30/06/2024 nonsense")


def test_date_key_and_days_between(spark):
    df = spark.sql(
        "SELECT timestamp_ntz'2024-03-09 12:00:00' AS a, timestamp_ntz'2024-03-11 00:00:00' AS b, "
        "CAST(NULL AS timestamp_ntz) AS c"
    )
    row = df.select(date_key("a"), days_between("b", "a"), date_key("c")).first()
    assert row[0] == 20240309
    assert row[1] == pytest.approx(1.5)
    assert row[2] is None


def test_text_columns(spark):
    df = spark.createDataFrame([(1, "a", 2.0, "b")], "i int, s string, d double, t string")
    assert text_columns(df) == ["s", "t"]
