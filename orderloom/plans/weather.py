"""Weather feed jobs: dated readings, station and day coverage, invalid dates, and
landing or loading the feed from CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.functions.dates import date_from_parts, timestamp_to_date
from orderloom.operators.cleaning import distinct_rows
from orderloom.operators.enrich import weather_with_dates
from orderloom.schemas import DEMOGRAPHICS, WEATHER_COLUMNS, WEATHER_DAILY
from orderloom.sources.files import optional_sources, raw_zone_ingest
from orderloom.sources.tables import read_table

_VALID_DAY_SQL = "try(make_date(Year, Month, Day))"

WEATHER_STATION_SUMMARY_SQL = f"""
WITH w AS (SELECT *, {_VALID_DAY_SQL} AS d FROM weather_daily),
dw AS (SELECT DISTINCT * FROM w)
SELECT s.StationID, s.first_day, s.last_day, s.days_reported,
       CAST(datediff('day', s.first_day, s.last_day) + 1 - s.days_reported AS BIGINT) AS missing_days,
       r.n - r.nd AS repeat_rows, r.invalid AS invalid_dates, m.mean_dry_bulb
FROM (SELECT StationID, min(d) AS first_day, max(d) AS last_day, count(DISTINCT d) AS days_reported
      FROM w GROUP BY StationID) s
JOIN (SELECT a.StationID, a.n, a.invalid, b.nd FROM
        (SELECT StationID, count(*) AS n, count(*) FILTER (WHERE d IS NULL) AS invalid FROM w GROUP BY 1) a
        JOIN (SELECT StationID, count(*) AS nd FROM dw GROUP BY 1) b ON a.StationID = b.StationID) r
  ON s.StationID = r.StationID
JOIN (SELECT StationID, avg(DryBulbCelsius) FILTER (WHERE d IS NOT NULL) AS mean_dry_bulb FROM dw GROUP BY 1) m
  ON s.StationID = m.StationID
"""

WEATHER_DAY_COVERAGE_SQL = f"""
WITH w AS (SELECT *, {_VALID_DAY_SQL} AS valid_day FROM weather_daily)
SELECT a.valid_day AS day, a.readings, a.stations, a.readings - b.nd AS repeat_rows
FROM (SELECT valid_day, count(*) AS readings, count(DISTINCT StationID) AS stations FROM w GROUP BY 1) a
JOIN (SELECT valid_day, count(*) AS nd FROM (SELECT DISTINCT * FROM w) x GROUP BY 1) b
  ON a.valid_day IS NOT DISTINCT FROM b.valid_day
"""

INVALID_WEATHER_DATES_SQL = f"""
SELECT StationID, Year, Month, Day,
       CASE WHEN Year IS NULL OR Month IS NULL OR Day IS NULL THEN 'missing_part' ELSE 'not_a_date' END AS reason
FROM weather_daily WHERE {_VALID_DAY_SQL} IS NULL
"""

WEATHER_GAP_FILL_SQL = f"""
WITH r AS (SELECT StationID, {_VALID_DAY_SQL} AS d, avg(DryBulbCelsius) AS t, avg(RelativeHumidity) AS h
           FROM (SELECT DISTINCT * FROM weather_daily) w WHERE {_VALID_DAY_SQL} IS NOT NULL GROUP BY 1, 2),
n AS (SELECT *, lead(d) OVER (PARTITION BY StationID ORDER BY d) AS d1,
             lead(t) OVER (PARTITION BY StationID ORDER BY d) AS t1,
             lead(h) OVER (PARTITION BY StationID ORDER BY d) AS h1 FROM r),
g AS (SELECT StationID, CAST(unnest(generate_series(d + 1, d1 - 1, INTERVAL 1 DAY)) AS DATE) AS day,
             d, d1, t, t1, h, h1 FROM n WHERE d1 - d > 1)
SELECT StationID, day, d AS previous_day, d1 AS next_day,
       t + (t1 - t) * (day - d) / (d1 - d) AS DryBulbCelsius,
       h + (h1 - h) * (day - d) / (d1 - d) AS RelativeHumidity
FROM g
"""

WEATHER_AS_IS_SQL = f"SELECT {', '.join(WEATHER_COLUMNS)} FROM weather_daily"


def valid_day(weather: DataFrame) -> DataFrame:
    """Add ``__day``: the calendar day of Year-Month-Day, null when it is no real date.

    Column names resolve without regard to case, so a plain ``day`` would replace the
    ``Day`` part itself."""
    return weather.withColumn("__day", timestamp_to_date(date_from_parts("Year", "Month", "Day")))


def with_multiplicity(df: DataFrame) -> DataFrame:
    """Distinct rows with ``__n``, how often each occurs (null equal to null)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))


def weather_station_summary(weather: DataFrame) -> DataFrame:
    """Per station: reporting span, missing days, repeated rows, invalid dates and mean
    dry-bulb temperature over its distinct valid rows."""
    rows = with_multiplicity(valid_day(weather))
    valid = F.col("__day").isNotNull()
    out = rows.groupBy("StationID").agg(
        F.min("__day").alias("first_day"),
        F.max("__day").alias("last_day"),
        F.countDistinct("__day").alias("days_reported"),
        (F.sum("__n") - F.count(F.lit(1))).alias("repeat_rows"),
        F.coalesce(F.sum(F.when(~valid, F.col("__n"))), F.lit(0)).alias("invalid_dates"),
        F.avg(F.when(valid, F.col("DryBulbCelsius")).cast("decimal(20,10)")).cast("double").alias("mean_dry_bulb"),
    )
    missing = (F.datediff("last_day", "first_day") + 1 - F.col("days_reported")).cast("bigint")
    return out.select(
        "StationID", "first_day", "last_day", "days_reported", missing.alias("missing_days"),
        F.col("repeat_rows").cast("bigint").alias("repeat_rows"),
        F.col("invalid_dates").cast("bigint").alias("invalid_dates"), "mean_dry_bulb",
    )


def weather_day_coverage(weather: DataFrame) -> DataFrame:
    """Readings per day (the fan-out factor of the day join), with one null-day row for
    readings whose date is invalid."""
    rows = with_multiplicity(valid_day(weather))
    out = rows.groupBy("__day").agg(
        F.sum("__n").alias("readings"),
        F.countDistinct("StationID").alias("stations"),
        (F.sum("__n") - F.count(F.lit(1))).alias("repeat_rows"),
    )
    return out.select(
        F.col("__day").alias("day"), F.col("readings").cast("bigint"), "stations",
        F.col("repeat_rows").cast("bigint"),
    )


def invalid_weather_dates(weather: DataFrame) -> DataFrame:
    """Readings whose Year, Month and Day form no real date, with the reason."""
    bad = valid_day(weather).where(F.col("__day").isNull())
    missing = F.col("Year").isNull() | F.col("Month").isNull() | F.col("Day").isNull()
    return bad.select(
        "StationID", "Year", "Month", "Day",
        F.when(missing, F.lit("missing_part")).otherwise(F.lit("not_a_date")).alias("reason"),
    )


def weather_gap_fill(weather: DataFrame) -> DataFrame:
    """Each station's missing days between its first and last valid day, with dry-bulb
    temperature and humidity interpolated linearly between the nearest reported days
    before and after (days with several differing readings use their mean).

    The window runs per station over its reported days, one row per day, and each gap
    is expanded from one row, so the work is bounded by the days of the history."""
    readings = valid_day(distinct_rows(weather)).where(F.col("__day").isNotNull())
    daily = readings.groupBy("StationID", F.col("__day").alias("d")).agg(
        F.avg("DryBulbCelsius").alias("t"), F.avg("RelativeHumidity").alias("h")
    )
    nxt = Window.partitionBy("StationID").orderBy("d")
    spans = daily.select(
        "StationID", "d", "t", "h",
        F.lead("d").over(nxt).alias("d1"), F.lead("t").over(nxt).alias("t1"), F.lead("h").over(nxt).alias("h1"),
    ).where(F.datediff("d1", "d") > 1)
    gaps = spans.select(
        "*", F.explode(F.sequence(F.date_add("d", 1), F.date_sub("d1", 1))).alias("day")
    )
    share = F.datediff("day", "d").cast("double") / F.datediff("d1", "d")
    return gaps.select(
        "StationID", "day", F.col("d").alias("previous_day"), F.col("d1").alias("next_day"),
        (F.col("t") + (F.col("t1") - F.col("t")) * share).alias("DryBulbCelsius"),
        (F.col("h") + (F.col("h1") - F.col("h")) * share).alias("RelativeHumidity"),
    )


# ---------------------------------------------------------------------------
# Runs over a folder of source tables
# ---------------------------------------------------------------------------

def run_weather_with_dates(spark: SparkSession, folder: str) -> DataFrame:
    return weather_with_dates(read_table(spark, folder, "weather_daily"))


def run_weather_station_summary(spark: SparkSession, folder: str) -> DataFrame:
    return weather_station_summary(read_table(spark, folder, "weather_daily"))


def run_weather_day_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return weather_day_coverage(read_table(spark, folder, "weather_daily"))


def run_invalid_weather_dates(spark: SparkSession, folder: str) -> DataFrame:
    return invalid_weather_dates(read_table(spark, folder, "weather_daily"))


def run_weather_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    return weather_gap_fill(read_table(spark, folder, "weather_daily"))


def land_weather(spark: SparkSession, source_file: str, raw_folder: str) -> DataFrame:
    """Land the weather source file in the raw zone and return the landed copy read
    back with the weather column types."""
    return raw_zone_ingest(spark, source_file, raw_folder, schema=WEATHER_DAILY)


def land_enrichment(spark: SparkSession, weather_file: str, demographics_file: str, raw_zone: str) -> tuple[DataFrame, DataFrame]:
    """Land both enrichment files in the raw zone, under the names that ``load_enrichment``
    looks for, and return the landed copies with their types. Text may hold line breaks
    inside quotes; a file is then read by one task, so large ones should come in parts."""
    zone = raw_zone.rstrip("/")
    sources = [("weather_daily", weather_file, WEATHER_DAILY), ("demographics", demographics_file, DEMOGRAPHICS)]
    weather, demographics = (raw_zone_ingest(spark, file, f"{zone}/{name}.csv", schema, multiline=True) for name, file, schema in sources)
    return weather, demographics


def load_enrichment(spark: SparkSession, folder: str) -> tuple[DataFrame | None, DataFrame | None]:
    """Load the optional weather and demographics files of an enrichment folder."""
    return optional_sources(spark, folder, weather_schema=WEATHER_DAILY)
