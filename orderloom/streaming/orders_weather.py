"""Streaming order headers enriched with the static daily weather readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.dates import date_from_parts, timestamp_to_date
from orderloom.schemas import ORDER_HEADER
from orderloom.streaming.sales_feed import file_stream, start_query

ENRICHED_ORDER_COLUMNS = ["SalesOrderID", "OrderDate", "TotalDue", "StationID", "DryBulbCelsius", "RelativeHumidity"]


def order_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, source, ORDER_HEADER, max_files_per_trigger)


def orders_with_weather(orders: DataFrame, weather: DataFrame) -> DataFrame:
    """Each order joined to every weather reading of its order day (null day matching
    null day), or kept once with null weather columns. ``orders`` may be a stream; the
    weather side is a static table, joined as a stream-static left join."""
    readings = weather.select(
        "StationID", "DryBulbCelsius", "RelativeHumidity",
        timestamp_to_date(date_from_parts("Year", "Month", "Day")).alias("__wday"),
    )
    keyed = orders.select("SalesOrderID", "OrderDate", "TotalDue", timestamp_to_date("OrderDate").alias("__oday"))
    joined = keyed.join(readings, keyed["__oday"].eqNullSafe(readings["__wday"]), "left")
    return joined.select(ENRICHED_ORDER_COLUMNS)


def enrich_order_stream(orders: DataFrame, weather: DataFrame, target: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Append the enriched orders to a Parquet sink, progress kept in ``checkpoint``."""
    writer = orders_with_weather(orders, weather).writeStream.format("parquet").option("path", target)
    return start_query(writer.outputMode("append"), checkpoint, available_now)
