"""Reading the source tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.schemas import SOURCE_TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read source table ``name`` stored as ``<folder>/<name>.parquet``.

    Known tables are projected to their declared columns and types, so a source that
    carries extra columns or wider types still yields the documented schema.
    """
    df = spark.read.parquet(table_path(folder, name))
    schema = SOURCE_TABLES.get(name)
    if schema is None:
        return df
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_tables(spark: SparkSession, folder: str, names: list[str]) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in names}
