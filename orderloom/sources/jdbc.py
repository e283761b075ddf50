"""Reading relational tables in parallel over JDBC.

Connection settings and credentials always come from the caller. A partitioned read
splits the id range into ``num_partitions`` strides read by separate tasks; Spark puts
ids below the lower bound (and nulls) in the first stride and ids above the upper
bound in the last, so every row is read exactly once whatever the bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def jdbc_options(
    url: str,
    table: str,
    user: str | None = None,
    password: str | None = None,
    driver: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
    schema: T.StructType | None = None,
    extra: dict | None = None,
) -> dict:
    """Options for ``spark.read.format("jdbc")``.

    ``table`` is a table name or a parenthesised query with an alias. ``schema`` pins
    exact types (decimals stay decimals rather than floats) through ``customSchema``.
    Timestamps are read zone-less.
    """
    opts = {
        "url": url,
        "dbtable": table,
        "fetchsize": str(fetch_size),
        "preferTimestampNTZ": "true",
    }
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    if driver is not None:
        opts["driver"] = driver
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        if lower_bound >= upper_bound:
            raise ValueError("lower_bound must be below upper_bound")
        opts.update({
            "partitionColumn": partition_column,
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
            "numPartitions": str(num_partitions),
        })
    if schema is not None:
        opts["customSchema"] = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    opts.update(extra or {})
    return opts


def jdbc_scan(spark: SparkSession, **kwargs) -> DataFrame:
    """Read a table or query result over JDBC, in parallel ranges when a partition
    column is given. Filters and column choices on the result are pushed to the
    database. See ``jdbc_options`` for the arguments."""
    schema = kwargs.get("schema")
    df = spark.read.format("jdbc").options(**jdbc_options(**kwargs)).load()
    if schema is not None:
        df = df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df
