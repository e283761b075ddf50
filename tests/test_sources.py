import datetime as dt
import decimal
import logging
import os

from orderloom.sources import (
    jdbc_options,
)
from orderloom.schemas import ORDER_DETAIL
from orderloom.session import cluster_conf


def test_shuffle_partitions_follow_the_input():
    sizes = [int(cluster_conf(terabytes)["spark.sql.adaptive.coalescePartitions.initialPartitionNum"]) for terabytes in (0, 1, 10, 1000)]
    assert sizes == [1000, 2000, 20_000, 100_000]
    assert {cluster_conf(t)["spark.sql.shuffle.partitions"] for t in (1, 100)} == {"1000"}


def test_jdbc_options_partitioned_read():
    opts = jdbc_options(
        url="jdbc:postgresql://db.example/sales", table="Sales.SalesOrderDetail", user="reader",
        password="made-up-for-the-test", partition_column="SalesOrderID", lower_bound=1, upper_bound=1000,
        num_partitions=8, schema=ORDER_DETAIL,
    )
    assert opts["partitionColumn"] == "SalesOrderID" and opts["numPartitions"] == "8"
    assert "`UnitPrice` decimal(19,4)" in opts["customSchema"]
    assert opts["preferTimestampNTZ"] == "true"
