"""Structured Streaming jobs over the second-source sales feed.

The feed is a folder where new Parquet files land. Every job reads it with the
declared sales schema, keeps its progress (and any state) in a checkpoint folder, and
can run continuously or once over the files available (``available_now``), stopping
when caught up. A restart from the same checkpoint neither loses nor repeats rows.

No job drops late rows: sales can arrive long after later-dated ones, so there is no
watermark, and state is kept for every key the jobs need (distinct rows for the
de-duplication, hours for the hourly counts). Tables that must show a current state
(latest versions, hourly counts) are updated from each micro-batch by a merge that may be
repeated; running totals are the sum of what each batch changed, with finished batches folded
into a base table.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.dates import timestamp_to_date
from orderloom.operators.versions import merge_latest
from orderloom.schemas import SALES_TRANSACTIONS
from orderloom.sources.parquet import BucketedTable, day_buckets, integer_buckets

# What one batch changes in a day's totals; the number of amounts that are not null lets a
# day without any read as null. The base table has the sums of finished batches in the same
# form, and for each stream a row without a day that names the last batch folded in.
DAILY_CHANGES = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("sales", T.LongType()),
    T.StructField("amount_sum", T.DecimalType(29, 4)),
    T.StructField("priced", T.LongType()),
    T.StructField("epoch", T.LongType()),
    T.StructField("stream", T.StringType()),
])
BASE = T.StructType([*DAILY_CHANGES.fields, T.StructField("version", T.LongType())])
# Batches of a stream take turns in this many folders; a batch is folded before its folder is reused.
BATCH_FOLDERS = 8
HOURLY_COUNTS = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("rows", T.LongType()),
    T.StructField("amount", T.DecimalType(29, 4)),
])
TASKS_PER_DAY = 16


def latest_sales_table(spark: SparkSession, path: str, ids_per_bucket: int = 1_000_000) -> BucketedTable:
    """The latest-version table, keyed by order_id in buckets of consecutive ids."""
    return BucketedTable(spark, path, SALES_TRANSACTIONS, "order_id", integer_buckets(ids_per_bucket))


def hourly_counts_table(spark: SparkSession, path: str) -> BucketedTable:
    """The hourly counts, keyed by window start in buckets of 7 days."""
    return BucketedTable(spark, path, HOURLY_COUNTS, "window_start", day_buckets(7))


def read_if_present(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).option("ignoreMissingFiles", "true").parquet(path).select(schema.fieldNames())
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def folded_batches(spark: SparkSession, totals: str) -> tuple[int, dict[str, int]]:
    """Number of the base table's newest version, and the last batch of each stream in it."""
    rows = read_if_present(spark, f"{totals}/base", BASE).where(F.col("day").isNull()).collect()
    version = max((r.version for r in rows), default=0)
    return version, {r.stream: r.epoch for r in rows if r.version == version}


def open_changes(spark: SparkSession, totals: str, folded: dict[str, int]) -> DataFrame:
    """Changes of the batches that are not in the base table yet."""
    changes = read_if_present(spark, f"{totals}/changes", DAILY_CHANGES)
    for stream, last in folded.items():
        changes = changes.where((F.col("stream") != stream) | (F.col("epoch") > last))
    return changes


def all_changes(spark: SparkSession, totals: str, version: int, folded: dict[str, int]) -> DataFrame:
    base = read_if_present(spark, f"{totals}/base", BASE).where(F.col("version") == version)
    return summed_changes(base.drop("version").unionByName(open_changes(spark, totals, folded)))


def summed_changes(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("day").isNotNull()).groupBy("day").agg(
        F.sum("sales").alias("sales"), F.sum("amount_sum").cast("decimal(29,4)").alias("amount_sum"), F.sum("priced").alias("priced"))


def read_daily_totals(spark: SparkSession, totals: str) -> DataFrame:
    """Sales and amount of each day with completed sales, from the base table and the changes
    of all batches since."""
    sums = all_changes(spark, totals, *folded_batches(spark, totals))
    amount = F.when(F.col("priced") > 0, F.col("amount_sum")).cast("decimal(29,4)")
    return sums.where("sales != 0").select("day", "sales", amount.alias("amount"))


def compact_daily_totals(spark: SparkSession, totals: str) -> None:
    """Fold the changes of all batches so far into the base table.

    The new base is one file with a row per day. It takes the place of the last base but one and
    counts from the moment it is complete; since it names the batches it holds, their
    changes are left out from then on. So a stopped compaction changes nothing, and a batch
    that arrives again is known. Files do not grow with the number of batches: their folders
    are reused."""
    version, folded = folded_batches(spark, totals)
    last = folded | {r.stream: r.epoch for r in open_changes(spark, totals, folded).groupBy("stream").agg(F.max("epoch").alias("epoch")).collect()}
    if not last:
        return
    # Changes of a batch that arrives in the meantime wait for the next compaction.
    known = [(F.col("stream") == stream) & (F.col("epoch") <= epoch) for stream, epoch in last.items()]
    base = read_if_present(spark, f"{totals}/base", BASE).where(F.col("version") == version).drop("version")
    changes = open_changes(spark, totals, folded).where(reduce(or_, known))
    sums = summed_changes(base.unionByName(changes)).where((F.col("sales") != 0) | (F.col("priced") != 0) | (F.col("amount_sum") != 0))
    rows = sums.unionByName(spark.createDataFrame(list(last.items()), "stream string, epoch bigint"), allowMissingColumns=True)
    (rows.withColumn("version", F.lit(version + 1).cast("bigint")).select(BASE.fieldNames()).coalesce(1)
     .write.mode("overwrite").parquet(f"{totals}/base/place={(version + 1) % 2}"))


def file_stream(spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of ``source`` (and its sub-folders) as a stream."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def sales_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, source, SALES_TRANSACTIONS, max_files_per_trigger)


def start_query(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingest_sales(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every row of the feed, unchanged, to ``target`` partitioned by
    ``sale_day``. The file sink commits each batch once, recorded in the checkpoint.
    Each batch is grouped by day and a few groups of order ids first: a batch writes few
    files a day, and one that is all of one day is written by several tasks."""
    spread = F.pmod(F.xxhash64("order_id"), F.lit(TASKS_PER_DAY))
    rows = stream.withColumn("sale_day", timestamp_to_date("sale_date")).repartition(F.col("sale_day"), spread)
    writer = rows.writeStream.format("parquet").option("path", target).partitionBy("sale_day").outputMode("append")
    return start_query(writer, checkpoint, available_now)


def dedup_sales(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each distinct row of the feed once (rows compared in every column, null
    equal to null), however far apart its repeats arrive. The rows seen are kept in
    the checkpoint's state store, spread over the state partitions."""
    writer = stream.dropDuplicates().writeStream.format("parquet").option("path", target).outputMode("append")
    return start_query(writer, checkpoint, available_now)


def latest_sales(stream: DataFrame, target: BucketedTable, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Merge each micro-batch into a table keyed by order_id that keeps each sale's
    version with the greatest updated_at. An older version arriving later changes nothing,
    and neither does a batch that is replayed after a restart or by a new checkpoint."""

    def merge(batch: DataFrame, epoch: int) -> None:
        merge_latest(target, batch, "updated_at")

    return start_query(stream.writeStream.foreachBatch(merge), checkpoint, available_now)


def _contributions(rows: DataFrame, sign: int) -> DataFrame:
    done = rows.where(F.col("status") == "completed")
    return done.select(
        timestamp_to_date("sale_date").alias("day"),
        F.lit(sign).cast("bigint").alias("sales"),
        (F.col("amount") * F.lit(sign)).cast("decimal(29,4)").alias("amount_sum"),
        F.when(F.col("amount").isNotNull(), F.lit(sign)).otherwise(F.lit(0)).cast("bigint").alias("priced"),
    )


def apply_completed_batch(batch: DataFrame, epoch: int, latest: BucketedTable, totals: str, stream: str) -> None:
    """Apply one micro-batch of ``stream`` to the latest-version table and the daily totals.

    The daily totals of the buckets that the merge writes anew are compared with those of their
    stored rows. The difference is written to a folder of the stream's own before the merged rows
    are put in place. If the difference is stored already, an earlier try has written it and the
    merge alone is repeated, so every change counts exactly once. Nothing is left to do for a batch
    whose merge is the last one of the table.
    """
    spark = batch.sparkSession

    def write_changes(old: DataFrame, new: DataFrame) -> None:
        moved = summed_changes(_contributions(old, -1).unionByName(_contributions(new, 1)))
        moved = moved.where((F.col("sales") != 0) | (F.col("amount_sum") != 0) | (F.col("priced") != 0))
        names = {"epoch": F.lit(epoch).cast("bigint"), "stream": F.lit(stream), "folder": F.lit(epoch % BATCH_FOLDERS)}
        (moved.withColumns(names).coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("stream", "folder").parquet(f"{totals}/changes"))

    _, folded = folded_batches(spark, totals)
    own = open_changes(spark, totals, folded).where(F.col("stream") == stream)
    waiting = {r.epoch for r in own.select("epoch").distinct().collect()}
    new, name = epoch not in waiting and epoch > folded.get(stream, -1), f"{stream} {epoch}"
    if not new and list(latest.versions().values())[-1:] == [name]:
        return
    if new and any((e - epoch) % BATCH_FOLDERS == 0 for e in waiting):
        compact_daily_totals(spark, totals)
    merge_latest(latest, batch, "updated_at", name, write_changes if new else None)


def completed_sales_daily(stream: DataFrame, latest: BucketedTable, totals: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Keep running daily totals of completed sales, counting each sale once in its latest
    version: a sale leaves the day of its old version when that was completed and joins the
    day of its new one when that is. ``read_daily_totals`` sums the changes of all batches."""

    def update(batch: DataFrame, epoch: int) -> None:
        query = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        apply_completed_batch(batch, epoch, latest, totals, query or checkpoint.replace("/", "_"))

    return start_query(stream.writeStream.foreachBatch(update), checkpoint, available_now)


def hourly_counts(stream: DataFrame, target: BucketedTable, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Rows and amount per whole hour of sale_date. Window state is kept in the
    checkpoint for every hour seen, so late rows still count in their hour; each batch
    emits the hours it changed, which replace their stored rows."""
    counts = stream.groupBy(F.window("sale_date", "1 hour")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("amount")
    )

    def replace_hours(stored: DataFrame, rows: DataFrame) -> DataFrame:
        return stored.join(rows.select("window_start"), "window_start", "left_anti").unionByName(rows)

    def publish(batch: DataFrame, epoch: int) -> None:
        hours = batch.select(
            F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "rows", "amount"
        )
        target.merge(hours, replace_hours)

    writer = counts.writeStream.outputMode("update").foreachBatch(publish)
    return start_query(writer, checkpoint, available_now)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with ``available_now`` to catch up and stop; a failure
    inside the stream is raised here."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(str(error))
