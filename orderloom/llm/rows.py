"""Running a Python step over the texts of a table in bounded slices of Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderloom.session import checkpoint_dir

COLUMN_TYPES = {
    "long": (T.LongType(), pa.int64()),
    "int": (T.IntegerType(), pa.int32()),
    "double": (T.DoubleType(), pa.float64()),
    "boolean": (T.BooleanType(), pa.bool_()),
    "string": (T.StringType(), pa.string()),
    "binary": (T.BinaryType(), pa.binary()),
    "longs": (T.ArrayType(T.LongType()), pa.list_(pa.int64())),
    "ints": (T.ArrayType(T.IntegerType()), pa.list_(pa.int32())),
}

# Texts handed to a step at once; a batch of very long texts is worked off in slices.
SLICE_ROWS = 256

MOST_WORDS, LONGEST_WORD = 400_000, 48


def schema_of(columns: dict[str, str]) -> T.StructType:
    return T.StructType([T.StructField(name, COLUMN_TYPES[kind][0]) for name, kind in columns.items()])


def arrow_batch(columns: dict[str, str], values: Sequence) -> pa.RecordBatch:
    arrays = [pa.array(v, type=COLUMN_TYPES[kind][1]) for v, kind in zip(values, columns.values(), strict=True)]
    return pa.RecordBatch.from_arrays(arrays, names=list(columns))


def map_texts(rows: DataFrame, text: str, columns: dict[str, str], make_step: Callable[[], Callable],
              keep: Iterable[str] | None = None) -> DataFrame:
    """Add ``columns`` (name to kind) that a Python step computes from column ``text``.

    ``make_step()`` runs once in each task and returns a function from a list of texts to
    one sequence of values per new column. A null text counts as empty. ``keep`` names the
    columns to carry along (all by default); one with the name of a new column gives way
    to it. Rows stay in their partitions; nothing is shuffled.
    """
    taken = {name.lower() for name in columns}
    wanted = None if keep is None else set(keep)
    kept = [f for f in rows.schema.fields if f.name.lower() not in taken and (wanted is None or f.name in wanted)]
    schema = T.StructType(kept + schema_of(columns).fields)
    names = [f.name for f in kept]
    at = names.index(text) if text in names else len(names)
    source = rows.select(*[rows[f"`{n}`"] for n in names],
                         *([] if text in names else [rows[f"`{text}`"].alias("__text")]))

    def run(batches):
        step = make_step()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                texts = [t or "" for t in part.column(at).to_pylist()]
                new = arrow_batch(columns, step(texts))
                yield pa.RecordBatch.from_arrays([part.column(i) for i in range(len(names))] + new.columns,
                                                 names=names + list(columns))

    return source.mapInArrow(run, schema)


class WordMemory(dict):
    """Remembers what ``work_out`` finds for each word. It forgets all words when it holds
    ``MOST_WORDS`` and never keeps one of over ``LONGEST_WORD`` characters, so its size is bounded
    for text without spaces too; such long runs are worked out whenever they come."""

    def work_out(self, word: str):
        raise NotImplementedError

    def __missing__(self, word: str):
        found = self.work_out(word)
        if len(word) <= LONGEST_WORD:
            if len(self) >= MOST_WORDS:
                self.clear()
            self[word] = found
        return found


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder name of its own in the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/llm/{name}-{uuid.uuid4().hex}"


def staged(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to a new table in the session's shared checkpoint folder and read
    it back: cuts the lineage, and every later pass sees the same rows."""
    spark: SparkSession = rows.sparkSession
    path = new_folder(spark, name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def held_out(key: str):
    """Whether a row belongs to the fifth of rows that no model is fitted on."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(False))
