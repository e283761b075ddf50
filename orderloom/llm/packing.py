"""Packing token ids into fixed windows with a steady mixture of sources.

Each source is a queue of its documents' tokens. The queues are served in turns of
``grain`` tokens by deficit round-robin: a queue earns credit in proportion to its share of
the mixture, is served when it has earned another grain, and carries what is left of its
credit into the next window. As credit grows steadily, the place of every grain in the
served order follows from the queues' sizes alone. So each task can place its own tokens,
whatever window or partition they fall in, once it knows how many tokens of their queue
come before them.
"""

from __future__ import annotations

import zlib
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderloom.llm.rows import arrow_batch, schema_of, staged
from orderloom.llm.vocabulary import WordTextEncoder

WEIGHT_UNITS = 1 << 20
MOST_QUEUES = 1000
PLACED_AT_ONCE = 1 << 20
BROADCAST_ROWS = 500_000

STAGED = {"doc_id": "long", "source": "string", "part": "int", "before": "long", "n": "long", "ids": "binary"}
PIECES = {"doc_id": "long", "start": "long", "length": "long", "ids_crc32": "long", "doc_tokens": "long",
          "sequence_id": "long", "offset": "long", "source": "string"}


@dataclass(frozen=True)
class Schedule:
    """Served order of the grains of all queues."""

    totals: np.ndarray
    weights: np.ndarray
    grain: int

    def place(self, queue: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Place in the packed stream of token ``at`` of each ``queue``, the first of its piece."""
        grains = self.totals // self.grain
        number = at // self.grain
        served = np.empty(len(at), np.int64)
        others = np.arange(len(self.weights))
        step = max(1, PLACED_AT_ONCE // len(others)) if len(others) else 1
        for first in range(0, len(at), step):
            own, done = queue[first:first + step], number[first:first + step]
            # Grains that each other queue has earned by then; on a tie the first queue is served first.
            earned = ((2 * done + 1)[:, None] * self.weights - (others > own[:, None])) // self.weights[own][:, None]
            counts = np.minimum((earned + 1) // 2, grains)
            counts[np.arange(len(own)), own] = done
            served[first:first + step] = counts.sum(axis=1)
        rest = self.totals % self.grain
        after = grains.sum() * self.grain + (np.cumsum(rest) - rest)[queue] + at % self.grain
        return np.where(number < grains[queue], served * self.grain + at % self.grain, after)


def encode_queues(documents: DataFrame, vocabulary: str, end_id: int, key: str, text: str, source: str) -> DataFrame:
    """Each document's ids, with the number of its source's tokens before it in its partition."""

    def run(batches):
        from pyspark import TaskContext

        encoder, part, before = WordTextEncoder(vocabulary), TaskContext.get().partitionId(), {}
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                keys, texts, sources = (c.to_pylist() for c in batch.slice(at, 512).columns)
                ids = [encoder.encode(t or "") + end for t in texts]
                starts = []
                for s, packed in zip(sources, ids, strict=True):
                    starts.append(before.get(s, 0))
                    before[s] = starts[-1] + len(packed) // 4
                yield arrow_batch(STAGED, [keys, sources, [part] * len(ids), starts, [len(i) // 4 for i in ids], ids])

    columns = [documents[f"`{key}`"].cast("long"), documents[f"`{text}`"], documents[f"`{source}`"].cast("string")]
    return documents.select(*columns).mapInArrow(run, schema_of(STAGED))


def sum_before(rows: WindowSpec) -> Column:
    """Sum of ``n`` over the rows before each one."""
    return F.coalesce(F.sum("n").over(rows.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def pack_documents(documents: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text",
                   source: str = "source", window: int = 2048, grain: int = 128, end_id: int = 1,
                   mixture: Mapping[str | None, float] | None = None) -> DataFrame:
    """Pack all documents into windows of ``window`` tokens; returns one row per piece.

    A document is its text's ids and ``end_id``. A piece is a stretch of one document in
    one window: ``start`` tokens of the document come before it, and it lies at ``offset``
    of window ``sequence_id``. All windows are full but the last.

    ``mixture`` gives sources their target proportions (1 where a source is not named); by
    default each has its share of all tokens, so that the mixture holds to the end. A queue
    that runs dry leaves its turns to the others. Sources named in ``mixture`` and the largest others,
    ``MOST_QUEUES`` in all or as many as are named, are queues of their own; the rest share one more,
    with the sum of their proportions. Each window holds a queue's proportion to within a turn. A null source is a source of its own; a
    null or empty text is its end token; repeated rows are packed as often as they occur.
    ``grain`` must divide ``window``.
    """
    if window % grain:
        raise ValueError("grain must divide window")
    encoded = staged(encode_queues(documents, vocabulary, end_id, key, text, source), "encoded-documents")
    parts = encoded.groupBy("source", "part").agg(F.sum("n").alias("n"))
    sources = parts.groupBy("source").agg(F.sum("n").alias("n"))
    names = set(mixture or {})
    named = F.coalesce(F.col("source").isin([s for s in names if s is not None]), F.lit(None in names))
    largest = (sources.orderBy(named.desc(), F.desc("n"), F.col("source").asc_nulls_first())
               .limit(max(MOST_QUEUES, len(names))).collect())
    everything, known = sources.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    totals = [r["n"] for r in largest]
    if everything > sum(totals):
        totals.append(everything - sum(totals))
    wanted = np.array([float((mixture or {}).get(r["source"], 1.0)) if mixture else r["n"] for r in largest]
                      + [known - len(largest) if mixture else t for t in totals[len(largest):]], float)
    weights = np.maximum(1, np.round(wanted / max(wanted.sum(), 1e-300) * WEIGHT_UNITS)).astype(np.int64)
    schedule = Schedule(np.array(totals, np.int64), weights, grain)

    spark = documents.sparkSession
    queues = spark.createDataFrame([(r["source"], i) for i, r in enumerate(largest)], "source string, queue int")
    same = parts["source"].eqNullSafe(queues["source"])
    queued = parts.join(F.broadcast(queues), same, "left").select(parts["source"].alias("of"), F.col("part").alias("in"), "n",
                                                                  F.coalesce("queue", F.lit(len(largest))).alias("queue"))
    # The last queue may hold any number of sources: they are summed up within each partition first.
    partitions = queued.groupBy("queue", "in").agg(F.sum("n").alias("n")).select(
        "queue", "in", sum_before(Window.partitionBy("queue").orderBy("in")).alias("earlier"))
    inside = queued.withColumn("inside", sum_before(Window.partitionBy("queue", "in").orderBy("of")))
    bases = inside.join(partitions, ["queue", "in"]).select("of", "in", "queue", (F.col("earlier") + F.col("inside")).alias("base"))
    if parts.count() <= BROADCAST_ROWS:  # beyond that, the join picks its own way
        bases = F.broadcast(bases)
    based = encoded.join(bases, encoded["source"].eqNullSafe(bases["of"]) & (encoded["part"] == bases["in"]))
    based = based.select("doc_id", "source", "queue", (F.col("base") + F.col("before")).alias("at"), "n", "ids")

    def run(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                yield arrow_batch(PIECES, place_pieces(batch.slice(first, 512), schedule, window))

    return based.mapInArrow(run, schema_of(PIECES))


def place_pieces(batch, schedule: Schedule, window: int) -> list:
    """Cut the documents of a batch at the grains of their queues and place the pieces."""
    keys, sources, queues, ats, sizes, ids = (c.to_pylist() for c in batch.columns)
    columns: list[list] = [[] for _ in PIECES]
    grain = schedule.grain
    tail = int((schedule.totals // grain).sum()) * grain
    cuts = [np.concatenate([[at], np.arange(at // grain + 1, -(-(at + n) // grain)) * grain]) for at, n in zip(ats, sizes, strict=True)]
    counts = [len(c) for c in cuts]
    places = schedule.place(np.repeat(np.array(queues, np.int64), counts), np.concatenate(cuts).astype(np.int64)).tolist() if cuts else []
    done = 0
    for i, cut in enumerate(cuts):
        own = places[done:done + len(cut)]
        done += len(cut)
        stops = [*(cut[1:] - ats[i]).tolist(), sizes[i]]
        pieces: list[list[int]] = []
        for start, stop, place in zip((cut - ats[i]).tolist(), stops, own, strict=True):
            while start < stop:  # the queues' last tokens, less than a grain each, may cross windows
                end = min(stop, start + window - place % window) if place >= tail else stop
                if pieces and pieces[-1][1] == start and pieces[-1][2] + start - pieces[-1][0] == place and place % window:
                    pieces[-1][1] = end
                else:
                    pieces.append([start, end, place])
                place += end - start
                start = end
        for start, stop, place in pieces:
            values = (keys[i], start, stop - start, zlib.crc32(ids[i][4 * start:4 * stop]), sizes[i],
                      place // window, place % window, sources[i])
            for column, value in zip(columns, values, strict=True):
                column.append(value)
    return columns
