"""A store of token ids with constant-time access by document key.

The store is a table of shards in ascending key order. A shard's row holds the raw ids of
its documents, one after the other, and an index: a minimal perfect hash sends each of the
shard's keys to a number of its own, under which a fingerprint of the key and its
documents' place stand. The hash keeps a few bits a key and never the keys themselves; the
fingerprint tells keys that the shard lacks.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.rows import arrow_batch, schema_of
from orderloom.llm.vocabulary import ByteTextEncoder

SHARD_TOKENS = 4_000_000
SHARD_DOCUMENTS = 50_000
SHARD = {"part": "int", "shard": "int", "documents": "long", "tokens": "long", "id_bytes": "int", "payload": "binary",
         "starts": "binary", "keys": "binary", "levels": "binary", "bits": "binary", "prints": "binary", "firsts": "binary"}
ENTRY = {"key": "long", "part": "int", "shard": "int", "at": "long", "n_tokens": "long", "ids_crc32": "long"}


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well-spread unsigned 64-bit hashes of integer keys."""
    x = keys.astype(np.int64).view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


@dataclass(frozen=True)
class PerfectHash:
    """Sends each of n distinct keys to its own number below n.

    Level by level, the keys still without a place are hashed into a bit field; a key alone
    on its bit takes it, the others go on to the next level. A key's number is the count of
    bits set before its own.
    """

    levels: np.ndarray
    bits: np.ndarray
    before: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        left, levels, fields = np.unique(keys), [], []
        while len(left):
            size = 64 * (1 + 3 * len(left) // 128)
            at = mixed(left, len(levels)) % np.uint64(size)
            alone = np.bincount(at.astype(np.int64), minlength=size) == 1
            levels.append(size // 64)
            fields.append(np.packbits(alone, bitorder="little").view("<u8"))
            left = left[~alone[at.astype(np.int64)]]
        return cls.of(np.array(levels, np.int64), np.concatenate([*fields, np.zeros(0, "<u8")]).astype("<u8"))

    @classmethod
    def of(cls, levels: np.ndarray, bits: np.ndarray) -> PerfectHash:
        return cls(levels, bits, np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)]))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Numbers of the keys; some number or -1 for keys that the hash was not built for."""
        found, open_, first = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, words in enumerate(self.levels.tolist()):
            at = mixed(keys[open_], level) % np.uint64(64 * words)
            word, bit = first + (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
            hit = (self.bits[word] >> bit) & np.uint64(1) == 1
            below = self.bits[word] & ((np.uint64(1) << bit) - np.uint64(1))
            found[open_[hit]] = (self.before[word] + np.bitwise_count(below))[hit]
            open_ = open_[~hit]
            first += words
        return found


def pack_shard(part: int, shard: int, keys: list, ids: list[np.ndarray]):
    """One row of the store. Null keys stand first and are not indexed."""
    known = np.array([k for k in keys if k is not None], np.int64)
    nulls = len(keys) - len(known)
    distinct, firsts = np.unique(known, return_index=True)
    index = PerfectHash.build(distinct)
    numbers = index.find(distinct)
    prints, places = np.zeros(len(distinct), "<u4"), np.zeros(len(distinct), "<i8")
    prints[numbers] = (mixed(distinct, 99) >> np.uint64(32)).astype("<u4")
    places[numbers] = firsts + nulls
    starts = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype("<i8")
    joined = np.concatenate([*ids, np.zeros(0, np.uint32)])
    width = 2 if joined.max(initial=0) < 1 << 16 else 4
    values = [part, shard, len(keys), int(starts[-1]), width, joined.astype(f"<u{width}").tobytes(), starts.tobytes(),
              known.astype("<i8").tobytes(), index.levels.tobytes(), index.bits.tobytes(), prints.tobytes(), places.tobytes()]
    return arrow_batch(SHARD, [[v] for v in values])


class ShardReader:
    """Keyed access to one row of the store."""

    def __init__(self, row: dict):
        self.ids = np.frombuffer(row["payload"], f"<u{row['id_bytes']}")
        self.starts, self.keys = np.frombuffer(row["starts"], "<i8"), np.frombuffer(row["keys"], "<i8")
        self.index = PerfectHash.of(np.frombuffer(row["levels"], np.int64), np.frombuffer(row["bits"], "<u8"))
        self.prints, self.firsts = np.frombuffer(row["prints"], "<u4"), np.frombuffer(row["firsts"], "<i8")

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Number of each key's first document in the shard; -1 where the shard lacks the key."""
        if not len(self.prints):
            return np.full(len(keys), -1, np.int64)
        number = self.index.find(keys)
        same = (number >= 0) & (self.prints[number] == (mixed(keys, 99) >> np.uint64(32)).astype("<u4"))
        return np.where(same, self.firsts[number], -1)

    def document(self, place: int) -> np.ndarray:
        return self.ids[self.starts[place]:self.starts[place + 1]].astype("<u4")


def write_id_store(documents: DataFrame, vocabulary: str, path: str, key: str = "doc_id", text: str = "text",
                   end_id: int = 2) -> None:
    """Write the ids of every whole text, each followed by ``end_id``, in ascending key order.

    Null keys come first; documents of one key follow one another in the order of their
    texts' hashes. A null or empty text is its end id. A shard closes after
    ``SHARD_TOKENS`` ids or ``SHARD_DOCUMENTS`` documents. Other columns are not stored.
    """
    order = [F.col("key").asc_nulls_first(), F.col("tie")]
    rows = documents.select(documents[f"`{key}`"].cast("long").alias("key"), documents[f"`{text}`"].alias("text"),
                            F.xxhash64(documents[f"`{text}`"]).alias("tie"))

    def run(batches):
        from pyspark import TaskContext

        encoder, part, shard = ByteTextEncoder(vocabulary), TaskContext.get().partitionId(), 0
        keys, ids, tokens = [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                piece = batch.slice(at, 256)
                for k, t in zip(piece.column(0).to_pylist(), piece.column(1).to_pylist(), strict=True):
                    keys.append(k)
                    ids.append(np.append(encoder.encode(t or ""), np.uint32(end_id)))
                    tokens += len(ids[-1])
                    if tokens >= SHARD_TOKENS or len(keys) >= SHARD_DOCUMENTS:
                        yield pack_shard(part, shard, keys, ids)
                        keys, ids, tokens, shard = [], [], 0, shard + 1
        if keys:
            yield pack_shard(part, shard, keys, ids)

    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged.select("key", "text").mapInArrow(run, schema_of(SHARD)).write.parquet(path)


def read_id_store(store: DataFrame) -> DataFrame:
    """One row per stored document: ``key``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian 32-bit integers).

    Each key is looked up through its shard's index; the further documents of a key follow
    its first.
    """

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                shard = ShardReader(row)
                nulls = row["documents"] - len(shard.keys)
                places = shard.places(shard.keys)
                places += np.arange(len(places)) - np.searchsorted(shard.keys, shard.keys)
                places = np.concatenate([np.arange(nulls), places])
                crcs = [zlib.crc32(shard.document(p).tobytes()) for p in places.tolist()]
                n = len(places)
                yield arrow_batch(ENTRY, [[None] * nulls + shard.keys.tolist(), [row["part"]] * n, [row["shard"]] * n,
                                          shard.starts[places], shard.starts[places + 1] - shard.starts[places], crcs])

    earlier = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = store.select("part", "shard", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("base"))
    found = store.mapInArrow(run, schema_of(ENTRY)).join(bases, ["part", "shard"])
    return found.select("key", (F.col("base") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")
