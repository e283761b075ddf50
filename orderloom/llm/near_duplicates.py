"""Near duplicates by SimHash, found with a generalised pigeonhole search.

The 64 fingerprint bits are split into partitions of bits that tend to agree. Two
fingerprints within ``max_bits`` differ by at most ``t`` bits in one of the partitions as
long as the partitions' thresholds ``t`` plus one add up to ``max_bits`` plus one, so
thresholds may differ: those that promise the fewest candidates are chosen by dynamic
programming. Candidates meet on the value of a partition, are verified on all 64 bits and
linked into components.

Copies share a fingerprint and are searched once. Where very many fingerprints meet on one
value, they are split once more by the remaining bits, and each such group is linked by a
spanning forest in place of all its pairs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orderloom.llm.rows import arrow_batch, map_texts, schema_of, staged
from orderloom.operators.components import connected_components

SEED = 42
BLOCK = 1 << 15
CROWDED = 64


def simhash(text: str, shingle_words: int = 3) -> int:
    """64-bit SimHash of the text's word shingles, repeats included; 0 without any word.

    A-Z count as a-z; words are runs of anything but ASCII white space; a text with fewer
    words than a shingle is one shingle. A bit is set if it is set in over half the hashes.
    """
    words = text.encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - size + 1].tolist()
    stops = ends[size - 1:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), BLOCK):
        hashes = np.array([xxh64_intdigest(joined[a:b], SEED)
                           for a, b in zip(starts[at:at + BLOCK], stops[at:at + BLOCK], strict=True)], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, text: str = "text", fingerprint: str = "fingerprint",
                 shingle_words: int = 3, keep=None) -> DataFrame:
    """Add the SimHash of each whole text as a signed 64-bit column."""

    def make_step():
        return lambda texts: (np.array([simhash(t, shingle_words) for t in texts], np.uint64).view(np.int64),)

    return map_texts(documents, text, {fingerprint: "long"}, make_step, keep)


@dataclass(frozen=True)
class Partition:
    bits: tuple[int, ...]
    threshold: int

    @property
    def mask(self) -> int:
        return sum(1 << b for b in self.bits)


def signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def bit_statistics(prints: DataFrame, column: str) -> tuple[int, np.ndarray]:
    """Number of fingerprints and, for each pair of bits, how many have both set."""

    def run(batches):
        both, n = np.zeros((64, 64), np.int64), 0
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            both += (bits.T @ bits).astype(np.int64)
            n += len(values)
        yield arrow_batch({"n": "long", "both": "longs"}, [[n], [both.ravel()]])

    parts = prints.select(column).mapInArrow(run, schema_of({"n": "long", "both": "longs"}))
    total = parts.select("n", F.posexplode("both").alias("at", "both")).groupBy("at").agg(
        F.sum("both").alias("both"), F.sum("n").alias("n")).collect()
    both = np.zeros(64 * 64)
    for r in total:
        both[r["at"]] = r["both"]
    return (total[0]["n"] if total else 0), both.reshape(64, 64)


def group_correlated(both: np.ndarray, n: int, parts: int) -> list[tuple[int, ...]]:
    """Split the bits into ``parts`` groups of near equal size, each grown from the bit with
    the strongest ties left by adding the one that correlates most with the group."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    ties = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(ties, 0.0)
    left, groups = list(range(64)), []
    for part in range(parts):
        size = len(left) // (parts - part)
        group = [max(left, key=lambda b: ties[b, left].sum())]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: ties[b, group].sum()))
            left.remove(group[-1])
        groups.append(tuple(sorted(group)))
    return groups


def allocate_thresholds(groups: Sequence[Sequence[int]], share: np.ndarray, n: int, max_bits: int) -> tuple[float, list[Partition]]:
    """Thresholds of least estimated cost with sum of (threshold + 1) = ``max_bits`` + 1.

    The cost of a threshold is the number of probes it needs plus the number of pairs
    expected within it, from each bit's chance to differ. A threshold of -1 skips a group.
    """
    costs = []
    for group in groups:
        within = np.zeros(max_bits + 1)
        within[0] = 1.0
        for differ in 2 * share[list(group)] * (1 - share[list(group)]):
            within = within * (1 - differ) + np.concatenate([[0.0], within[:-1]]) * differ
        probes = np.cumsum([comb(len(group), t) for t in range(max_bits + 1)])
        costs.append([0.0] + [n * probes[t] + n * n / 2 * within[:t + 1].sum() for t in range(max_bits + 1)])
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        best = {spent: min((best[spent - t][0] + cost[t], best[spent - t][1] + [t - 1])
                           for t in range(spent + 1) if spent - t in best) for spent in range(max_bits + 2)}
    total, thresholds = best[max_bits + 1]
    return total, [Partition(tuple(g), t) for g, t in zip(groups, thresholds, strict=True) if t >= 0]


def plan_search(prints: DataFrame, column: str, max_bits: int) -> list[Partition]:
    n, both = bit_statistics(prints, column)
    share = np.diag(both) / max(n, 1)
    plans = [allocate_thresholds(group_correlated(both, n, parts), share, n, max_bits) for parts in range(1, max_bits + 2)]
    return min(plans, key=lambda p: p[0])[1]


def link_group(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links of a spanning forest over fingerprints within ``max_bits`` of one another."""
    left = np.unique(prints)
    links = []
    while len(left):
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            one = frontier.pop()
            near = np.bitwise_count((left ^ one).view(np.uint64)) <= max_bits  # signed counts the absolute value
            reached = left[near]
            links += [(int(one), int(x)) for x in reached]
            frontier += list(reached)
            left = left[~near]
    return links


def near_links(prints: DataFrame, column: str, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``max_bits`` of
    one another, directly or through others."""
    own = F.col(column)
    probes = []
    for number, part in enumerate(plan_search(prints, column, max_bits)):
        flips = [signed(sum(1 << b for b in chosen)) for t in range(1, part.threshold + 1) for chosen in combinations(part.bits, t)]
        value = own.bitwiseAND(F.lit(signed(part.mask)))
        probes.append(prints.select(own.alias("print"), F.lit(number).alias("part"), F.lit(True).alias("own"), value.alias("value")))
        if flips:
            probes.append(prints.select(own.alias("print"), F.lit(number).alias("part"), F.lit(False).alias("own"),
                                        F.explode(F.lit(flips)).alias("flip"), value.alias("value"))
                          .withColumn("value", F.col("value").bitwiseXOR(F.col("flip"))).drop("flip"))
    rows = probes[0]
    for more in probes[1:]:
        rows = rows.unionByName(more)
    place = ["part", "value"]
    sizes = rows.groupBy(*place).agg(F.sum(F.col("own").cast("int")).alias("owners"), F.count(F.lit(1)).alias("members"))
    met = sizes.where((F.col("owners") > 0) & (F.col("members") > 1))
    rows = staged(rows.join(met, place), "fingerprint-probes")

    few = rows.where(F.col("members") <= CROWDED)
    left, right = few.where("own").select(*place, F.col("print").alias("a")), few.select(*place, F.col("print").alias("b"), "own")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    pairs = left.join(right, place).where((F.col("a") != F.col("b")) & (~F.col("own") | (F.col("a") < F.col("b"))) & near).select("a", "b")

    # Within a crowded place, two near fingerprints agree on one of max_bits + 1 strips of the bits.
    strips = [signed(sum(1 << b for b in range(s, 64, max_bits + 1))) for s in range(max_bits + 1)]
    crowd = rows.where(F.col("members") > CROWDED).select(*place, "print", F.posexplode(F.lit(strips)).alias("strip", "mask"))
    crowd = crowd.withColumn("rest", F.col("print").bitwiseAND(F.col("mask")))

    def link(key, table):
        links = link_group(table.column("print").to_numpy(), max_bits)
        import pyarrow as pa

        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    groups = [*place, "strip", "rest"]
    crowd = crowd.join(crowd.groupBy(*groups).count().where("count > 1").drop("count"), groups)
    forests = crowd.groupBy(*groups).applyInArrow(link, schema_of({"a": "long", "b": "long"}))
    return pairs.unionByName(forests).distinct()


def group_near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3,
                          max_bits: int = 3, keep=None) -> DataFrame:
    """Add ``fingerprint`` (signed 64-bit), ``component_id``, the smallest ``key`` among the
    documents reachable through fingerprints that differ in at most ``max_bits`` bits, and
    ``is_first``, true for exactly one document of each component, one with that key.

    Null and empty texts have the fingerprint 0 and are linked like any other. Null keys are
    passed over in the minimum; a component of nothing else has a null id. Input columns
    named like a result give way.
    """
    printed = fingerprints(documents, text, "fingerprint", shingle_words, keep).drop("component_id", "is_first")
    printed = staged(printed.withColumn("__row", F.monotonically_increasing_id()), "fingerprints")
    place = F.struct(F.col(key).isNull().alias("no_key"), F.col(key).alias("key"), F.col("__row").alias("row"))
    firsts = staged(printed.groupBy("fingerprint").agg(F.min(place).alias("first")), "distinct-fingerprints")
    links = staged(near_links(firsts, "fingerprint", max_bits).withColumn("link", F.struct("a", "b")), "fingerprint-links")
    ends = links.select(F.col("a").alias("fingerprint"), "link").unionByName(links.select(F.col("b").alias("fingerprint"), "link"))
    labels = connected_components(ends.select("fingerprint").distinct(), ends, "fingerprint", "link")
    grouped = firsts.join(labels, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("smallest"))
    ids = grouped.join(smallest, "component").select("fingerprint", F.col("smallest").alias("__smallest"))
    found = printed.join(ids, "fingerprint")
    names = [c for c in printed.columns if c not in ("fingerprint", "__row")]
    return found.select(*[f"`{c}`" for c in names], "fingerprint", F.col("__smallest.key").alias("component_id"),
                        (F.col("__row") == F.col("__smallest.row")).alias("is_first"))
