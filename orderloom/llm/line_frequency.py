"""Quality rules on documents: counts within each text, and lines that many documents of
one host repeat.

Lines are normalised and hashed together with their host, and the documents that carry a
line are counted. Near copies must not turn their own text into boilerplate, so documents
count once if their SimHashes differ in few bits from that of one already counted. Near
copies are not chained: documents that share long notices would all end up in one group.
Lines above the limit are removed, and a document that keeps too little of its text is
rejected.
"""

from __future__ import annotations


import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orderloom.llm.near_duplicates import signed, simhash
from orderloom.llm.rows import arrow_batch, map_texts, schema_of, staged

SYMBOLS = b"#*$%&|<>"
WHITE = b" \t\n\x0b\x0c\r"
COPY_BITS = 6
PARTS = 32
DIGITS = bytes.maketrans(b"0123456789", b"0000000000")
COUNTS = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long"}


def repeated_words(hashes: np.ndarray) -> int:
    """Words that lie in a window of three words found twice or more."""
    if len(hashes) < 4:
        return 0
    windows = hashes[:-2] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[2:]
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    again = counts[which] > 1
    covered = np.zeros(len(hashes), bool)
    for shift in range(3):
        covered[shift:len(again) + shift] |= again
    return int(covered.sum())


def line_key(line_words: list[bytes], host: int) -> int:
    """Signed 64-bit hash of a line in lower case, digits as 0, single spaces, at a host."""
    key = xxh64_intdigest(b" ".join(line_words).lower().translate(DIGITS), host)
    return key - (1 << 64) if key >= 1 << 63 else key


def count_text(text: str) -> tuple[list[int], list[list[bytes]]]:
    """The counts named in ``COUNTS`` and the words of each line that has any."""
    data = text.encode("utf-8")
    lines = [(line, words) for line in data.split(b"\n") if (words := line.split())]
    words = [w for _, own in lines for w in own]
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    return [len(words), len(text) - (len(data) - len(data.translate(None, WHITE))),
            len(data) - len(data.translate(None, SYMBOLS)), len(lines) - len({line for line, _ in lines}),
            repeated_words(hashes)], [own for _, own in lines]


def count_apart(carriers: DataFrame, keys: list[str], limit: int) -> DataFrame:
    """For each group of ``keys``, which start with ``line``, the fingerprints (``print``) over
    ``COPY_BITS`` bits from all listed before them, numbered from 1 up to ``limit`` + 1."""
    columns = {"line": "long", "print": "long", "number": "long"}

    def run(batches):
        group, counted = None, []
        for batch in batches:
            if not batch.num_rows:
                continue
            *places, prints = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            changed = np.any([p[1:] != p[:-1] for p in places], axis=0)
            starts = [0, *(np.flatnonzero(changed) + 1).tolist(), batch.num_rows]
            found = []
            for start, stop in zip(starts[:-1], starts[1:], strict=True):
                here = tuple(int(p[start]) for p in places)
                if here != group:
                    group, counted = here, []
                left = prints[start:stop].view(np.uint64)
                for one in counted:
                    left = left[np.bitwise_count(left ^ one) > COPY_BITS]
                while len(left) and len(counted) <= limit:
                    counted.append(left[0])
                    found.append((here[0], signed(int(left[0])), len(counted)))
                    left = left[np.bitwise_count(left ^ left[0]) > COPY_BITS]
            yield arrow_batch(columns, list(zip(*found, strict=True)) or [[], [], []])

    placed = carriers.select(*keys, "print").repartition(*keys).sortWithinPartitions(*keys, "print")
    return placed.mapInArrow(run, schema_of(columns))


def boilerplate_lines(texts: DataFrame, max_documents: int) -> DataFrame:
    """Line hashes (``line``) above the limit, from each document's ``__lines`` and its
    SimHash ``__print``. The carriers of a line are counted in parts, then over all parts."""
    carriers = texts.select(F.explode("__lines").alias("line"), F.col("__print").alias("print")).distinct()
    often = carriers.groupBy("line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > max_documents).select("line")
    parted = carriers.join(often, "line").withColumn("part", F.pmod(F.xxhash64("print"), F.lit(PARTS)))
    parts = staged(count_apart(parted, ["line", "part"], max_documents), "line-carriers")
    return parts.unionByName(count_apart(parts, ["line"], max_documents)).where(
        F.col("number") > max_documents).select("line").distinct()


def apply_quality_rules(documents: DataFrame, text: str = "text", host: str = "source", keep=None,
                        min_words: int = 50, max_repeat_percent: int = 50, max_documents: int = 20,
                        min_left_percent: int = 30, remove_lines: bool = False) -> DataFrame:
    """Add the counts in ``COUNTS``, ``base_failed``, ``n_removed_words`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than ``max_repeat_percent``
    percent of them in repeated three-word windows. A line is boilerplate at its host when
    more than ``max_documents`` documents carry it, near copies counted as one. ``kept`` is
    false for base failures and for documents of which less than ``min_left_percent``
    percent of the words lie outside boilerplate lines.
    With ``remove_lines`` the boilerplate lines are also cut from ``text``.

    Words are runs of anything but ASCII white space. A null or empty text has no words and
    fails; a null host is a host of its own. Input columns named like a result give way.
    """
    results = {*COUNTS, "base_failed", "n_removed_words", "kept", "__row", "__lines", "__line_words", "__print"}
    carried = [f.name for f in documents.schema.fields
               if f.name.lower() not in results and (keep is None or f.name in keep or (remove_lines and f.name == text))]

    def make_step():
        def step(pairs):
            columns = [[] for _ in range(len(COUNTS) + 3)]
            for pair in pairs:
                tag, _, own = pair.partition("\n")
                counts, lines = count_text(own)
                weight: dict[int, int] = {}
                at = xxh64_intdigest(tag)
                for words in lines:
                    key = line_key(words, at)
                    weight[key] = weight.get(key, 0) + len(words)
                for column, value in zip(columns, [*counts, list(weight), list(weight.values()), signed(simhash(own))], strict=True):
                    column.append(value)
            return columns
        return step

    tagged = documents.select(*[documents[f"`{c}`"] for c in carried], F.concat(
        F.regexp_replace(F.coalesce(documents[f"`{host}`"].cast("string"), F.lit("\t")), "\n", " "), F.lit("\n"),
        F.coalesce(documents[f"`{text}`"], F.lit(""))).alias("__tagged"))
    counted = map_texts(tagged, "__tagged", {**COUNTS, "__lines": "longs", "__line_words": "ints", "__print": "long"}, make_step, carried)
    counted = staged(counted.withColumn("__row", F.monotonically_increasing_id()), "quality-counts")

    lines = counted.select("__row", F.explode(F.arrays_zip("__lines", "__line_words")).alias("l")).select(
        "__row", F.col("l.__lines").alias("line"), F.col("l.__line_words").alias("words"))
    frequent = boilerplate_lines(counted.select("__lines", "__print"), max_documents)
    removed = lines.join(frequent, "line").groupBy("__row").agg(
        F.sum("words").alias("n_removed_words"), *([F.collect_list("line").alias("__cut")] if remove_lines else []))
    judged = counted.drop("__lines", "__line_words", "__print").join(removed, "__row", "left").drop("__row")
    judged = (judged.withColumn("n_removed_words", F.coalesce("n_removed_words", F.lit(0)))
              .withColumn("base_failed", (F.col("n_words") < min_words)
                          | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
              .withColumn("kept", ~F.col("base_failed") & (100 * (F.col("n_words") - F.col("n_removed_words"))
                                                           >= min_left_percent * F.col("n_words"))))
    return cut_lines(judged, text, host) if remove_lines else judged


def cut_lines(judged: DataFrame, text: str, host: str) -> DataFrame:
    """Cut from ``text`` the lines whose keys are listed in ``__cut``."""
    names = [n for n in judged.columns if n != "__cut"]
    schema = judged.select(names).schema

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            texts, hosts, cuts = (batch.column(n).to_pylist() for n in (text, host, "__cut"))
            for i, cut in enumerate(cuts):
                if cut and texts[i]:
                    tag = "\t" if hosts[i] is None else str(hosts[i]).replace("\n", " ")
                    at, gone = xxh64_intdigest(tag), set(cut)
                    texts[i] = "\n".join(line for line in texts[i].split("\n")
                                         if not (w := line.encode("utf-8").split()) or line_key(w, at) not in gone)
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()) if n == text else batch.column(n) for n in names], names=names)

    return judged.mapInArrow(run, schema)
