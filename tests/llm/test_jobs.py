"""The columns that the jobs derive from the operators, on a small folder of tables."""

import hashlib
import math
import zlib

import numpy as np
import pytest
import tiktoken

from orderloom.llm import jobs, rows
from orderloom.llm.near_duplicates import simhash
from orderloom.llm.packing import Schedule, pack_documents
from orderloom.llm.rows import WordMemory
from orderloom.llm.byte_pairs import read_ranks
from orderloom.llm.vocabulary import SPLIT, vocabulary_path

GOOD, BAD = "a calm and useful text about rivers number {} ", "you stupid awful idiots number {} "


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: (BAD if i % 3 == 0 else GOOD).format(i % 7) * (1 + i % 4) for i in range(120)} | {120: None, 121: ""}
    spark.createDataFrame([(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 != 0), int(i % 3 == 0)) for i in range(120)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path, texts


@pytest.mark.parametrize("job,least,label", [(jobs.document_toxicity, 0.5, 0), (jobs.document_quality, 0.3, 1)])
def test_scores_tell_held_out_documents(spark, folder, job, least, label):
    path, texts = folder
    found = {r.doc_id: r for r in job(spark, path).collect()}
    assert set(found) == set(texts)
    for i, r in found.items():
        assert r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert r.predicted == int(r.score >= least) and 0 <= r.score <= 1
    right = [r.predicted == (int(i % 3 != 0) if label else int(i % 3 == 0)) for i, r in found.items() if r.held_out and i < 120]
    assert len(right) > 10 and sum(right) > 0.9 * len(right)


def test_digests_of_ids_and_texts(spark, folder):
    path, texts = folder
    ranks = read_ranks(vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    encoding = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    for r in jobs.document_byte_pairs(spark, path).collect():
        ids = encoding.encode_ordinary(texts[r.doc_id] or "")
        assert r.n_tokens == len(ids) and r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


def test_fingerprints_are_sixteen_digits(spark, folder):
    path, texts = folder
    for r in jobs.document_near_duplicates(spark, path).collect():
        assert r.fingerprint == f"{simhash(texts[r.doc_id] or '') % (1 << 64):016x}" and r.component_id <= r.doc_id


def test_packing_of_many_sources():
    rng = np.random.default_rng(1)
    schedule = Schedule(rng.integers(10_000, 90_000, 1000), rng.integers(1, 2000, 1000), 128)
    queue = np.repeat(np.arange(1000), 3)
    at = rng.integers(0, 9_000, 3000) // 128 * 128
    places = schedule.place(queue, at)
    assert len(set(places.tolist())) == len(set(zip(queue.tolist(), at.tolist(), strict=True)))


def test_every_named_source_has_its_proportion(spark, monkeypatch):
    monkeypatch.setattr("orderloom.llm.packing.MOST_QUEUES", 2)
    texts = [(i, "cat " * 99, f"s{i % 5}") for i in range(500)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    mixture = {"s1": 4.0, "s2": 2.0, "s4": 1.0}
    held: dict[str, int] = {}
    for r in pack_documents(docs, vocabulary_path("word_bpe_49k.json"), window=1024, grain=32, mixture=mixture).collect():
        if r.sequence_id == 3:
            held[r.source] = held.get(r.source, 0) + r.length
    # The two other sources share a queue with the sum of their proportions.
    shares = {"s1": 4 / 9, "s2": 2 / 9, "s4": 1 / 9}
    assert all(math.isclose(held[s], 1024 * share, abs_tol=33) for s, share in shares.items())


def test_word_memory_is_bounded(monkeypatch):
    monkeypatch.setattr(rows, "MOST_WORDS", 10)

    class Lengths(WordMemory):
        def work_out(self, word):
            return len(word)

    known = Lengths()
    for word in ["字" * 5000, *map(str, range(35))]:
        assert known[word] == len(word)
        assert len(known) <= 10 and all(len(w) <= rows.LONGEST_WORD for w in known)
