"""Token ids, counts and stores against the libraries that own the vocabularies."""

import base64
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from orderloom.llm.byte_pairs import encode_decode, read_ranks
from orderloom.llm import packing
from orderloom.llm.id_store import PerfectHash, ShardReader, read_id_store, write_id_store
from orderloom.llm.packing import pack_documents
from orderloom.llm.token_counts import RunCounts, count_tokens
from orderloom.llm.vocabulary import SPLIT, vocabulary_path

# Made-up odd texts: special tokens as plain text, unusual white space, long runs.
TEXTS = [None, "", " ", "The  cat's hat.\n\n  It   sat\t", "<|endoftext|> a<|startoftext|>b", "ΣΑΣ ÉCOLE éa İ ǅ",
         "a\x1cb\x85c\xa0 \xa0d", "日本語のテキスト 🙂", "x" * 5000, "word " * 30000, "éa" * 40000, "don't 'LL 42 ½", "The  cat's hat."]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, f"s{i % 3}" if i % 4 else None, "mine", -1) for i, t in enumerate(TEXTS)] + [(None, "no key", "s1", "x", 0), (5, "again", "s1", "x", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_tokens string, start long")


def library_ids(name, text):
    return Tokenizer.from_file(vocabulary_path(name)).encode(text or "", add_special_tokens=False).ids


def test_byte_pairs_match_and_round_trip(documents):
    path = vocabulary_path("byte_bpe_multi_50k.tiktoken")
    own = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=read_ranks(path), special_tokens={})
    for r in encode_decode(documents, path).collect():
        assert bytes(r["decoded"]).decode() == (r["text"] or "")
        assert np.frombuffer(r["ids"], "<u4").tolist() == own.encode_ordinary(r["text"] or "")
        assert r["n_tokens"] == len(r["ids"]) // 4
    for r in encode_decode(documents, path, digests=True).collect():
        assert r["decoded_sha256"] == hashlib.sha256((r["text"] or "").encode()).hexdigest()


def test_ranks_file_format(tmp_path):
    (tmp_path / "ranks").write_bytes(base64.b64encode(b"a b") + b" 7\n")
    assert read_ranks(tmp_path / "ranks") == {b"a b": 7}


def test_token_counts_match_the_library(documents):
    for r in count_tokens(documents, vocabulary_path("word_bpe_49k.json")).collect():
        expected = len(library_ids("word_bpe_49k.json", r["text"]))
        assert (r["n_tokens"], r["n_bytes"], r["over_limit"]) == (expected, len((r["text"] or "").encode()), expected > 2048)


def test_the_transducer_counts_words_of_all_scripts():
    """Made-up runs that mix letters, marks, digits and signs of neighbouring blocks."""
    rng, runs = random.Random(3), RunCounts(vocabulary_path("word_bpe_49k.json"))
    library = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    blocks = [(33, 127), (0xC0, 0x250), (0x300, 0x340), (0x370, 0x530), (0x5D0, 0x700), (0x900, 0xE80), (0x1E00, 0x2000),
              (0x2010, 0x2028), (0x3041, 0x3100), (0x4E00, 0x9000), (0xAC00, 0xD7A0), (0x1F300, 0x1F700)]
    for _ in range(5000):
        chosen = rng.sample(blocks, 2)
        run = "".join(chr(rng.randrange(*rng.choice(chosen))) for _ in range(rng.randint(1, 20)))
        for part in run.split():
            assert runs[part] == len(library.encode(part, add_special_tokens=False).ids), part


def test_id_store_keeps_every_document_in_key_order(spark, documents, scratch_dir):
    path = os.path.join(scratch_dir, "ids")
    write_id_store(documents, vocabulary_path("byte_bpe_50k.json"), path)
    rows = sorted(read_id_store(spark.read.parquet(path)).collect(), key=lambda r: r["start"])
    assert [r["key"] for r in rows] == [None, *sorted([*range(len(TEXTS)), 5])]
    expected = {i: library_ids("byte_bpe_50k.json", t) + [2] for i, t in enumerate(TEXTS)}
    start = 0
    for r in rows:
        assert r["start"] == start
        start += r["n_tokens"]
        if r["key"] not in (None, 5):
            ids = np.array(expected[r["key"]], "<u4")
            assert (r["n_tokens"], r["ids_crc32"]) == (len(ids), zlib.crc32(ids.tobytes()))
    shards = [ShardReader(r.asDict()) for r in spark.read.parquet(path).collect()]
    assert [s.places(np.array([10 ** 12 + 1])).tolist() for s in shards] == [[-1]] * len(shards)


@pytest.mark.parametrize("n", [0, 1, 2, 1000, 30_000])
def test_perfect_hash_is_minimal(n):
    keys = np.arange(n, dtype=np.int64) * 7 - 50
    assert sorted(PerfectHash.build(keys).find(keys).tolist()) == list(range(n))


def check_packing(rows, documents, window):
    ids = {d["doc_id"]: np.array(library_ids("word_bpe_49k.json", d["text"]) + [1], "<u4") for d in documents}
    by_window, by_document = {}, {}
    for r in rows:
        by_window.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        by_document.setdefault(r["doc_id"], []).append((r["start"], r["length"]))
        own = ids[r["doc_id"]]
        assert r["doc_tokens"] == len(own)
        assert r["ids_crc32"] == zlib.crc32(own[r["start"]:r["start"] + r["length"]].tobytes())
    for pieces in (*by_window.values(), *by_document.values()):
        end = 0
        for at, length in sorted(pieces):
            assert at == end and length > 0
            end += length
    assert {d: sum(n for _, n in p) for d, p in by_document.items()} == {d: len(i) for d, i in ids.items()}
    sizes = [sum(n for _, n in by_window[s]) for s in sorted(by_window)]
    assert sorted(by_window) == list(range(len(sizes))) and all(s == window for s in sizes[:-1]) and sizes[-1] <= window


@pytest.mark.parametrize("mixture", [None, {"s0": 0.7, None: 0.1, "s2": 0.2}])
def test_packing_places_every_token_once(documents, mixture):
    unique = documents.where("doc_id is not null").dropDuplicates(["doc_id"]).repartition(4).checkpoint()
    rows = pack_documents(unique, vocabulary_path("word_bpe_49k.json"), window=64, grain=16, mixture=mixture).collect()
    check_packing(rows, unique.collect(), 64)


def test_sources_beyond_the_queues_share_one(documents, monkeypatch):
    monkeypatch.setattr(packing, "MOST_QUEUES", 1)
    unique = documents.where("doc_id is not null").dropDuplicates(["doc_id"]).repartition(4).checkpoint()
    rows = pack_documents(unique, vocabulary_path("word_bpe_49k.json"), window=64, grain=16).collect()
    check_packing(rows, unique.collect(), 64)


def test_packing_holds_the_mixture_in_every_window(spark):
    rows = [(i, "cat " * (40 + i % 90), "big" if i % 4 else "small") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    share = {}
    for r in pack_documents(docs, vocabulary_path("word_bpe_49k.json"), window=256, grain=32).collect():
        if r["source"] == "small":
            share[r["sequence_id"]] = share.get(r["sequence_id"], 0) + r["length"]
    whole = sum(share.values()) / (max(share) + 1)
    assert all(abs(share.get(s, 0) - whole) <= 32 for s in range(max(share) - 1))


def test_empty_tables(spark, documents, scratch_dir):
    none = documents.where("false")
    assert pack_documents(none, vocabulary_path("word_bpe_49k.json")).count() == 0
    assert encode_decode(none, vocabulary_path("byte_bpe_multi_50k.tiktoken")).count() == 0
    write_id_store(none, vocabulary_path("byte_bpe_50k.json"), os.path.join(scratch_dir, "none"))
    assert read_id_store(spark.read.parquet(os.path.join(scratch_dir, "none"))).count() == 0
