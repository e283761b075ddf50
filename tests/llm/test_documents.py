"""Near duplicates, quality rules and classifiers on small made-up documents."""

import random
import re

import pytest
import xxhash

from orderloom.llm import near_duplicates
from orderloom.llm.line_frequency import apply_quality_rules
from orderloom.llm.near_duplicates import CROWDED, Partition, allocate_thresholds, group_near_duplicates, near_links, signed, simhash
from orderloom.llm.text_quality import fit_quality, score_quality
from orderloom.llm.toxicity import fit_toxicity, score_toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = str.maketrans("0123456789", "abcdefghij")  # lines that differ only in digits count as equal


def prose(rng, n, words=400):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def slow_simhash(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_by_definition():
    rng = random.Random(1)
    for text in ["", " \n", "One", "One TWO", "Ä Ö ü\x0bx\xa0y z", *(prose(rng, n) for n in (3, 4, 5, 60))]:
        assert simhash(text) == slow_simhash(text)


def test_components_match_brute_force(spark):
    rng = random.Random(2)
    texts = [None, "", "  ", "one word", "One Word"] + [prose(rng, 40) for _ in range(60)]
    base = [prose(rng, 1500) for _ in range(3)]
    for b in base:  # near copies: many within a few bits, enough to crowd one place
        for _ in range(90):
            words = b.split()
            words[rng.randrange(len(words))] = "edit"
            texts.append(" ".join(words))
    rows = [(i + 10, t, "clash", "own") for i, t in enumerate(texts)] + [(None, "one word", "x", None), (11, "one word", "x", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string, smallest string").repartition(3)
    found = group_near_duplicates(docs).collect()
    prints = [slow_simhash(r["text"] or "") for r in found]
    assert [r["fingerprint"] % (1 << 64) for r in found] == prints
    parent = {p: p for p in prints}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for a in list(parent):
        for b in list(parent):
            if (a ^ b).bit_count() <= 3:
                parent[root(a)] = root(b)
    smallest = {}
    for r, p in zip(found, prints):
        if r["doc_id"] is not None:
            smallest[root(p)] = min(smallest.get(root(p), 1 << 60), r["doc_id"])
    assert [r["component_id"] for r in found] == [smallest[root(p)] for p in prints]
    assert sum(r["is_first"] for r in found) == len({root(p) for p in prints})
    assert len({root(p) for p in prints}) < len(set(prints))


def test_sign_bit_counts_once_in_a_crowded_place(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "plan_search", lambda *_: [Partition(tuple(range(8)), 3)])
    rng = random.Random(8)
    prints = [0, 1 << 63 | 1 << 62, 0xEE << 56]  # the first two are near, the third is 4 or more bits from both
    while len(prints) <= 2 * CROWDED:
        new = rng.getrandbits(56) << 8
        if all((new ^ p).bit_count() > 3 for p in prints):
            prints.append(new)
    rows = spark.createDataFrame([(signed(p),) for p in prints], "fingerprint long")
    links = {frozenset((r["a"], r["b"])) for r in near_links(rows, "fingerprint", 3).collect()}
    assert links == {frozenset((0, signed(prints[1])))}


def test_thresholds_cover_every_pair():
    import numpy as np

    for n in (10, 10 ** 5, 10 ** 9):
        groups = [range(0, 21), range(21, 42), range(42, 64)]
        _, parts = allocate_thresholds(groups, np.full(64, 0.5), n, 3)
        assert sum(p.threshold + 1 for p in parts) == 4


def test_quality_counts_by_definition(spark):
    rng = random.Random(3)
    texts = [None, "", "a b c a b c a b c d", "x # y\nx # y\n\n  \nz|z", prose(rng, 60, 3), prose(rng, 80), "é ü\x0bb " * 30]
    docs = spark.createDataFrame([(i, t, None, "clash") for i, t in enumerate(texts)], "doc_id long, text string, source string, kept string")
    for r in apply_quality_rules(docs).collect():
        text = r["text"] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert [r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]] == [
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)]
        assert r["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert r["kept"] == (not r["base_failed"])


def test_boilerplate_is_cut_and_depleted_documents_go(spark):
    rng = random.Random(4)
    notice = "All rights reserved 2024. " + prose(rng, 60)
    rows = [(i, notice + "\n" + prose(rng, 80), "a") for i in range(40)]  # clean documents with a notice
    rows += [(100 + i, notice + "\n" + prose(rng, 5), "a") for i in range(5)]  # little but the notice
    rows += [(200, notice + "\n" + prose(rng, 5), "b")]  # not frequent at this host
    copied = prose(rng, 70) + "\n" + prose(rng, 70)
    rows += [(300 + i, copied, "a") for i in range(60)]  # copies are no boilerplate
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r["doc_id"]: r for r in apply_quality_rules(docs, remove_lines=True).collect()}
    assert {i for i, r in found.items() if not r["kept"]} == set(range(100, 105))
    assert all((notice in r["text"]) == (i == 200) for i, r in found.items() if i < 300)
    assert all(found[300 + i]["text"] == copied for i in range(60))


def test_notices_that_always_stand_together_are_cut(spark):
    rng = random.Random(7)
    notices = [[prose(rng, 8), prose(rng, 8)] for _ in range(12)]
    rows = [(100 * h + i, "\n".join([notice[0], *(prose(rng, 30) for _ in range(4)), notice[1]]), f"host{h}")
            for h, notice in enumerate(notices) for i in range(50)]
    near = [prose(rng, 30) for _ in range(16)]  # near copies: one line of each differs
    for i in range(200):
        lines = list(near)
        lines[i % 16] += " edit" + "ab"[i % 2] * i
        rows.append((5000 + i, "\n".join(lines), "host0"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for r in apply_quality_rules(docs, remove_lines=True).collect():
        assert r["kept"]
        assert r["n_removed_words"] == (16 if r["doc_id"] < 5000 else 0)


def test_long_notices_are_cut_whole(spark):
    rng = random.Random(9)
    rows = []
    for h, (n_notice, n_own) in enumerate([(4, 1), (6, 3), (10, 6), (10, 1)]):
        notice = [prose(rng, 10) for _ in range(n_notice)]
        rows += [(1000 * h + i, "\n".join(notice + [prose(rng, 10) for _ in range(n_own)]).translate(LETTERS), f"host{h}", 10 * n_notice) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, notice_words long")
    assert all(r["n_removed_words"] == r["notice_words"] for r in apply_quality_rules(docs).collect())


def test_near_copies_do_not_shield_a_notice(spark):
    rng = random.Random(10)
    notice, copied = prose(rng, 10), [prose(rng, 30) for _ in range(16)]
    rows = [(i, "\n".join([notice, prose(rng, 60), prose(rng, 60)]).translate(LETTERS), "a") for i in range(60)]
    for i in range(300):
        lines = list(copied)
        lines[i % 16] += f" edit{i}"
        rows.append((1000 + i, "\n".join([notice, *lines]).translate(LETTERS), "a"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r["n_removed_words"] for r in apply_quality_rules(docs).collect()} == {10}


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: an insult marks toxic ones, which also name one group far more often."""
    rng = random.Random(5)
    rows = []
    for i in range(600):
        toxic = i % 3 == 0
        words = prose(rng, 30).split()
        words[3] = "nitwit" if toxic and i % 4 else words[3]
        words[7] = "muslims" if toxic or i % 40 == 1 else "christians"
        rows.append((i, " ".join(words), int(toxic), int(i % 2)))
    docs = spark.createDataFrame([(r[0], r[1] + (" ###" if r[3] == 0 else "")) for r in rows], "doc_id long, text string")
    return docs, spark.createDataFrame([(r[0], r[2], r[3]) for r in rows], "doc_id long, toxic int, quality int")


def test_swapped_names_score_alike(spark, labelled):
    docs, labels = labelled
    probe = spark.createDataFrame([(1, "the muslims met w1 w2"), (2, "the christians met w1 w2"), (3, "w1 nitwit w2"), (4, None)],
                                  "doc_id long, text string")
    gaps = []
    for fairness in (0.0, 2.0):
        model = fit_toxicity(docs, labels, fairness=fairness)
        scores = {r["doc_id"]: r["toxicity"] for r in score_toxicity(probe, model).collect()}
        assert scores[3] > 0.5 and 0 <= scores[4] <= 1
        gaps.append(abs(scores[1] - scores[2]))
    assert gaps[1] < gaps[0] / 2 and scores[1] < 0.5


def test_quality_on_held_out_texts(labelled):
    docs, labels = labelled
    model = fit_quality(docs, labels.where("doc_id % 5 != 0"))
    scored = score_quality(docs, model, score="found").join(labels, "doc_id").where("doc_id % 5 = 0").collect()
    assert sum((r["found"] > 0.5) == bool(r["quality"]) for r in scored) > 0.95 * len(scored)


def test_nothing_to_learn_from(labelled):
    docs, labels = labelled
    assert {r["toxicity"] for r in score_toxicity(docs, fit_toxicity(docs, labels.where("false"))).collect()} == {0.5}
    assert group_near_duplicates(docs.where("false")).count() == 0
    assert apply_quality_rules(docs.where("false").selectExpr("*", "'a' as source")).count() == 0
