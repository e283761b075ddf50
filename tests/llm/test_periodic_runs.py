"""Periodic runs against a search through all periods and starts."""

import random

from orderloom.llm.periodic_runs import detect_periodic_runs, runs_of_texts


def brute_runs(words, least=6, times=4):
    found = {}
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(least, times * period) and (start, length) not in found:
                found[start, length] = period  # smaller periods come first
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def random_text(rng):
    words = []
    for _ in range(rng.randint(0, 6)):
        unit = [rng.choice(b"abcd"[: rng.randint(1, 4)]) for _ in range(rng.randint(1, 9))]
        words += unit * rng.choice([1, 1, 3, 4, 5, 9]) + unit[: rng.randint(0, len(unit))]
    return [bytes([w]) for w in words]


def test_runs_match_brute_force():
    rng = random.Random(1)
    texts = [random_text(rng) for _ in range(1500)] + [[b"a"] * n for n in range(9)] + [[b"a", b"b"] * 40, [], [b"x"]]
    assert runs_of_texts(texts, 6, 4) == [brute_runs(t) for t in texts]
    assert sum(map(len, runs_of_texts(texts, 6, 4))) > 500


def test_runs_of_a_table(spark):
    loop = "buy now and save " * 5000
    rows = [(1, "so it " * 6 + "ends"), (2, None), (3, ""), (4, "no run here"), (5, "intro " + loop + "outro"),
            (1, "so it " * 6 + "ends")]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, collapsed string")
    found = {r["doc_id"]: r for r in detect_periodic_runs(table, keep=["doc_id"]).collect()}
    assert found[1]["collapsed"] == "so it ends" and found[1]["run_lengths"] == [6]
    assert (found[5]["run_starts"], found[5]["run_lengths"], found[5]["run_periods"]) == ([1], [20000], [4])
    assert found[5]["collapsed"] == "intro buy now and save outro"
    assert found[2]["run_starts"] == [] and found[2]["collapsed"] == found[3]["collapsed"] == ""
    assert found[4]["collapsed"] == "no run here"
    assert detect_periodic_runs(table.where("false")).count() == 0
