"""Licence statements against a plain scan of the words, and expressions against worked values."""

import random
import re

from orderloom.llm.licenses import NAMES, LicenseScanner, evaluate, scan_licenses


def test_names_match_a_plain_scan():
    rng = random.Random(2)
    parts = ["MIT", "license", "Apache", "general", "public", "License,", "été", "x", "mit-license", "\n", "--", "\x7f"]
    scanner = LicenseScanner()
    for _ in range(2000):
        text = rng.choice([" ", "", "."]).join(rng.choices(parts, k=rng.randint(0, 20)))
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        places = [(i, label) for name, label in NAMES.items() for i in range(len(words))
                  if words[i:i + len(name.split())] == name.split()]
        n_words, n_base, first, last, base, labels, _, score = scanner.scan(text)
        assert (n_words, n_base) == (len(words), len(places))
        assert first == min((i for i, _ in places), default=None) and last == max((i for i, _ in places), default=None)
        assert base == ",".join(sorted({label for _, label in places}))
        assert set(base.split(",")) <= set(labels.split(",")) | {""} and 0 <= score <= 1


def test_expressions():
    def value(text):
        found = evaluate(text)
        return found and (sorted(found[0]), found[1])

    assert value("mit") == (["mit"], 0)
    assert value("mit or gpl-2.0-only") == (["gpl", "mit"], 0)
    assert value("mit and gpl-2.0-or-later */") == (["gpl", "mit"], 2)
    # ``and`` binds closer than ``or``, and ``with`` closer still.
    assert value("gpl-3.0 or mit and gpl-2.0 with classpath-exception-2.0") == (["gpl", "mit"], 1)
    assert value("(gpl-3.0 or mit) and gpl-2.0") == (["gpl", "mit"], 2)
    assert value("(mit or (apache-2.0") == (["apache", "mit"], 0)
    assert value("mit and more text") == (["mit"], 0)
    assert value("gpl-2.0 or mit and (") == (["gpl", "mit"], 0)
    assert value("bsd-3-clause mit") == (["bsd"], 0)
    assert value("unknown") is None and value("") is None and value(") mit") is None and value("or mit") is None


def test_statements_of_a_table(spark):
    rows = [(1, "// SPDX-License-Identifier: (LGPL-2.1+ OR MPL-2.0)\nint x;"), (2, "Licensed under CC BY-NC 4.0."), (3, None), (4, ""),
            (5, "mit license " * 100_000), (6, '{"license": "ISC"}'), (7, "A license is needed to fish here.")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, score int")
    found = {r["doc_id"]: r for r in scan_licenses(table).collect()}
    assert {i: r["labels"] for i, r in found.items()} == {1: "lgpl,mpl", 2: "cc-by-nc", 3: "", 4: "", 5: "mit", 6: "isc", 7: ""}
    assert {i: r["terms"] for i, r in found.items()} == {
        1: "weak copyleft", 2: "restricted", 3: None, 4: None, 5: "permissive", 6: "permissive", 7: None}
    assert (found[5]["n_base"], found[5]["first_word"], found[5]["last_word"]) == (100_000, 0, 199_998)
    assert found[7]["score"] == 0 < found[2]["score"] < found[1]["score"] <= 1
    assert scan_licenses(table.where("false")).count() == 0
