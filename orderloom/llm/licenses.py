"""Licence statements in texts: notices in plain words and machine-readable identifier tags.

One Aho-Corasick automaton reads the words of a text and finds every notice phrase at once,
another finds identifier tags. What follows a tag is a licence expression such as
``(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND BSD-3-Clause``; a shunting-yard
parser turns it into postfix order and evaluates it.
"""

from __future__ import annotations

import re

import ahocorasick
from pyspark.sql import DataFrame

from orderloom.llm.rows import map_texts

# What a licence asks for, from least to most.
TERMS = ["permissive", "weak copyleft", "strong copyleft", "restricted"]

# First words of licence identifiers, the label they get and their terms.
FAMILIES = {
    "0bsd": ("bsd", 0),
    "agpl": ("agpl", 2),
    "apache": ("apache", 0),
    "artistic": ("artistic", 1),
    "bsd": ("bsd", 0),
    "bsl": ("boost", 0),
    "cc0": ("cc0", 0),
    "cc-by-nc": ("cc-by-nc", 3),
    "cc-by-nd": ("cc-by-nd", 3),
    "cc-by-sa": ("cc-by-sa", 1),
    "cc-by": ("cc-by", 0),
    "cddl": ("cddl", 1),
    "epl": ("epl", 1),
    "eupl": ("eupl", 1),
    "gfdl": ("gfdl", 2),
    "gpl": ("gpl", 2),
    "isc": ("isc", 0),
    "lgpl": ("lgpl", 1),
    "mit": ("mit", 0),
    "mpl": ("mpl", 1),
    "ofl": ("ofl", 0),
    "python": ("python", 0),
    "unlicense": ("unlicense", 0),
    "wtfpl": ("wtfpl", 0),
    "zlib": ("zlib", 0),
}

# Short phrases that name a licence. Each place is counted.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Phrases of notices and licence texts, their label and how surely they state a licence.
NOTICES = {
    "released under the mit license": ("mit", 0.9),
    "licensed under the mit license": ("mit", 0.9),
    "permission is hereby granted free of charge to any person obtaining a copy": ("mit", 0.95),
    "licensed under the apache license": ("apache", 0.9),
    "redistribution and use in source and binary forms": ("bsd", 0.95),
    "bsd license": ("bsd", 0.6),
    "permission to use copy modify and or distribute this software for any purpose": ("isc", 0.95),
    "licensed under the gnu general public license": ("gpl", 0.9),
    "under the terms of the gnu general public license": ("gpl", 0.95),
    "gnu lesser general public license": ("lgpl", 0.7),
    "gnu affero general public license": ("agpl", 0.7),
    "gnu free documentation license": ("gfdl", 0.7),
    "mozilla public license": ("mpl", 0.7),
    "eclipse public license": ("epl", 0.7),
    "licensed under cc by": ("cc-by", 0.9),
    "licensed under cc by sa": ("cc-by-sa", 0.9),
    "licensed under cc by nc": ("cc-by-nc", 0.9),
    "licensed under cc by nd": ("cc-by-nd", 0.9),
    "creative commons attribution": ("cc-by", 0.7),
    "creative commons attribution sharealike": ("cc-by-sa", 0.7),
    "creative commons attribution share alike": ("cc-by-sa", 0.7),
    "creative commons attribution noncommercial": ("cc-by-nc", 0.7),
    "creative commons attribution non commercial": ("cc-by-nc", 0.7),
    "this is free and unencumbered software released into the public domain": ("unlicense", 0.95),
}
NAME_SCORE, TAG_SCORE = 0.6, 0.99

TAGS = ["spdx-license-identifier:", "license-expression:", "license:", "licence:", 'license":']

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
# Lower-case letters, digits and everything beyond ASCII form words; the rest separates them.
WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in LOWER)
PART = re.compile(r"""[ \t"']*([()]|[a-z0-9][a-z0-9.+-]*)""")
OPERATORS = {"or": 1, "and": 2, "with": 3}

Value = tuple[frozenset, int]


def identifier(name: str) -> Value | None:
    """Label and terms of a licence identifier; None for a word that is none."""
    parts = name.split("-", 3)[:3]
    for size in range(len(parts), 0, -1):
        found = FAMILIES.get("-".join(parts[:size]).rstrip("+"))
        if found:
            return frozenset([found[0]]), found[1]
    return None


def combine(operator: str, left: Value, right: Value) -> Value:
    """``or`` leaves the choice of the milder terms, ``and`` asks for both, and an exception
    takes strong copyleft down to weak."""
    if operator == "with":
        return left[0], min(left[1], 1) if left[1] == 2 else left[1]
    return left[0] | right[0], (min if operator == "or" else max)(left[1], right[1])


def evaluate(text: str, at: int = 0) -> Value | None:
    """Labels and terms of the licence expression at place ``at`` of a lower-case text.

    The expression ends where the text stops being one: an unknown licence, a second one
    without an operator, or other characters. A dangling operator and parentheses that are
    never closed are ignored. None if no licence comes first.
    """
    postfix: list = []
    waiting: list[str] = []
    wants_name = True
    while part := PART.match(text, at):
        word = part[1].rstrip(".")
        if wants_name and word == "(":
            waiting.append(word)
        elif wants_name and waiting and waiting[-1] == "with" and "exception" in word:
            postfix.append((frozenset(), 0))
            wants_name = False
        elif wants_name and identifier(word):
            postfix.append(identifier(word))
            wants_name = False
        elif not wants_name and word == ")" and "(" in waiting:
            while waiting[-1] != "(":
                postfix.append(waiting.pop())
            waiting.pop()
        elif not wants_name and word in OPERATORS:
            while waiting and waiting[-1] != "(" and OPERATORS[waiting[-1]] >= OPERATORS[word]:
                postfix.append(waiting.pop())
            waiting.append(word)
            wants_name = True
        else:
            break
        at = part.end()
    while wants_name and waiting:  # an operator without a second value
        wants_name = waiting.pop() == "("
    postfix += reversed([w for w in waiting if w != "("])
    values: list[Value] = []
    for item in postfix:
        if isinstance(item, tuple):
            values.append(item)
        else:
            right = values.pop()
            values.append(combine(item, values.pop(), right))
    return values[0] if values else None


def automaton(phrases) -> ahocorasick.Automaton:
    made = ahocorasick.Automaton()
    for phrase, value in phrases.items():
        made.add_word(phrase, (len(phrase), value))
    made.make_automaton()
    return made


class LicenseScanner:
    """Finds the licence statements of one text after another."""

    def __init__(self):
        names = {f" {p} ": (label, NAME_SCORE, True) for p, label in NAMES.items()}
        notices = {f" {p} ": (label, score, False) for p, (label, score) in NOTICES.items()}
        self.phrases = automaton(names | notices)
        self.tags = automaton({t: None for t in TAGS})
        self.terms = dict(FAMILIES.values())

    def scan(self, text: str) -> tuple:
        """Values of the columns that ``scan_licenses`` adds."""
        data = text.encode("utf-8")
        words = data.translate(WORDS).split()
        # One character a byte, so that places in the text and in its bytes agree.
        plain = (b" " + b" ".join(words) + b" ").decode("latin-1")
        found = sorted((last + 1 - size, -last, *value) for last, (size, value) in self.phrases.iter(plain))
        names = [(first, label) for first, _, label, _, is_name in found if is_name]
        evidence = dict.fromkeys((label for _, label in names), NAME_SCORE)
        reached = -1
        for first, last, label, score, _ in found:
            if -last > reached:  # not within a longer phrase
                reached = -last
                evidence[label] = max(evidence.get(label, 0.0), score)
        terms = max((self.terms[label] for label in evidence), default=-1)

        lower = data.translate(LOWER).decode("latin-1")
        for last, _ in self.tags.iter(lower):
            stated = evaluate(lower, last + 1)
            if stated:
                evidence |= dict.fromkeys(stated[0], TAG_SCORE)
                terms = max(terms, stated[1])
        doubt = 1.0
        for score in evidence.values():
            doubt *= 1 - score
        first, last = (plain.count(" ", 0, names[i][0]) if names else None for i in (0, -1))
        return (len(words), len(names), first, last, ",".join(sorted({label for _, label in names})),
                ",".join(sorted(evidence)), TERMS[terms] if terms >= 0 else None, 1 - doubt)


def scan_licenses(documents: DataFrame, text: str = "text", keep=None) -> DataFrame:
    """Add the licence statements of each whole text.

    ``n_words`` counts runs of ASCII letters, digits and characters beyond ASCII. ``n_base``
    counts the places of the phrases in ``NAMES``; ``first_word`` and ``last_word`` are the
    smallest and largest word number (from 0) at which one starts, null without any.
    ``base_labels`` lists the licences they name; ``labels`` adds those of ``NOTICES`` and of
    expressions after ``TAGS``, both sorted and joined by commas. ``terms`` is the strictest
    of ``TERMS`` that the statements ask for together (a tag's ``or`` leaves a choice), null
    without any. ``score`` is the belief that the text states a licence, from 0 to 1. A null or empty
    text states none. Input columns named like a result give way.
    """
    columns = {"n_words": "long", "n_base": "long", "first_word": "long", "last_word": "long", "base_labels": "string",
               "labels": "string", "terms": "string", "score": "double"}

    def make_step():
        scanner = LicenseScanner()
        return lambda texts: list(zip(*map(scanner.scan, texts), strict=True))

    return map_texts(documents, text, columns, make_step, keep)
