"""Runs of words that repeat with a period, such as a sentence pasted in a loop.

Every run contains a block of 2^k words, aligned to a multiple of 2^k, that is longer than the
run's period and at most twice as long. So the next or the previous occurrence of that block,
looked for in the windows beside it, lies exactly one period away. The occurrences of a block are
an interval of the suffix array; a wavelet matrix over that array gives the position that
follows or precedes the block's own. Each candidate period is then extended to its full run.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
from pyspark.sql import DataFrame

from orderloom.llm.rows import map_texts

WORDS_AT_ONCE = 1 << 17
Run = tuple[int, int, int]


def aligned_blocks(letters: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of ``letters``, and all aligned blocks that occur more than once.

    ``letters`` joins texts that share no letter; ``starts`` and ``sizes`` tell where each lies.
    A block is (position, length, first place in the suffix array, end). Suffixes are sorted by
    their first 1, 2, 4, ... letters, and those that already differ from all others are left alone.
    """
    n = len(letters)
    order = np.argsort(letters, kind="stable")
    ranked = letters[order]
    rank = np.empty(n, np.int64)
    rank[order] = np.searchsorted(ranked, ranked)
    places = np.arange(n)
    length, blocks = 1, []
    text_of = np.repeat(np.arange(len(sizes)), sizes)
    inside = np.arange(n) - starts[text_of]
    left = sizes[text_of] - inside
    while len(places):
        # Of the places that are still open, keep those whose group has more than one member.
        firsts = rank[order[places]]
        begins = np.flatnonzero(np.diff(firsts, prepend=-1))
        members = np.diff(begins, append=len(firsts))
        shared = np.repeat(members > 1, members)
        places = places[shared]
        if length > 1:
            open_rows, ends = order[places], np.repeat(firsts[begins] + members, members)[shared]
            chosen = (inside[open_rows] % length == 0) & (left[open_rows] >= length)
            rows = open_rows[chosen]
            blocks.append(np.stack([rows, np.full(len(rows), length), rank[rows], ends[chosen]]))
        if 4 * length > sizes.max(initial=0):
            break
        rows = order[places]
        following = rows + length
        second = np.where(following < n, rank[np.minimum(following, n - 1)], -1)
        key = rank[rows] * (n + 1) + second + 1
        turn = np.argsort(key, kind="stable")
        order[places] = rows[turn]
        key = key[turn]
        new = np.flatnonzero(np.diff(key, prepend=-1))
        rank[rows[turn]] = np.repeat(places[new], np.diff(new, append=len(key)))
        length *= 2
    return order, np.concatenate(blocks, axis=1) if blocks else np.empty((4, 0), np.int64)


class WaveletMatrix:
    """Order statistics of intervals of an array of numbers from 0 to its length."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(max(1, int(len(values)).bit_length()))):
            ones = values >> bit & 1
            zeros_before = np.concatenate([[0], np.cumsum(1 - ones)])
            self.levels.append((bit, zeros_before, zeros_before[-1]))
            values = np.concatenate([values[ones == 0], values[ones == 1]])

    def smaller(self, first: np.ndarray, end: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many values in places ``first`` to ``end`` are below ``limit``."""
        found = np.zeros(len(first), np.int64)
        for bit, zeros, total in self.levels:
            a, b = zeros[first], zeros[end]
            one = limit >> bit & 1 == 1
            found += np.where(one, b - a, 0)
            first, end = np.where(one, total + first - a, a), np.where(one, total + end - b, b)
        return found

    def nth(self, first: np.ndarray, end: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The value with ``n`` smaller ones in places ``first`` to ``end``."""
        found = np.zeros(len(first), np.int64)
        for bit, zeros, total in self.levels:
            a, b = zeros[first], zeros[end]
            one = n >= b - a
            n = np.where(one, n - (b - a), n)
            found |= one.astype(np.int64) << bit
            first, end = np.where(one, total + first - a, a), np.where(one, total + end - b, b)
        return found


def candidates(letters: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """(period, position) where words start to equal those one period on: the earlier of two
    occurrences of a block, at least half its length and less than its length apart."""
    order, (position, length, first, end) = aligned_blocks(letters, starts, sizes)
    if not len(position):
        return np.empty((0, 2), np.int64)
    matrix = WaveletMatrix(order)
    before = matrix.smaller(first, end, position)
    pairs = []
    for step in (1, -1):
        nth = before + step
        known = (nth >= 0) & (nth < end - first)
        other = matrix.nth(first[known], end[known], nth[known])
        period = np.abs(other - position[known])
        near = (2 * period >= length[known]) & (period < length[known])
        pairs.append(np.stack([period[near], np.minimum(other, position[known])[near]], axis=1))
    return np.unique(np.concatenate(pairs), axis=0)


def equal_stretch(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements of ``a`` and ``b`` agree."""
    done, size, most = 0, 16, min(len(a), len(b))
    while done < most:
        stop = min(most, done + size)
        differ = np.flatnonzero(a[done:stop] != b[done:stop])
        if len(differ):
            return done + int(differ[0])
        done, size = stop, 2 * size
    return most


def find_runs(letters: np.ndarray, starts: np.ndarray, sizes: np.ndarray, least: int, times: int) -> list[list[Run]]:
    """The runs of each text as (start, length, period), by start and then period."""
    found: list[list[Run]] = [[] for _ in sizes]
    last_period, covered = 0, -1
    for period, position in candidates(letters, starts, sizes).tolist():
        if period == last_period and position < covered:
            continue  # a block of the run just found
        text = int(np.searchsorted(starts, position, side="right")) - 1
        begin, end = int(starts[text]), int(starts[text] + sizes[text])
        own = letters[begin:end]
        at = position - begin
        after = equal_stretch(own[at:], own[at + period:])
        before = equal_stretch(own[:at][::-1], own[:at + period][::-1])
        last_period, covered = period, position + after
        length = before + after + period
        if length >= max(least, times * period):
            found[text].append((at - before, length, period))
    return [sorted(set(runs)) for runs in found]


def runs_of_texts(texts: list[list[bytes]], least: int, times: int) -> list[list[Run]]:
    """The runs of texts given as lists of words. Texts are read together, up to ``WORDS_AT_ONCE`` words."""
    found, held, size = [], [], 0

    def read():
        number = count()
        letters: list[int] = []
        for words in held:  # every text has letters of its own
            letters += map(defaultdict(number.__next__).__getitem__, words)
        sizes = np.array([len(w) for w in held], np.int64)
        # An empty text has no start of its own: it stands behind the one that has.
        starts = np.cumsum(sizes) - sizes
        used = sizes > 0
        own = iter(find_runs(np.array(letters, np.int64), starts[used], sizes[used], least, times))
        found.extend(next(own) if u else [] for u in used)

    for words in texts:
        if held and size + len(words) > WORDS_AT_ONCE:
            read()
            held, size = [], 0
        held.append(words)
        size += len(words)
    if held:
        read()
    return found


def collapse(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words that no run repeats: of each run, only its first period stays."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [w for w, repeats in zip(words, np.cumsum(change).tolist(), strict=False) if not repeats]


def detect_periodic_runs(documents: DataFrame, text: str = "text", least_words: int = 6, least_times: int = 4,
                         keep=None) -> DataFrame:
    """Add the periodic runs of each text, and the text without their repetitions.

    Words are separated by ASCII white space. A run is a stretch of words that repeats with a
    smallest period (words that far apart are equal), that no neighbouring word continues, and
    that has at least ``least_words`` words and ``least_times`` periods; at least 4 are needed to
    find every run. ``run_starts``, ``run_lengths`` and ``run_periods`` list them by start and
    then period. ``collapsed`` has the words that are not a repetition, with single spaces. A null
    or empty text has no runs. Input columns named like a result give way.
    """
    if least_times < 4:
        raise ValueError("runs of less than 4 periods cannot all be found")
    columns = {"run_starts": "longs", "run_lengths": "longs", "run_periods": "longs", "collapsed": "string"}

    def make_step():
        def step(texts):
            words = [t.encode("utf-8").split() for t in texts]  # bytes know ASCII white space only
            runs = runs_of_texts(words, least_words, least_times)
            collapsed = [b" ".join(collapse(w, r)).decode("utf-8") for w, r in zip(words, runs, strict=True)]
            return [*([[run[i] for run in r] for r in runs] for i in range(3)), collapsed]

        return step

    return map_texts(documents, text, columns, make_step, keep)
