"""Token counts from a finite-state form of a word-level BPE vocabulary.

Which token ends at a place of a word depends only on a short stretch before it: a token
may follow another exactly if the merges leave the two side by side. A deterministic
transducer therefore reads a word byte by byte, and each of its transitions carries the
change in the number of tokens. Its states are made when first reached. Long texts are
read in chunks; a chunk becomes a map from what stood before it to the count after it, and
these maps compose associatively.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame

from orderloom.llm.rows import WordMemory, map_texts
from orderloom.llm.vocabulary import LAST_LATIN, WordTextEncoder, byte_letters, library

CHUNK = 1 << 16
MOST_STATES = 300_000
START = b""


class CountingTransducer:
    """Counts the tokens of single words. ``merge(word)`` gives the ids of a byte string and
    serves only to test whether two tokens can stand side by side."""

    def __init__(self, ranks: dict[bytes, int], merge):
        self.ranks, self.merge = ranks, merge
        self.prefixes = {t[:i] for t in ranks for i in range(len(t))}
        self.fits: dict[tuple[bytes, bytes], bool] = {}
        self.reset()

    def reset(self) -> None:
        # A state: the longest stretch just read that can begin a token, and for each place
        # in it (its begin and end too) the token that ends there and the count, less the
        # count at the end.
        first = (b"", ((START, 0),))
        self.numbers, self.states = {first: 0}, [first]
        self.next: list[dict[int, tuple[int, int]]] = [{}]
        self.ends: list[int | None] = [None]

    def follows(self, before: bytes, token: bytes) -> bool:
        known = self.fits.get((before, token))
        if known is None:
            if len(self.fits) >= 4 * MOST_STATES:
                self.fits.clear()
            wanted = [self.ranks[t] for t in (before, token) if t]
            known = self.fits[before, token] = self.merge(before + token) == wanted
        return known

    def last_token(self, read: bytes, places) -> tuple[bytes, int]:
        """The token that ends ``read`` and the count there; ``places`` are those before it."""
        for size in range(min(len(read), len(places)), 0, -1):
            token = read[-size:]
            if token in self.ranks:
                before, count = places[-size]
                if self.follows(before, token):
                    return token, count + 1
        raise ValueError("the vocabulary lacks a single byte")

    def step(self, state: int, byte: int) -> tuple[int, int]:
        read, places = self.states[state]
        read += bytes([byte])
        token, count = self.last_token(read, places)
        places += ((token, count),)
        begin = next(i for i in range(len(read) + 1) if read[i:] in self.prefixes)
        key = (read[begin:], tuple((t, c - count) for t, c in places[begin:]))
        number = self.numbers.get(key)
        if number is None:
            number = self.numbers[key] = len(self.states)
            self.states.append(key)
            self.next.append({})
            self.ends.append(None)
        found = self.next[state][byte] = (number, count)
        return found

    def end(self, state: int) -> int:
        """Change in the count when the word ends here: its last byte and the end mark
        merge before all else, so the last token is looked for from one byte earlier on."""
        read, places = self.states[state]
        read += b"\xff"
        for size in range(len(read), 1, -1):
            token = read[-size:]
            if token in self.ranks:
                before, count = places[-size]
                if self.follows(before, token):
                    self.ends[state] = count + 1
                    return count + 1
        raise ValueError("the vocabulary lacks a word end")

    def count(self, word: bytes) -> int:
        if len(self.states) >= MOST_STATES:
            self.reset()
        state = total = 0
        for byte in word:
            state, change = self.next[state].get(byte) or self.step(state, byte)
            total += change
        ended = self.ends[state]
        return total + (self.end(state) if ended is None else ended)


class RunCounts(WordMemory):
    """Runs of characters other than white space to their token counts."""

    def __init__(self, path: str):
        super().__init__()
        self.encoder = WordTextEncoder(path)
        ranks = {self.encoder.merges.decode_single_token_bytes(i): i for i in range(self.encoder.merges.max_token_value + 1)}
        self.transducer = CountingTransducer(ranks, self.encoder.merges._encode_single_piece)
        self.bytes_of = byte_letters()

    def words(self, run: str) -> Iterator[bytes]:
        """The UTF-8 words of a run. Beyond the Latin blocks, where versions of Unicode differ
        in letters and their lower case, the vocabulary's own rules give them."""
        if max(run) <= LAST_LATIN:
            for word in self.encoder.words.findall(unicodedata.normalize("NFC", run).lower()):
                yield word.encode("utf-8")
        else:
            rules = library(self.encoder.path)
            for word, _ in rules.pre_tokenizer.pre_tokenize_str(rules.normalizer.normalize_str(run)):
                yield bytes(map(self.bytes_of.__getitem__, word))

    def work_out(self, run: str) -> int:
        if "<|" in run:  # may hold a special token
            return len(library(self.encoder.path).encode(run, add_special_tokens=False).ids)
        return sum(map(self.transducer.count, self.words(run)))

    def chunk(self, text: str) -> tuple[str, int | None, str]:
        """The map of a chunk: its part before the first white space, which continues what
        stood before; the count of all whole runs; and the part that the next chunk continues.
        A chunk without white space has no count."""
        runs = text.split()
        if len(runs) == 1 and len(runs[0]) == len(text):
            return text, None, ""
        head = "" if not runs or text[0].isspace() else runs.pop(0)
        tail = "" if not runs or text[-1].isspace() else runs.pop()
        return head, sum(map(self.__getitem__, runs)), tail

    def compose(self, a, b):
        if a[1] is None:
            return (a[0] + b[0], b[1], b[2])
        if b[1] is None:
            return (a[0], a[1], a[2] + b[0])
        joint = a[2] + b[0]
        return (a[0], a[1] + (self[joint] if joint else 0) + b[1], b[2])

    def count(self, text: str) -> int:
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # str.split takes these for white space
            return len(library(self.encoder.path).encode(text, add_special_tokens=False).ids)
        if len(text) <= CHUNK:
            return sum(map(self.__getitem__, text.split()))
        maps = (self.chunk(text[i:i + CHUNK]) for i in range(0, len(text), CHUNK))
        head, count, tail = reduce(self.compose, maps)
        return sum(self[run] for run in (head, tail) if run) + (count or 0)


def count_tokens(documents: DataFrame, vocabulary: str, text: str = "text", limit: int = 2048, keep=None) -> DataFrame:
    """Add ``n_bytes`` (of the UTF-8 text), ``n_tokens`` and ``over_limit`` (more than
    ``limit`` tokens) of each whole text, as the vocabulary's library counts them without
    tokens added at its ends. A null or empty text has none. Input columns named like a
    result give way."""

    def make_step():
        runs = RunCounts(vocabulary)

        def step(texts):
            counts = [runs.count(t) for t in texts]
            return [len(t.encode("utf-8")) for t in texts], counts, [c > limit for c in counts]

        return step

    return map_texts(documents, text, {"n_bytes": "long", "n_tokens": "long", "over_limit": "boolean"}, make_step, keep)
