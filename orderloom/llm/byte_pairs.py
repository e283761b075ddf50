"""Byte-level BPE: encoding by ranked merges, and decoding by joining the tokens' bytes.

Each distinct word of a task is folded once: its bytes start as single pieces, and the
neighbouring pair of lowest rank is merged until no pair has a rank. Texts are then looked
up word by word.
"""

from __future__ import annotations

import base64
import hashlib
from heapq import heappop, heappush

import numpy as np
import regex
from pyspark.sql import DataFrame

from orderloom.llm.rows import WordMemory, map_texts
from orderloom.llm.vocabulary import SPLIT

NO_RANK = 1 << 62
LONG_WORD = 100


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte strings to ranks, from a file with one base64 string and rank a line."""
    with open(path, "rb") as f:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, f)}


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word: the lowest-ranked neighbouring pair merges first, leftmost on ties."""
    if word in ranks:
        return [ranks[word]]
    pieces = [word[i:i + 1] for i in range(len(word))]
    if len(word) > LONG_WORD:
        return [ranks[p] for p in merge_queued(pieces, ranks)]
    pairs = [ranks.get(a + b, NO_RANK) for a, b in zip(pieces, pieces[1:])]
    while pairs and (lowest := min(pairs)) != NO_RANK:
        i = pairs.index(lowest)
        pieces[i:i + 2] = [pieces[i] + pieces[i + 1]]
        del pairs[i]
        if i < len(pairs):
            pairs[i] = ranks.get(pieces[i] + pieces[i + 1], NO_RANK)
        if i:
            pairs[i - 1] = ranks.get(pieces[i - 1] + pieces[i], NO_RANK)
    return [ranks[p] for p in pieces]


def merge_queued(pieces: list[bytes], ranks: dict[bytes, int]) -> list[bytes]:
    """The same merges for a long word, with its pairs in a heap instead of a list."""
    after = list(range(1, len(pieces) + 1))
    before = list(range(-1, len(pieces) - 1))
    heap: list[tuple[int, int, bytes]] = []

    def offer(i: int) -> None:
        if i >= 0 and after[i] < len(pieces):
            pair = pieces[i] + pieces[after[i]]
            if (rank := ranks.get(pair)) is not None:
                heappush(heap, (rank, i, pair))

    for i in range(len(pieces) - 1):
        offer(i)
    while heap:
        _, i, pair = heappop(heap)
        j = after[i]
        if not pieces[i] or j >= len(pieces) or pieces[i] + pieces[j] != pair:
            continue  # one of the two has merged otherwise since
        pieces[i], pieces[j], after[i] = pair, b"", after[j]
        if after[j] < len(pieces):
            before[after[j]] = i
        offer(i)
        offer(before[i])
    return [p for p in pieces if p]


class MergedWords(WordMemory):
    """Words to their packed little-endian 32-bit ids."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def work_out(self, word: str) -> bytes:
        return np.array(merge_word(word.encode("utf-8"), self.ranks), "<u4").tobytes()


def encode_decode(documents: DataFrame, ranks_path: str, text: str = "text", keep=None,
                  digests: bool = False) -> DataFrame:
    """Add ``n_tokens`` and, of each whole text, the packed ids ``ids`` (little-endian
    32-bit) and the text ``decoded`` from them (bytes).

    With ``digests`` the SHA-256 of both (``ids_sha256``, ``decoded_sha256``, lowercase hex)
    take their place, so neither leaves the task. Special tokens have no meaning in a text.
    A null or empty text has no ids. Input columns named like a result give way.
    """

    def make_step():
        ranks = read_ranks(ranks_path)
        pieces = [b""] * (max(ranks.values()) + 1)
        for piece, rank in ranks.items():
            pieces[rank] = piece
        words, find = MergedWords(ranks), regex.compile(SPLIT).findall

        def step(texts):
            ids = [b"".join(map(words.__getitem__, find(t))) for t in texts]
            decoded = (b"".join(map(pieces.__getitem__, np.frombuffer(i, "<u4").tolist())) for i in ids)
            sizes = [len(i) // 4 for i in ids]
            if digests:
                return sizes, [hashlib.sha256(i).hexdigest() for i in ids], [hashlib.sha256(d).hexdigest() for d in decoded]
            return sizes, ids, list(decoded)

        return step

    columns = ({"n_tokens": "long", "ids_sha256": "string", "decoded_sha256": "string"} if digests
               else {"n_tokens": "long", "ids": "binary", "decoded": "binary"})
    return map_texts(documents, text, columns, make_step, keep)
