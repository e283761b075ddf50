"""Token ids of whole texts by the vocabulary files of the ``tokenizers`` library.

That library spends most of its time outside the merges. Here the merges of a file run on
plain byte ranks, and texts or words that need the library's own rules (special tokens, or
letters outside the Latin blocks for the lower-casing vocabulary) go to the library itself,
so the ids are always those that it gives.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import lru_cache

import numpy as np
import regex
import tiktoken

from orderloom.llm.rows import WordMemory

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_END = "</w>"
LAST_LATIN = "ɏ"


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the one in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte, to the byte:
    visible Latin-1 characters stand for themselves, the others follow from U+0100 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def load_ranks(path: str) -> tuple[dict[bytes, int], list[str]]:
    """Byte strings of a vocabulary file to their ids, and its special tokens. A token that
    ends a word is written with a last byte 0xFF, which no UTF-8 text has."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    letters = byte_letters()
    special = [t["content"] for t in spec["added_tokens"]]
    ranks = {}
    for token, rank in spec["model"]["vocab"].items():
        if token not in special:
            ends = token.endswith(WORD_END) and spec["model"].get("end_of_word_suffix") == WORD_END
            bare = token[: -len(WORD_END)] if ends else token
            ranks[bytes(letters[c] for c in bare) + b"\xff" * ends] = rank
    return ranks, special


@lru_cache(maxsize=4)
def library(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class ByteTextEncoder:
    """Ids of a text by a byte-level vocabulary that keeps white space."""

    def __init__(self, path: str):
        ranks, self.special = load_ranks(path)
        self.path = path
        self.merges = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        if any(s in text for s in self.special):
            return np.array(library(self.path).encode(text, add_special_tokens=False).ids, np.uint32)
        return np.array(self.merges.encode_ordinary(text), np.uint32)


class WordTextEncoder(WordMemory):
    """Ids of a text by a lower-casing vocabulary that drops white space: a map from each
    run of other characters to its packed 32-bit ids."""

    words = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

    def __init__(self, path: str):
        super().__init__()
        ranks, self.special = load_ranks(path)
        self.path = path
        self.merges = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def work_out(self, run: str) -> bytes:
        if max(run) > LAST_LATIN or "<|" in run:
            ids = library(self.path).encode(run, add_special_tokens=False).ids
        else:
            ids = []
            for word in self.words.findall(unicodedata.normalize("NFC", run).lower()):
                ids += self.merges._encode_single_piece(word.encode("utf-8") + b"\xff")
        return np.array(ids, np.uint32).tobytes()

    def encode(self, text: str) -> bytes:
        """Packed little-endian 32-bit ids."""
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # str.split takes these for white space
            return np.array(library(self.path).encode(text, add_special_tokens=False).ids, np.uint32).tobytes()
        return b"".join(map(self.__getitem__, text.split()))
