"""Byte-level BPE token ids from a public vocabulary file, fast enough for whole corpora.

Splitting at single spaces never cuts a token: a token may begin with a space but not contain one after other
characters. Ids are therefore looked up per space-separated chunk, and a bounded table remembers the frequent
ones. A text in which white space meets white space is encoded in one piece, because runs of it form tokens.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken

#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 400_000
ID_BYTES = 4


def _alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenIds(dict):
    """Little-endian 32-bit token ids of a text. As a dict it maps a chunk to the ids of a space and the chunk."""

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        special = {t["content"]: t["id"] for t in model["added_tokens"]}
        letters = _alphabet()
        ranks = {bytes(letters[c] for c in token): rank for token, rank in model["model"]["vocab"].items()
                 if token not in special}
        self._encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._special = list(special)

    def _ids(self, text: str) -> bytes:
        return np.array(self._encoding.encode_ordinary(text), dtype="<u4").tobytes()

    def __missing__(self, chunk: str) -> bytes | None:
        ids = self._ids(" " + chunk) if chunk and chunk == chunk.strip() else None
        if len(self) < REMEMBERED:
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if any(name in text for name in self._special):
            return np.array(self._encoding.encode(text, allowed_special="all"), dtype="<u4").tobytes()
        first, *rest = text.split(" ")
        if first == first.rstrip():
            try:
                return (self._ids(first) if first else b"") + b"".join(map(self.__getitem__, rest))
            except TypeError:  # a chunk that touches more white space has no ids of its own
                pass
        return self._ids(text)


@lru_cache(maxsize=2)
def token_ids(path: str) -> TokenIds:
    """One encoder per worker process and vocabulary."""
    return TokenIds(path)
