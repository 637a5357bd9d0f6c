"""Byte-level BPE token ids of whole texts, their places in the text, and the way back.

A text is split into words, numbers, marks and white space, and each piece is encoded by itself, so a worker remembers
the ids of the pieces it met. The merge model of the ``tokenizers`` library works on characters, one printable
character for each byte. It is built here from a file of ranks, one token of bytes and its rank a line. Two neighbouring
tokens merge whenever their bytes together are a token, the lowest rank first, so every way to cut a token in two is a
merge. Decoding needs no library: each id stands for its bytes. A character of several bytes may be split among tokens;
joined bytes are right again.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers.models import BPE

#: Where a text is split before anything merges. White space is named by its property: what \s means differs by library.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"""
                       r"""|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+""")
#: Bytes that stand for themselves as characters; the others take the characters from 256 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
UNKNOWN = "\N{REPLACEMENT CHARACTER}".encode()
#: How many pieces a worker remembers, and of what length at most; others are encoded again.
REMEMBERED = 200_000
SHORT = 64


def characters() -> dict[int, str]:
    """The printable character of each byte."""
    others = [b for b in range(256) if b not in PRINTABLE]
    return {b: chr(b) for b in PRINTABLE} | {b: chr(256 + i) for i, b in enumerate(others)}


def ranks(path: str) -> dict[bytes, int]:
    """The ids of all tokens, by their bytes."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class Encoder(dict):
    """The ids of any text. As a dict it maps a piece of text to its ids, as 32-bit numbers."""

    def __init__(self, path: str):
        super().__init__()
        tokens = ranks(path)
        self._shown = characters()
        names = {token: self._show(token) for token in tokens}
        halves = sorted((rank, tokens[token[:i]], tokens[token[i:]], token[:i], token[i:]) for token, rank in tokens.items()
                        for i in range(1, len(token)) if token[:i] in tokens and token[i:] in tokens)
        self._model = BPE({names[token]: rank for token, rank in tokens.items()},
                          [(names[a], names[b]) for *_, a, b in halves], ignore_merges=True)

    def _show(self, content: bytes) -> str:
        return "".join(map(self._shown.__getitem__, content))

    def __missing__(self, piece: str) -> bytes:
        ids = np.array([token.id for token in self._model.tokenize(self._show(piece.encode()))], dtype=np.int32).tobytes()
        if len(self) < REMEMBERED and len(piece) <= SHORT:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, PIECES.findall(text)))


class Decoder:
    """The bytes of ids, and the characters they belong to."""

    def __init__(self, path: str):
        tokens = ranks(path)
        self._tokens = [UNKNOWN] * (max(tokens.values()) + 2)
        for token, rank in tokens.items():
            self._tokens[rank] = token
        continues = [[byte & 0xC0 == 0x80 for byte in token] for token in self._tokens]
        self._begun = np.array([len(c) - sum(c) for c in continues], dtype=np.int32)  # characters that begin in a token
        self._inside = np.array([c[0] for c in continues])  # tokens that begin inside a character

    def known(self, ids: np.ndarray) -> np.ndarray:
        """The ids, with the last place of the table for every unknown one."""
        return np.where((ids >= 0) & (ids < len(self._tokens)), ids, len(self._tokens) - 1)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self._tokens.__getitem__, self.known(ids).tolist()))

    def starts(self, ids: np.ndarray) -> np.ndarray:
        ids = self.known(ids)
        begun = self._begun[ids]
        return np.cumsum(begun, dtype=np.int32) - begun - self._inside[ids]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per worker process and file."""
    return Encoder(path)


@lru_cache(maxsize=2)
def decoder(path: str) -> Decoder:
    """One decoder per worker process and file."""
    return Decoder(path)


def encoded(text: Column, path: str) -> Column:
    """The ids of a text's tokens, as an array.

    The whole text is encoded; names of special tokens are ordinary text. A NULL or empty text has no tokens. Rows
    don't depend on each other, so repeated rows get equal ids. ``path`` is read on the executors.
    """

    def encode(texts: pa.Array) -> pa.Array:
        known = encoder(path)
        ids = [known.encode(text.as_py() or "") for text in texts]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), dtype=np.int32)))

    return F.arrow_udf(encode, "array<int>")(text)


def _each(rows: pa.Array) -> Iterator[np.ndarray | None]:
    """The ids of each row, -1 for a missing one; None for a NULL row."""
    flat = rows.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
    at = 0
    for n in rows.value_lengths().to_pylist():
        yield None if n is None else flat[at:at + n]
        at += n or 0


def decoded(ids: Column, path: str) -> Column:
    """The bytes that an array of ids stands for.

    Ids of a whole text give its UTF-8 bytes. Ids cut out of a text may begin or end inside a character; ``readable``
    turns their bytes into a string. Missing and unknown ids become a replacement character, a NULL array stays NULL.
    """

    def decode(rows: pa.Array) -> pa.Array:
        known = decoder(path)
        return pa.array([None if row is None else known.decode(row) for row in _each(rows)], pa.binary())

    return F.arrow_udf(decode, "binary")(ids)


def starts(ids: Column, path: str) -> Column:
    """The character of the text in which each token begins, counted from 0; NULL for a NULL array.

    Tokens that share a split character begin in the same one.
    """

    def places(rows: pa.Array) -> pa.Array:
        known = decoder(path)
        return pa.array([None if row is None else known.starts(row) for row in _each(rows)], pa.list_(pa.int32()))

    return F.arrow_udf(places, "array<int>")(ids)


def readable(content: Column) -> Column:
    """Decoded bytes as a string, with a replacement character for each character that was cut."""
    return F.make_valid_utf8(content.cast("string"))
