"""Token ids against the library that the rank file is made for, and exact round trips."""

from __future__ import annotations

import base64
import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    with open(PATH, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def ids_of(encoded):
    return np.frombuffer(encoded, dtype=np.int32).tolist()


def test_odd_documents(spark, odd_docs, no_docs, library):
    rows = odd_docs.select("text", byte_bpe.encoded(F.col("text"), PATH).alias("ids")).select(
        "*", byte_bpe.starts(F.col("ids"), PATH), byte_bpe.decoded(F.col("ids"), PATH)).collect()
    assert len(rows) == odd_docs.count()
    for text, ids, starts, back in rows:
        text = text or ""
        assert ids == library.encode_ordinary(text)
        assert back == text.encode()
        assert starts == library.decode_with_offsets(ids)[1]
    assert no_docs.select(byte_bpe.encoded(F.col("text"), PATH)).count() == 0


def test_every_basic_character_is_split_alike(library):
    known = byte_bpe.encoder(PATH)
    text = [f"a{c}b {c}{c} 1{c}2 .{c}. {c} " for c in map(chr, [*range(0xD800), *range(0xE000, 0x10000, 7)])]
    for lines in zip(*[iter(text)] * 50):
        joined = "".join(lines)
        assert ids_of(known.encode(joined)) == library.encode_ordinary(joined)


@settings(max_examples=300, deadline=None)
@given(text=st.text(max_size=60) | st.text(alphabet="aeinst 's\n.1<|>", max_size=80))
def test_any_text(text, library):
    ids = ids_of(byte_bpe.encoder(PATH).encode(text))
    assert ids == library.encode_ordinary(text)
    assert byte_bpe.decoder(PATH).decode(np.array(ids, dtype=np.int32)) == text.encode()


def test_cut_characters_and_unknown_ids(spark):
    ids = ids_of(byte_bpe.encoder(PATH).encode("x漢"))
    rows = [(ids,), (ids[:-1],), (ids[-1:],), ([999_999, None, -5],), ([],), (None,)]
    got = spark.createDataFrame(rows, "ids array<int>").coalesce(1).select(
        byte_bpe.decoded(F.col("ids"), PATH).alias("b")).select(byte_bpe.readable(F.col("b"))).collect()
    assert [r[0] for r in got] == ["x漢", "x�", "�", "�" * 3, "", None]
