"""Token pieces and their places in sequences."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from starloom.llm import packing
from starloom.llm.queries import vocabulary


def test_pieces_hold_the_ids_of_the_whole_text(odd_docs, no_docs):
    tokenizer = Tokenizer.from_file(vocabulary())
    rows = packing.token_pieces(odd_docs, vocabulary(), capacity=512).collect()
    texts = {r["doc_id"]: r["text"] for r in odd_docs.collect()}
    pieces = defaultdict(dict)
    for r in rows:
        assert r["length"] * 4 == len(r["ids"]) and r["length"] <= 512
        pieces[r["doc_id"]][r["start"]] = r["ids"]
        assert r["length"] == 512 or r["piece"] == 0
    for doc_id, text in texts.items():
        ids = np.frombuffer(b"".join(pieces[doc_id][s] for s in sorted(pieces[doc_id])), dtype="<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    assert packing.token_pieces(no_docs, vocabulary()).count() == 0


def best_fit_decreasing(lengths, capacity):
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= length]
        if fitting:
            rooms.remove(min(fitting))
        rooms.append((min(fitting) if fitting else capacity) - length)
    return len(rooms)


@pytest.mark.parametrize("seed", range(4))
def test_runs_pack_as_tightly_as_one_by_one_best_fit(seed):
    rng = np.random.default_rng(seed)
    lengths = np.clip(rng.lognormal(3 + seed / 2, 1, 400).astype(int), 1, 100).tolist()
    runs = packing.best_fit_runs(Counter(lengths), 100)
    filled = defaultdict(list)
    for length, first, last, sequence, offset in runs:
        for i in range(last - first + 1):
            filled[sequence + i].append((offset, length))
    assert Counter(n for places in filled.values() for _, n in places) == Counter(lengths)
    for places in filled.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 100
    assert len(filled) <= best_fit_decreasing(lengths, 100)


def test_pack_places_every_row_once(spark):
    rows = [(i // 2, i % 2, 1 + i * 37 % 64) for i in range(900)] + [(1, 1, 38)] * 3 + [(None, 0, 64)]
    packed = packing.pack(spark.createDataFrame(rows, "doc_id long, piece int, length long"), 64).collect()
    assert Counter((r["doc_id"], r["piece"], r["length"]) for r in packed) == Counter(rows)
    places = defaultdict(list)
    for r in packed:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for place in places.values():
        assert [o for o, _ in sorted(place)] == [sum(n for _, n in sorted(place)[:i]) for i in range(len(place))]
        assert sum(n for _, n in place) <= 64
    assert len(places) <= math.ceil(sum(r[2] for r in rows) / 64 * 1.02)


def test_lengths_outside_a_sequence_are_refused(spark):
    with pytest.raises(ValueError):
        packing.pack(spark.createDataFrame([(1, 0, 65)], "doc_id long, piece int, length long"), 64)
    assert packing.pack(spark.createDataFrame([], "doc_id long, piece int, length long"), 64).count() == 0
    assert os.path.exists(vocabulary())
