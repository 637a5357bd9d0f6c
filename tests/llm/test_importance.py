"""Weights by bits against plain sums, and the whole draw against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import importance

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, run=1):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return len(words), [" ".join(words[i:i + n]) for n in range(1, run + 1) for i in range(len(words) - n + 1)]


def plain_resample(rows, target, run, buckets, percent, least):
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    s, t = Counter(), Counter()
    for counts, texts in ((s, [text for _, text in rows]), (t, target)):
        for text in texts:
            counts.update(map(bucket, features(text, run)[1]))
    total = lambda c: sum(c.values()) + buckets
    gain = [math.floor(1000 * math.log((t[b] + 1) * total(s) / ((s[b] + 1) * total(t)))) for b in range(buckets)]
    out = []
    for key, text in rows:
        words, found = features(text, run)
        weight = sum(gain[bucket(f)] for f in found)
        h = int(hashlib.sha256(f"2024:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        out.append((key, words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    enough = sorted((r for r in out if r[1] >= least), key=lambda r: (-r[4], r[0] is None, r[0]))
    drawn = enough[:percent * len(enough) // 100]
    ranks = Counter((r[0], r[4], i) for i, r in enumerate(drawn, 1))
    rest = Counter((r[0], r[4]) for r in out) - Counter((r[0], r[4]) for r in drawn)
    return Counter(r[:1] + r[2:] for r in out), ranks, rest


@pytest.mark.parametrize("run", [1, 3])
def test_draw_equals_plain_python(spark, odd_docs, run):
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["The", "stone", "bridge", "Öl", "été", "x1", "fog", "lamp"], k=rng.randrange(60))) for _ in range(80)]
    odd = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    rows = odd + [(1000 + i, t) for i, t in enumerate(texts)] + [(None, texts[0]), (None, "short")]
    target = ["Lamp and stone, lamp and fog.", None, "", "été " * 30]
    docs = spark.createDataFrame([(k, t, 0, "kept out") for k, t in rows], "doc_id long, text string, rank int, weight string")
    got = importance.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=40, run=run).collect()
    values, ranks, rest = plain_resample(rows, target, run, importance.BUCKETS, 40, 20)
    assert Counter((r["doc_id"], r["n_features"], r["weight"], r["score"]) for r in got) == values
    assert Counter((r["doc_id"], r["score"], r["rank"]) for r in got if r["rank"]) == ranks and ranks
    assert Counter((r["doc_id"], r["score"]) for r in got if r["rank"] is None) == rest


def test_bit_planes_equal_plain_sums():
    rng = np.random.default_rng(2)
    for size, most in ((1, 5), (70, 3), (10_000, 9_000)):
        gains = rng.integers(-most, most + 1, size)
        signed = importance.gain_planes(gains)
        for n in (0, 1, 500, 70_000):
            found = rng.integers(0, min(size, 40), n)
            assert importance.weight(found, signed, size) == gains[found].sum()


def test_empty_tables(spark, no_docs, odd_docs):
    assert importance.resample(no_docs, odd_docs).count() == 0
    assert importance.resample(odd_docs, no_docs).where(F.col("weight").isNull()).count() == 0
