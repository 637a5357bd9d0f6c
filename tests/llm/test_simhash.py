"""Fingerprints, links within three bits and components against plain Python."""

from __future__ import annotations

import random

import xxhash
from pyspark.sql import functions as F

from starloom.llm import simhash
from starloom.llm.components import components


def plain_fingerprint(text):
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    shingles = [b" ".join(tokens[i:i + 3]) for i in range(max(1, len(tokens) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {n: root(n) for n in nodes}


def test_groups_of_odd_documents(odd_docs, no_docs):
    got = simhash.near_duplicates(odd_docs).collect()
    texts = {r["doc_id"]: r["text"] for r in odd_docs.collect()}
    prints = {d: plain_fingerprint(t) for d, t in texts.items()}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    groups = plain_components(prints, links)
    assert len(got) == odd_docs.count()
    for row in got:
        assert row["fingerprint"] & (1 << 64) - 1 == prints[row["doc_id"]]
        assert row["component_id"] == groups[row["doc_id"]]
    assert simhash.near_duplicates(no_docs).count() == 0


def test_links_equal_brute_force(spark):
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(60)}
    for v in list(values):
        for bits in (1, 2, 3, 4):
            values.add(v ^ sum(1 << b for b in rng.sample(range(64), bits)))
    signed = {v - (1 << 64) if v >> 63 else v for v in values}
    got = {frozenset((r["a"], r["b"])) for r in simhash.linked_fingerprints(
        spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()}
    assert got == {frozenset((a, b)) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}


def test_components_of_chains_stars_and_repeats(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 200), (200, 300), (None, 5)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [(a, b) for a, b in links if a is not None and a != b]
    assert got == plain_components({n for link in real for n in link}, real)
    assert components(spark.createDataFrame([], "a long, b long")).where(F.lit(True)).count() == 0
