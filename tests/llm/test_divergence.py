"""Source distances and telling terms against plain Python with whole numbers."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from starloom.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_divergence(rows, least, most):
    groups, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]
        groups[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = []
    for lang, uses in documents.items():
        kept = [t for t, n in uses.items() if n >= least]
        sources = {s: c for (g, s), c in groups.items() if g == lang}
        whole = Counter()
        for counts in sources.values():
            whole.update(counts)

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10 ** 9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p, everywhere = {s: shares(c) for s, c in sources.items()}, shares(whole)
        for source, counts in sources.items():
            pairs = [(-sum(abs(p[source][t] - p[other][t]) for t in kept), other.encode(), other) for other in sources if other != source]
            terms = [(everywhere[t] - p[source][t], t.encode(), t) for t in kept if counts[t] and p[source][t] > everywhere[t]]
            for part, listed in (("pair", sorted(pairs)), ("term", sorted(terms)[:most])):
                out += [(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(listed, 1)]
    return sorted(out)


def divergence_of(docs, **options):
    return sorted(tuple(r) for r in divergence.source_divergence(docs, **options).collect())


def made_up_rows():
    rng = random.Random(11)
    words = [f"{a}{b}" for a in "abcdefgh" for b in ("lo", "mi", "é", "ß", "漢")] + ["Ab1cd", "x-y", "\U0001F600", "￿"]
    rows = []
    for i in range(300):
        source = rng.choice([None, "", "s1", "s2", "é", "hot", "hot", "hot"])
        chosen = rng.sample(words, 12) if source != "hot" else words[:20]
        rows.append((rng.choice(["en", "de", None]), source, " ".join(rng.choices(chosen, k=rng.randrange(40)))))
    return rows + [("xx", "only", "rare words here"), ("xx", "other", None), ("yy", "alone", ""), rows[0], rows[0]]


def test_equals_plain_python(spark, monkeypatch):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1, "kept out") for r in rows], "lang string, source string, text string, n int, rank string").repartition(5)
    for most in (3, 50):
        assert divergence_of(docs, least=10, most=most) == plain_divergence(rows, 10, most)
    # small blocks and early hand-overs give the same sums
    monkeypatch.setattr(divergence, "BLOCK_SHARES", 10)
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 3)
    assert divergence_of(docs, least=10, most=4) == plain_divergence(rows, 10, 4)


def test_odd_and_empty_documents(odd_docs, no_docs):
    rows = [(r["lang"], r["source"], r["text"]) for r in odd_docs.collect()]
    assert divergence_of(odd_docs, least=2) == plain_divergence(rows, 2, 50)
    assert divergence_of(odd_docs) == plain_divergence(rows, 30, 50)
    assert divergence.source_divergence(no_docs).count() == 0


def test_shares_are_exact_beyond_64_bits(spark):
    n, total, terms = 7_654_321_987_654, 98_765_432_123_456_789, 12_345_678
    got = spark.range(1).select(divergence.share(F.lit(n), F.lit(total), F.lit(terms))).first()[0]
    assert got == 1 + 10 ** 9 * (n + 5) // (total + 5 * terms)
