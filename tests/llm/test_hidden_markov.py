"""Likelihoods against a plain forward recursion, and against word counts alone on texts held out."""

from __future__ import annotations

import math
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import hidden_markov as hmm
from starloom.llm.queries import document_likelihoods
from tests.conftest import data_dir


def small_model(symbols=5, states=3, seed=1):
    rng = np.random.default_rng(seed)
    rows = lambda *shape: (lambda x: x / x.sum(axis=-1, keepdims=True))(rng.random(shape) + 0.05)
    return hmm.Model({}, np.ones(symbols - 1), np.ones(1), 1, 1, rows(states), rows(states, states), rows(states, symbols).T)


def paths(model, text):
    """Every state path of a text with its chance."""
    for path in product(range(len(model.start)), repeat=len(text)):
        chance = model.start[path[0]] * model.emit[text[0], path[0]]
        for a, b, symbol in zip(path, path[1:], text[1:]):
            chance *= model.follow[a, b] * model.emit[symbol, b]
        yield path, chance


def test_forward_and_expected_counts_equal_sums_over_all_paths():
    model = small_model()
    texts = [np.array(t, dtype=np.int32) for t in ([0, 1, 2, 3], [4], [2, 2, 0, 1, 4, 3], [1, 3])]
    assert np.exp(hmm.forward(model, texts)) == pytest.approx([sum(c for _, c in paths(model, t)) for t in texts])
    starts, follow, emit = np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3))
    for text in texts:
        every = list(paths(model, text))
        total = sum(c for _, c in every)
        for path, chance in every:
            starts[path[0]] += chance / total
            for symbol, state in zip(text, path):
                emit[symbol, state] += chance / total
            for a, b in zip(path, path[1:]):
                follow[a, b] += chance / total
    for got, wanted in zip(hmm.expected_counts(model, texts), (starts, follow, emit)):
        assert got == pytest.approx(wanted, rel=1e-4)


def test_scores_beat_word_counts_on_held_out_texts(spark):
    root = data_dir("sf0.01")
    got = document_likelihoods(spark, root).toPandas().set_index("doc_id")
    texts = {r["doc_id"]: (r["text"] or "").encode().lower().split() + [b"\n"] for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    assert set(got.index) == set(texts)
    counts = Counter(w for d, t in texts.items() if not got.held_out[d] for w in t)
    total = sum(counts.values())
    for d, t in texts.items():
        assert (got.n_tokens[d], got.n_known[d], got.train_tokens[d]) == (len(t), sum(w in counts for w in t), total)
        assert got.base_score[d] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t))
    unseen = got[got.held_out]
    assert unseen.score.sum() > 0.97 * unseen.base_score.sum()


def test_odd_and_missing_texts(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(hmm, "FREQUENT", 10)
    for seen in (odd_docs, no_docs):
        counts = hmm.word_counts(seen)
        model = hmm.train(seen, counts)
        assert model.emit.sum(axis=0) == pytest.approx(np.ones(hmm.STATES))
        rows = hmm.with_likelihoods(odd_docs, counts, model).collect()
        assert len(rows) == odd_docs.count() and all(r["score"] < 0 or r["n_tokens"] == 1 for r in rows)
    assert hmm.with_likelihoods(no_docs, counts, model).count() == 0


def test_every_text_tells_the_states_apart(spark):
    """Word order in a single text among many counts, though it leaves the word counts alone."""
    ids = spark.range(20_000).withColumnRenamed("id", "doc_id")
    models = []
    for other in ("a b a b", "b b a a"):
        texts = ids.withColumn("text", F.when(F.col("doc_id") == 7, other).otherwise("a b a b"))
        models.append(hmm.train(texts, hmm.word_counts(texts), rounds=0))
        follows = hmm.following_groups(texts, models[-1])
        a, b, end = hmm.word_groups(models[-1])[[models[-1].symbols[w] for w in (b"a", b"b", b"\n")]]
        changed = other != "a b a b"
        assert follows[[a, b, a, b, b, end], [b, a, a, b, end, a]].tolist() == [
            40_000 - 2 * changed, 20_000, changed, changed, 20_000 - changed, 0]
    assert not np.array_equal(models[0].follow, models[1].follow)
