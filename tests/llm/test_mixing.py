"""Targets and Pareto order samples of source mixes."""

from __future__ import annotations

import random

import pytest

from starloom.llm import mixing

SCHEMA = "doc_id long, source string, size long, weight double"


def plain_targets(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Reshare what capped sources leave, again and again."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, open_ = {}, share * sum(sizes.values()), set(sizes)
    while open_:
        total = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] / total > most * sizes[s]}
        if not full:
            return target | {s: left * weight[s] / total for s in open_}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        open_ -= full
    return target


@pytest.fixture(scope="module")
def mixed(spark):
    rng = random.Random(5)
    rows = [(i, None if i % 9 == 0 else f"s{i * i % 7}", int(rng.lognormvariate(5, 1.2)), 1.0) for i in range(3000)]
    docs = spark.createDataFrame(rows + [(9001, "s0", 0, 1.0), (None, "s1", 40, 1.0), (17, "s2", 12, 1.0)], SCHEMA)
    run = lambda: mixing.with_copies(docs, mixing.plan_mix(docs)).toPandas()
    return run(), run(), docs


def test_targets_are_met_and_no_document_exceeds_two_copies(mixed):
    got, _, docs = mixed
    sizes = {r["source"]: r["n"] for r in docs.groupBy("source").agg({"size": "sum"}).toDF("source", "n").collect()}
    wanted = plain_targets(sizes)
    assert got.copies.between(0, 2).all() and len(got) == docs.count()
    for source, target in wanted.items():
        own = got[got.source.isna() if source is None else got.source == source]
        assert own.target.iloc[0] == pytest.approx(target)
        assert (own.copies * own["size"]).sum() == pytest.approx(target, rel=0.01)


def test_reruns_draw_the_same_mix(mixed):
    first, second, _ = mixed
    order = ["doc_id", "source", "size"]
    assert first.sort_values(order).copies.tolist() == second.sort_values(order).copies.tolist()


def test_heavier_documents_are_drawn_more_often(spark):
    rows = [(i, "a", 10, 4.0 if i % 2 else 1.0) for i in range(4000)] + [(i, "b", 90, 1.0) for i in range(5000, 6000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = mixing.plan_mix(docs, weights=(1, 20), share=0.5)
    got = mixing.with_copies(docs, plan).where("source = 'a'").toPandas()
    assert got[got.doc_id % 2 == 1].copies.mean() > 2.5 * got[got.doc_id % 2 == 0].copies.mean() > 0


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mixing.with_copies(docs, mixing.plan_mix(docs)).count() == 0
