"""Near-duplicate vectors against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import neighbours
from tests.llm.test_simhash import plain_components

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, threshold=0.93):
    usable = {i: np.array(v, dtype=np.float64) for i, v, label in rows if v and label is not None
              and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    labels = {i: label for i, _, label in rows}
    links = []
    for a in usable:
        for b in usable:
            if a < b and labels[a] == labels[b] and len(usable[a]) == len(usable[b]):
                x, y = usable[a], usable[b]
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= threshold:
                    links.append((a, b))
    degree = {i: sum(i in link for link in links) for i in labels}
    return degree, plain_components(labels, links)


def test_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 16)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(500, 24)).astype(np.float32)
    near = base[rng.integers(0, 60, 150)] + rng.normal(size=(150, 24)).astype(np.float32) * 0.12
    dense = base[0] + rng.normal(size=(70, 24)).astype(np.float32) * 0.05
    vectors = np.concatenate((base, near, dense, base[:5], base[:5]))
    rows = [(int(i), [float(x) for x in v], int(i % 2)) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] * 24, [1.0, 2.0], [2.0, 4.0]]
    rows += [(2000 + i, v, 1) for i, v in enumerate(odd)] + [(3000, rows[0][1], None), (3001, rows[0][1], 0)]
    got = {r["vec_id"]: r for r in neighbours.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    degree, groups = brute_force(rows)
    assert set(got) == set(degree)
    right = [i for i in got if (got[i]["n_links"], got[i]["component_id"]) == (degree[i], groups[i])]
    assert len(right) >= 0.98 * len(got)
    assert all(got[i]["n_links"] <= degree[i] and got[i]["kept"] == (i == got[i]["component_id"]) for i in got)


def test_empty_table(spark):
    assert neighbours.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def pairs(n, rng):
    """``n`` isolated pairs of vectors with a cosine of 0.95; ids 2i and 2i + 1 belong together."""
    first, side = rng.normal(size=(n, 64)), rng.normal(size=(n, 64))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    side -= (side * first).sum(axis=1, keepdims=True) * first
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    return np.stack((first, 0.95 * first + (1 - 0.95 ** 2) ** 0.5 * side), axis=1).reshape(-1, 64)


def test_isolated_pairs_are_found_in_a_label_of_many_chunks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CHUNK", 16)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(pairs(4000, np.random.default_rng(1)))]
    got = neighbours.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4)).toPandas()
    assert (got.component_id == got.vec_id // 2 * 2).mean() >= 0.98


def test_a_large_group_does_not_hide_missing_pairs(spark):
    rng = np.random.default_rng(3)
    dense = rng.normal(size=64) + rng.normal(size=(300, 64)) * 0.05
    vectors = np.concatenate((pairs(50, rng), dense))
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    _, single = neighbours.distinct_vectors(spark.createDataFrame(rows, SCHEMA))
    groups = single.withColumn("group", F.when(F.col("id") < 100, F.col("id")).otherwise(100))
    assert neighbours.recall(groups, 0.93) < 0.1


def test_incomplete_groups_are_an_error(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "recall", lambda *_: 0.5)
    monkeypatch.setattr(neighbours, "MAX_ROUNDS", 1)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(pairs(5, np.random.default_rng(1)))]
    with pytest.raises(RuntimeError):
        neighbours.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA))
