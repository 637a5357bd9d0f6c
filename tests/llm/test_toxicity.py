"""Nearest examples against the cosines of all examples, and accuracy on documents whose labels were held out."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import toxicity
from starloom.llm.queries import document_toxicity
from tests.conftest import data_dir


def test_held_out_accuracy_and_evidence(spark):
    root = data_dir("sf0.1")
    got = document_toxicity(spark, root).join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id", "left").toPandas()
    held_out = got[got.held_out & got.toxic.notna()]
    hits = held_out.predicted * held_out.toxic
    assert hits.sum() / held_out.toxic.sum() > 0.9 and hits.sum() / held_out.predicted.sum() > 0.9
    assert got.score.between(0, 1).all()
    assert (got.evidence.map(len) == 0).mean() < 0.02  # only texts without a known word


def test_search_equals_cosines_of_all_examples(spark):
    root = data_dir("sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    index = toxicity.train(docs, spark.read.parquet(f"{root}/labels.parquet"))
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    dense = np.zeros((len(index.ids), len(index.terms.weights)))
    for i, doc_id in enumerate(index.ids.tolist()):
        terms, values = index.terms.vector(texts[doc_id])
        dense[i, terms] = values
    for doc_id in sorted(texts)[::7]:
        terms, values = index.terms.vector(texts[doc_id])
        for skip in (None, doc_id):
            every = dense[:, terms] @ values
            every[index.ids == skip] = 0
            found, cosines = index.nearest(terms, values, skip=skip)
            best = np.sort(every[every > 0])[::-1][:toxicity.NEIGHBOURS]
            assert cosines == pytest.approx(best, abs=1e-5) and every[found] == pytest.approx(cosines, abs=1e-5)


def test_own_columns_are_not_replaced(spark, odd_docs):
    index = toxicity.train(odd_docs, odd_docs.select("doc_id", F.lit(0).alias("toxic")))
    rows = toxicity.with_toxicity(odd_docs.withColumns({"judged": F.lit("mine"), "row": F.lit(7)}), index).collect()
    assert {(r["judged"], r["row"]) for r in rows} == {("mine", 7)}
    with pytest.raises(ValueError, match="score"):
        toxicity.with_toxicity(odd_docs.withColumn("Score", F.lit(1)), index)


def test_odd_documents_and_missing_labels(spark, odd_docs, no_docs):
    labels = odd_docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    for known in (labels, labels.limit(0), labels.withColumn("toxic", F.lit(None).cast("int")), labels.withColumn("toxic", F.lit(1))):
        index = toxicity.train(odd_docs, known)
        rows = toxicity.with_toxicity(odd_docs, index).collect()
        assert len(rows) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in rows)
    assert toxicity.with_toxicity(no_docs, index).count() == 0
