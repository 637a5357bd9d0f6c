"""The pipeline's stages: what each keeps, and the columns that pass through."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from starloom.llm import stages
from tests.llm.conftest import LINE

PROSE = [" ".join(f"{stem}{i * (k + 3) % 97}" for i in range(80)) for k, stem in enumerate(("alpha", "beta", "gamma"))]


def test_stages_on_small_documents(spark):
    # made-up texts, one with a made-up credential
    rows = [(5, PROSE[0], "a", 1), (3, PROSE[0] + " ", "a", 2), (7, PROSE[1] + " password=madeup12345", "b", 3),
            (8, "###  junk ### " * 20, "b", 4), (9, PROSE[2], None, 5), (9, PROSE[2], None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, kept int")
    good = stages.drop_low_quality(spark, docs, "")
    assert good.columns == docs.columns and {r["doc_id"] for r in good.collect()} == {3, 5, 7, 9}
    single = stages.drop_near_duplicates(spark, good, "")
    assert sorted(r["doc_id"] for r in single.collect()) == [3, 7, 9]
    clean = stages.mask_secrets(spark, single, "")
    texts = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert texts == {3: PROSE[0] + " ", 7: PROSE[1] + " [secret]", 9: PROSE[2]}
    mixed = stages.mix_sources(spark, clean, "")
    assert mixed.columns == docs.columns and max(Counter(r["doc_id"] for r in mixed.collect()).values()) <= 2
    packed = stages.pack_sequences(spark, mixed, "").collect()
    assert Counter(r["doc_id"] for r in packed if r["piece"] == 0) == Counter(r["doc_id"] for r in mixed.collect())


def test_stages_on_odd_and_empty_documents(spark, odd_docs, no_docs):
    clash = odd_docs.withColumn("size", F.lit("x")).withColumn("row", F.lit(1)).withColumn("spans", F.lit(2))
    for docs in (clash, no_docs):
        for stage in (stages.drop_low_quality, stages.drop_near_duplicates, stages.mask_secrets, stages.mix_sources):
            assert stage(spark, docs, "").select(docs.columns).count() <= 2 * docs.count()
        stages.pack_sequences(spark, docs, "").count()
    assert LINE in [r["text"] for r in stages.drop_near_duplicates(spark, odd_docs, "").collect()]


def test_different_documents_stay_whatever_their_ids(spark):
    rows = [(None, PROSE[0]), (None, PROSE[1]), (None, PROSE[1]), (4, PROSE[2]), (4, PROSE[0] + " "), (4, PROSE[2])]
    docs = spark.createDataFrame([(i, t, "a") for i, t in rows], "doc_id long, text string, source string")
    kept = [(r["doc_id"], r["text"]) for r in stages.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(None, PROSE[1]), (4, PROSE[2]), (4, PROSE[0] + " ")], key=str)
