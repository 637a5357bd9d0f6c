"""Pipeline stages: each applies one operator's decisions to documents and returns their own columns.

Documents have ``doc_id``, ``text`` and ``source``; other columns, whatever their names, pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import credentials, mixing, packing, quality, simhash
from starloom.llm.common import saved, words
from starloom.llm.queries import vocabulary

SHINGLE_WORDS = 3
MAX_BITS = 3


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that pass every quality rule."""
    rows = docs.select(F.struct("*").alias("row"), F.col("text"))
    # a filter on the verdict itself would be pushed below the statistics and compute them again in every rule
    verdicts = quality.judge(rows).select("row", F.explode(F.array("kept")).alias("kept"))
    return verdicts.where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    Only texts decide what is a duplicate: different documents stay, also when they share an id or have none. Ids
    come before missing ones.
    """
    text = F.col("text")
    # equal keys mean equal ids and texts, so each group has one smallest key, and missing ids spread over all tasks
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("key"), "text")
    groups = simhash.near_duplicates(rows, "key", shingle=SHINGLE_WORDS, max_bits=MAX_BITS)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("key")).distinct()
    kept = rows.select("row", "key").join(first, "key", "left_semi")
    return kept.groupBy("key").agg(F.first("row").alias("row")).select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace every secret in the texts by a mask."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    masked = credentials.with_secrets(rows).withColumn("text", credentials.masked(F.col("text"), F.col("spans")))
    return masked.select(F.col("row").withField("text", F.col("text")).alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each document as often as the source mix says: not at all, once or twice."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source",
                       F.size(words(F.col("text"))).cast("long").alias("size"), F.lit(1.0).alias("weight"))
    plan = mixing.plan_mix(saved(rows.drop("row")))
    taken = mixing.with_copies(rows, plan)
    return taken.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack all documents into training sequences; one row per piece, with its token ids."""
    return packing.packed_documents(docs, vocabulary())
