"""From raw documents to packed training sequences, in five stages.

Every stage takes ``(spark, docs, root)`` and returns a DataFrame; all but the last return documents with the
columns they received. ``run`` writes each stage's result as Parquet in the session's shared folder and starts the
next stage from there, so a lost executor or a failed stage never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.llm import stages
from starloom.llm.common import read_table
from starloom.session import scratch_folder

STAGES = [
    ("quality rules", stages.drop_low_quality),
    ("near duplicates", stages.drop_near_duplicates),
    ("secrets", stages.mask_secrets),
    ("source mix", stages.mix_sources),
    ("sequence packing", stages.pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``<root>/documents.parquet`` and return the packed pieces."""
    folder = scratch_folder(spark, "corpus")
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
