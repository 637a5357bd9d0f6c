"""Scans of the source tables, with the declared schema enforced and keys validated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.sources.schemas import SOURCE_KEYS, SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table's columns or types differ from its declaration."""


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def _strip(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def read_table(spark: SparkSession, root: str, table: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Scan ``root/<table>.parquet`` and fail when its columns or types differ from the declaration.

    Only the file footer is consulted for the check, so it costs no data scan. The scan stays lazy:
    later filters on ``snapshot`` and column selections reach the Parquet reader.
    """
    declared = schema or SOURCE_SCHEMAS[table]
    df = spark.read.parquet(table_path(root, table))
    found = _strip(df.schema)
    if sorted(found) != sorted(_strip(declared)):
        raise SchemaMismatch(f"{table}: stored {found} but declared {_strip(declared)}")
    return df.select(*[f.name for f in declared.fields])


def scan_snapshot(spark: SparkSession, root: str, table: str, snapshot: int) -> DataFrame:
    """Rows of one snapshot, snapshot column dropped; the filter is pushed into the scan."""
    return read_table(spark, root, table).where(F.col("snapshot") == F.lit(snapshot)).drop("snapshot")


def key_problem(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """``df`` with ``problem``: 'null key', 'repeated key' or NULL for each row.

    Rows per key are counted by an aggregate that combines inside every task before its shuffle, and
    the counts are joined back; a heavily repeated key is therefore never gathered into one task by a
    window, and adaptive execution splits its partition in the join.
    """
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    repeated = (df.where(~null_key).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select(*keys, F.lit(True).alias("_repeated")))
    joined = df.join(repeated, list(keys), "left")
    problem = F.when(null_key, F.lit("null key")).when(F.col("_repeated"), F.lit("repeated key"))
    return joined.withColumn("problem", problem).drop("_repeated").select(*df.columns, "problem")


def read_snapshot(spark: SparkSession, root: str, table: str, snapshot: int,
                  keys: tuple[str, ...] | None = None) -> tuple[DataFrame, DataFrame]:
    """Read one table of one snapshot and split off the rows whose key is NULL or repeated.

    Returns ``(rows, quarantine)``. ``rows`` has the declared columns without ``snapshot``;
    ``quarantine`` has the same columns plus ``problem``.
    """
    keys = keys or SOURCE_KEYS[table]
    checked = key_problem(scan_snapshot(spark, root, table, snapshot), keys)
    rows = checked.where(F.col("problem").isNull()).drop("problem")
    quarantine = checked.where(F.col("problem").isNotNull())
    return rows, quarantine
