"""A versioned warehouse of Parquet tables.

Parquet has no UPDATE, DELETE or MERGE, and a plan must never overwrite a path it is reading. Each
replacement of a table therefore writes a new version folder ``<root>/<table>/v=<n>``; a version counts
once Spark's committer has written its ``_SUCCESS`` marker, so a failed write leaves the previous
version current. Appends add files to the current version. Old versions stay, so that frames read from them
still work, until ``drop_replaced`` is called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starloom.sources.schemas import STAR_TABLES

#: Every load writes whole tables, and this takes about a quarter less space than Spark's default.
COMPRESSION = "zstd"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


class Warehouse:
    """Tables under one root folder, each kept as numbered versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: list[tuple[str, str]] = []  # table and folder of each version this object wrote

    def _table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[int]:
        fs, p = _fs(self.spark, self._table_dir(name))
        if not fs.exists(p):
            return []
        found = []
        for status in fs.listStatus(p):
            leaf = status.getPath().getName()
            if status.isDirectory() and leaf.startswith("v="):
                marker = status.getPath().suffix("/_SUCCESS")
                if fs.exists(marker):
                    found.append(int(leaf[2:]))
        return sorted(found)

    def current_path(self, name: str) -> str | None:
        versions = self._versions(name)
        return f"{self._table_dir(name)}/v={versions[-1]:06d}" if versions else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The current version of a table; an empty frame of ``schema`` if it was never written."""
        path = self.current_path(name)
        if path is None:
            schema = schema or STAR_TABLES[name]
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(path)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new version and return the table read back from it."""
        versions = self._versions(name)
        nxt = (versions[-1] + 1) if versions else 1
        path = f"{self._table_dir(name)}/v={nxt:06d}"
        df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
        self._written.append((name, path))
        return self.spark.read.parquet(path)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add ``df``'s rows to the current version, keeping the rows already there."""
        path = self.current_path(name)
        if path is None:
            return self.replace(name, df)
        df.write.mode("append").parquet(path, compression=COMPRESSION)
        return self.spark.read.parquet(path)

    def drop_replaced(self) -> list[str]:
        """Delete the versions that this object wrote and that are no longer current; return their folders.

        Call it between loads, when no frame read from an older version is still needed. Versions written by other
        runs are never touched.
        """
        current = {name: self.current_path(name) for name, _ in self._written}
        replaced = [(name, path) for name, path in self._written if path != current[name]]
        for _, path in replaced:
            fs, p = _fs(self.spark, path)
            fs.delete(p, True)
        self._written = [version for version in self._written if version not in replaced]
        return [path for _, path in replaced]


def append_table(df: DataFrame, warehouse: Warehouse, target: str) -> DataFrame:
    """Add rows to ``target`` and keep the existing ones."""
    return warehouse.append(target, df)


def replace_table(df: DataFrame, warehouse: Warehouse, target: str) -> DataFrame:
    """Full refresh of ``target``: the new version holds exactly ``df``."""
    return warehouse.replace(target, df)


def reset_warehouse(warehouse: Warehouse) -> None:
    """Empty the six star tables; the match and translation tables are left as they are."""
    spark = warehouse.spark
    for name, schema in STAR_TABLES.items():
        warehouse.replace(name, spark.createDataFrame([], schema))
