"""A profile of every source column, to read before rules are written or data is loaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.scd import as_text
from starloom.plans.tourism import SNAPSHOTS, Sources
from starloom.sources.schemas import SOURCE_SCHEMAS

#: Ids that refer to the table of the same name.
REFERENCES = {"activity_id": "activity", "visitor_id": "visitor", "address_id": "address"}
COLUMNS = ["row_count", "nulls", "blanks", "distinct_values", "smallest", "largest"]


def column_profile(rows: DataFrame, by: str) -> DataFrame:
    """``by, column_name`` and the counts and extremes of every other column, for each value of ``by``.

    Values are compared in their own types and then written as text. Different values are counted exactly: they are
    shuffled by value, so a frequent one costs no more than a rare one. Each column is taken by itself, so a task holds
    the different values of one column at most, never those of all.
    """
    columns = [f for f in rows.schema.fields if f.name != by]

    def blanks(field) -> Column:
        return F.count_if(F.trim(field.name) == "") if field.dataType.simpleString() == "string" else F.lit(0)

    measures = [m for f in columns for m in (
        F.count_if(F.col(f.name).isNull()).alias(f"nulls_{f.name}"), blanks(f).cast("long").alias(f"blanks_{f.name}"))]
    counts = rows.groupBy(by).agg(F.count(F.lit(1)).alias("row_count"), *measures)
    listed = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col("row_count"), F.col(f"nulls_{f.name}").alias("nulls"),
                                F.col(f"blanks_{f.name}").alias("blanks")) for f in columns])
    values = reduce(DataFrame.unionByName, [value_range(rows, by, f.name) for f in columns])
    return counts.select(by, F.explode(listed).alias("c")).select(by, "c.*").join(values, [by, "column_name"], "left").fillna(
        0, ["distinct_values"])


def value_range(rows: DataFrame, by: str, column: str) -> DataFrame:
    """``by, column_name, distinct_values, smallest, largest`` of one column; no row where it has only NULLs."""
    different = rows.where(F.col(column).isNotNull()).select(by, column).distinct()
    found = different.groupBy(by).agg(F.count(F.lit(1)).alias("distinct_values"), F.min(column).alias("_min"), F.max(column).alias("_max"))
    return found.select(by, F.lit(column).alias("column_name"), "distinct_values", as_text(found, "_min").alias("smallest"),
                        as_text(found, "_max").alias("largest"))


def orphans(rows: DataFrame, owners: DataFrame, key: str) -> DataFrame:
    """``snapshot, column_name, orphans``: rows whose ``key`` the owning table lacks. Rows are summed per key first."""
    used = rows.where(F.col(key).isNotNull()).groupBy("snapshot", key).agg(F.count(F.lit(1)).alias("n"))
    missing = used.join(owners.select("snapshot", key), ["snapshot", key], "left_anti")
    return missing.groupBy("snapshot").agg(F.sum("n").alias("orphans")).select("snapshot", F.lit(key).alias("column_name"), "orphans")


def profile_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every column of every source table in both snapshots: size, gaps, extremes and broken references.

    Tables without rows are listed too. The postal lookup has no snapshots, so its snapshot is NULL.
    """
    src = Sources(spark, root)
    profiles = []
    for table, schema in SOURCE_SCHEMAS.items():
        rows = src.all(table)
        snapshots = list(SNAPSHOTS)
        if "snapshot" not in schema.fieldNames():
            rows, snapshots = rows.withColumn("snapshot", F.lit(0)), [0]
        names = [n for n in schema.fieldNames() if n != "snapshot"]
        every = spark.createDataFrame([(s, n) for s in snapshots for n in names], "snapshot int, column_name string")
        profile = every.join(column_profile(rows, "snapshot"), ["snapshot", "column_name"], "left")
        references = [n for n in names if n in REFERENCES and REFERENCES[n] != table]
        broken = reduce(DataFrame.unionByName, [orphans(rows, src.all(REFERENCES[n]), n) for n in references]) if references else \
            spark.createDataFrame([], "snapshot int, column_name string, orphans long")
        counted = F.when(F.col("column_name").isin(references), F.coalesce("orphans", F.lit(0)))
        profiles.append(profile.join(broken, ["snapshot", "column_name"], "left").select(
            F.nullif("snapshot", F.lit(0)).alias("snapshot"), F.lit(table).alias("table_name"), "column_name",
            *[F.coalesce(c, F.lit(0)).alias(c) for c in COLUMNS[:4]], *COLUMNS[4:], counted.alias("orphans")))
    return reduce(DataFrame.unionByName, profiles)
