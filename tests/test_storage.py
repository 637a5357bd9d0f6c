"""The versioned Parquet warehouse: appends, replacements, reads of missing tables and the reset."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from starloom.session import scratch_folder
from starloom.sources.schemas import STAR_TABLES
from starloom.sources.snapshot import SchemaMismatch, read_table
from starloom.sources.storage import Warehouse, append_table, replace_table, reset_warehouse


def test_append_replace_and_versions(spark):
    wh = Warehouse(spark, scratch_folder(spark, "storage"))
    assert wh.read("dim_time").count() == 0 and not wh.exists("dim_time")
    rows = spark.createDataFrame([(1, 1970, 1, 1, 0, 0, 1)], STAR_TABLES["dim_time"])
    append_table(rows, wh, "dim_time")
    append_table(rows, wh, "dim_time")
    assert wh.read("dim_time").count() == 2
    first = wh.current_path("dim_time")
    # replacing from a read of the same table writes a new version instead of overwriting the input
    replace_table(wh.read("dim_time").distinct(), wh, "dim_time")
    assert wh.current_path("dim_time") != first and wh.read("dim_time").count() == 1


def test_only_replaced_versions_of_the_same_run_are_dropped(spark):
    root = scratch_folder(spark, "storage")
    rows = spark.createDataFrame([(1, 1970, 1, 1, 0, 0, 1)], STAR_TABLES["dim_time"])
    Warehouse(spark, root).replace("dim_time", rows)
    wh = Warehouse(spark, root)
    earlier = wh.current_path("dim_time")
    wh.replace("dim_time", rows)
    middle = wh.current_path("dim_time")
    wh.replace("dim_time", rows.union(rows))
    assert wh.drop_replaced() == [middle] and wh.drop_replaced() == []
    assert wh.read("dim_time").count() == 2 and spark.read.parquet(earlier).count() == 1
    with pytest.raises(AnalysisException):
        spark.read.parquet(middle)


def test_reset_empties_star_tables_and_keeps_matches(spark):
    wh = Warehouse(spark, scratch_folder(spark, "storage"))
    rows = spark.createDataFrame([(1, 1970, 1, 1, 0, 0, 1)], STAR_TABLES["dim_time"])
    wh.replace("dim_time", rows)
    wh.replace("duplicates", spark.createDataFrame([(1, 2)], "visitor_id_1 long, visitor_id_2 long"))
    reset_warehouse(wh)
    for name, schema in STAR_TABLES.items():
        table = wh.read(name)
        assert table.count() == 0 and table.schema.fieldNames() == schema.fieldNames()
    assert wh.read("duplicates", None).count() == 1


def test_read_refuses_a_changed_schema(spark, tmp_path):
    # a made-up visitor table whose birthdate is stored as text
    spark.createDataFrame([(1, "a", "b", "c", "1990-01-01", 3, 1)],
                          "visitor_id long, firstname string, surname string, email_address string, "
                          "birthdate string, address_id long, snapshot int").write.parquet(
        str(tmp_path / "visitor.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "visitor")
