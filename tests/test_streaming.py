"""Streaming the visitor extracts gives the same dimension as the batch loads, and replays add nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom.plans import dimensions, duplicates
from starloom.plans.tourism import StarRun
from starloom.session import scratch_folder
from starloom.sources.storage import Warehouse
from starloom.streaming.arrivals import add_arrivals
from starloom.streaming.snapshots import deduplicate_arriving_visitors, load_visitors_streaming, stream_visitor_loads
from tests.conftest import data_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_streamed_dimension_equals_batch_load(spark):
    root = data_dir("sf0.001")
    assert _rows(load_visitors_streaming(spark, root)) == _rows(dimensions.load_visitors(spark, root))


def test_snapshots_arriving_one_by_one_and_replayed(spark):
    root = data_dir("odd")
    arrivals = scratch_folder(spark, "arrivals")
    visitors = spark.read.parquet(f"{root}/visitor.parquet")
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    checkpoint = scratch_folder(spark, "stream")
    for snapshot in (1, 2):
        visitors.where(F.col("snapshot") == snapshot).write.mode("append").parquet(arrivals)
        stream_visitor_loads(spark, arrivals, root, warehouse, checkpoint).awaitTermination()
    # the same extract arrives again: its snapshot is already loaded, so nothing changes
    visitors.where(F.col("snapshot") == 2).write.mode("append").parquet(arrivals)
    stream_visitor_loads(spark, arrivals, root, warehouse, checkpoint).awaitTermination()
    streamed = warehouse.read("dim_visitor").select(*dimensions.load_visitors(spark, root).columns)
    assert _rows(streamed) == _rows(dimensions.load_visitors(spark, root))


def test_snapshot_in_several_files_over_several_batches(spark):
    root = data_dir("sf0.001")
    arrivals = scratch_folder(spark, "arrivals")
    visitors = spark.read.parquet(f"{root}/visitor.parquet")
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    checkpoint = scratch_folder(spark, "stream")
    for snapshot in (1, 2):
        for part in (0, 1):
            rows = visitors.where((F.col("snapshot") == snapshot) & (F.col("visitor_id") % 2 == part))
            rows.repartition(3).write.mode("append").parquet(arrivals)
            stream_visitor_loads(spark, arrivals, root, warehouse, checkpoint).awaitTermination()
    wanted = dimensions.load_visitors(spark, root).drop("visitor_sk")
    assert _rows(warehouse.read("dim_visitor").select(*wanted.columns)) == _rows(wanted)


def test_table_as_folder_of_part_files(spark):
    root, copy = data_dir("sf0.001"), scratch_folder(spark, "tables")
    for table in ("visitor", "address"):
        spark.read.parquet(f"{root}/{table}.parquet").repartition(4).write.parquet(f"{copy}/{table}.parquet")
    assert _rows(load_visitors_streaming(spark, copy)) == _rows(dimensions.load_visitors(spark, root))


def _deduplicated_state(warehouse):
    """Everything a deduplicated load leaves behind, without surrogate keys."""
    return {"dim_visitor": _rows(warehouse.read("dim_visitor").drop("visitor_sk"))} | {
        name: sorted(map(str, _rows(warehouse.read(name).select(*sorted(warehouse.read(name).columns)))))
        for name in ("duplicates", "translation_table", "skipped_visitors", "load_audit")}


def test_parts_of_a_deduplicated_snapshot_equal_one_load(spark):
    root = data_dir("sf0.001")
    whole = StarRun.fresh(spark, root)
    for s in (1, 2):
        whole.load_visitors(s, deduplicate=True)
    parts = StarRun.fresh(spark, root)
    arrives = lambda s, *rest: parts.sources.snapshot("visitor", s).where(F.pmod(F.hash("visitor_id"), F.lit(5)).isin(*rest))
    assert add_arrivals(parts, 1, arrives(1, 0, 3)) and add_arrivals(parts, 1, arrives(1, 3, 1, 2, 4))
    assert not add_arrivals(parts, 1, arrives(1, 0, 2))
    assert add_arrivals(parts, 2, arrives(2, 4)) and add_arrivals(parts, 2, arrives(2, 0, 1, 2))
    assert not add_arrivals(parts, 1, arrives(1, 1))  # an old part may come again at any time
    # a part that broke off after its load: its visitors have not been stored as arrived
    stored = parts.warehouse.read("arrived_visitors_2")
    assert add_arrivals(parts, 2, arrives(2, 3))
    parts.warehouse.replace("arrived_visitors_2", stored)
    assert add_arrivals(parts, 2, arrives(2, 3))
    assert _deduplicated_state(parts.warehouse) == _deduplicated_state(whole.warehouse)
    with pytest.raises(ValueError):
        add_arrivals(parts, 1, arrives(1, 0).withColumn("visitor_id", -F.col("visitor_id")))


def test_streamed_deduplicated_dimension_equals_batch_load(spark):
    root = data_dir("odd")
    wanted = duplicates.load_visitors_deduplicated(spark, root).drop("visitor_sk")
    assert _rows(deduplicate_arriving_visitors(spark, root)) == _rows(wanted)
