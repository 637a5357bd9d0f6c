"""Laws of the loads over the real tables: conservation, clean histories, idempotence, partition independence."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.operators.quality import repair_implications
from starloom.operators.scd import scd_load
from starloom.plans import audits, dimensions, duplicates, facts
from starloom.plans.tourism import VISITOR_OVERWRITTEN, VISITOR_TRACKED, Sources, StarRun, visitor_candidates
from starloom.sources.schemas import DIM_VISITOR, INDICATORS
from tests.conftest import data_dir

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_remapping_keeps_facts_and_attendees(spark, folder):
    row = facts.remap_conservation(spark, data_dir(folder)).first()
    assert row.rows_before == row.rows_after > 0
    assert row.attendees_before == row.attendees_after
    assert row.facts_on_losers == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_loaded_histories_are_clean(spark, folder):
    assert dimensions.dimension_history_violations(spark, data_dir(folder)).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_reloading_a_snapshot_adds_no_version(spark, folder):
    src = Sources(spark, data_dir(folder))
    batch = visitor_candidates(src.visitors(1))
    cols = DIM_VISITOR.fieldNames()
    empty = spark.createDataFrame([], DIM_VISITOR)
    first = scd_load(empty, batch, "visitor_id", "visitor_sk", VISITOR_TRACKED, VISITOR_OVERWRITTEN,
                     dt.datetime(2024, 2, 1), cols).dimension.checkpoint()
    again = scd_load(first, batch, "visitor_id", "visitor_sk", VISITOR_TRACKED, VISITOR_OVERWRITTEN,
                     dt.datetime(2024, 2, 2), cols)
    assert sorted(map(tuple, again.dimension.collect())) == sorted(map(tuple, first.collect()))
    audit = again.audit()
    assert audit["deleted"] == audit["inserted"] == audit["updated"] and audit["final"] == audit["rows_before"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_repair_is_idempotent_and_clears_implications(spark, folder):
    root = data_dir(folder)
    once = audits.repair_implications(spark, root)
    twice = repair_implications(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.select(*once.columns).collect()))
    assert once.where((F.col("deaf") & ~F.col("hearing_impaired")) | (F.col("blind") & ~F.col("visually_impaired"))
                      | (F.col("autism") & ~F.col("mental_disability"))
                      | (F.col("food_allergy") & ~F.col("allergy"))).count() == 0
    before = audits.indicator_flags(spark, root)
    for c in INDICATORS:
        assert once.join(before, ["snapshot", "activity_id"]).where(before[c] & ~once[c]).count() == 0


def test_results_do_not_depend_on_partition_count(spark):
    root = data_dir("odd")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        narrow = sorted(map(tuple, dimensions.load_visitors(spark, root).collect()))
        positions = sorted(map(tuple, duplicates.global_position(spark, root).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        wide = sorted(map(tuple, dimensions.load_visitors(spark, root).collect()))
        assert positions == sorted(map(tuple, duplicates.global_position(spark, root).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert narrow == wide


def test_deduplicated_load_skips_losers(spark):
    root = data_dir("odd")
    run = StarRun.fresh(spark, root)
    for snapshot in (1, 2):
        run.load_visitors(snapshot, deduplicate=True)
        losers = (run.warehouse.read("translation_table").where(F.col("snapshot") == snapshot)
                  .select(F.col("old_visitor_id").alias("visitor_id")).distinct())
        assert losers.count() > 0
        stamped = run.warehouse.read("dim_visitor").where(
            F.col("validity_start") == F.lit(run.load_times[snapshot]).cast("timestamp_ntz"))
        assert stamped.join(losers, "visitor_id", "left_semi").count() == 0
    plain = dimensions.load_visitors(spark, root).count()
    assert run.warehouse.read("dim_visitor").count() < plain


@pytest.mark.parametrize("folder", FOLDERS)
def test_activity_audit_adds_up(spark, folder):
    root = data_dir(folder)
    audits_by_load = {r.snapshot: r for r in dimensions.activity_load_audit(spark, root).collect()}
    assert set(audits_by_load) == {1, 2}
    one, two = audits_by_load[1], audits_by_load[2]
    assert (one.rows_before, one.deleted, one.updated) == (0, 0, 0)
    for a in (one, two):
        assert a.after_insert == a.rows_before + a.inserted and a.final == a.after_insert - a.deleted
    assert two.rows_before == one.final
    assert two.final == dimensions.load_activities(spark, root).count()
