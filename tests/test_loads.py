"""Loads and their reports: time zones, merged visitors, stored counts and split joins."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.functions.timeparts import epoch_seconds, epoch_to_instant, total_months
from starloom.operators.scd import scd_load
from starloom.plans import audits, dimensions, duplicates, facts
from starloom.plans.tourism import StarRun
from starloom.session import scratch_folder
from starloom.sources.storage import Warehouse
from tests.conftest import data_dir, plan_of

ZONES = ("UTC", "America/New_York", "Europe/Brussels")


@pytest.fixture(params=ZONES)
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_instants_do_not_depend_on_the_session_zone(spark, zone):
    # the second and third fall into an hour that New York and Brussels skipped
    moments = ["2024-02-29 23:59:59.5", "2024-03-10 02:30:00", "2024-03-31 02:30:00", "1969-12-31 23:59:59.5", "1900-01-01 00:00:00"]
    rows = spark.createDataFrame([(m,) for m in moments], "m string").select(F.col("m").cast("timestamp_ntz").alias("t"))
    got = rows.select(F.col("t").cast("string"), epoch_seconds("t"), epoch_to_instant(epoch_seconds("t")).cast("string"),
                      total_months(F.lit("1990-03-31").cast("date"), "t")).collect()
    for text, epoch, back, months in got:
        t = dt.datetime.fromisoformat(text)
        seconds = (t - dt.datetime(1970, 1, 1)) // dt.timedelta(seconds=1)
        assert epoch == seconds and dt.datetime.fromisoformat(back) == t.replace(microsecond=0)
        if t.year > 1990:
            assert months == (t.year - 1990) * 12 + t.month - 3 - (t.day < 31)


def test_load_times_do_not_depend_on_the_session_zone(spark, zone):
    starts = {str(r[0]) for r in dimensions.load_visitors(spark, data_dir("sf0.001")).select(
        F.col("validity_start").cast("string")).distinct().collect()}
    assert starts == {"2024-02-01 00:00:00", "2024-03-01 00:00:00"}


def test_bookings_of_visitors_merged_earlier_keep_their_survivor(spark):
    root = data_dir("odd")
    run = StarRun.fresh(spark, root)
    for snapshot in (1, 2):
        run.load_visitors(snapshot, deduplicate=True)
    skipped = run.warehouse.read("skipped_visitors")
    merged = skipped.select("visitor_id").distinct()
    rows = run.sources.snapshot("reservation", 2).withColumn("booked_by", F.col("visitor_id"))
    assert rows.join(merged, "visitor_id", "left_semi").count() > 0
    loaded = run.warehouse.read("dim_visitor").select("visitor_id").distinct()
    credited = run.reservation_rows(2, remap=True)
    assert credited.count() == rows.count()
    assert credited.join(merged, "visitor_id", "left_semi").join(loaded, "visitor_id", "left_anti").count() == 0


def test_skipped_visitors_are_the_losers_with_their_last_survivor(spark):
    root = data_dir("odd")
    pairs = {}
    for r in duplicates.remap_visitor_keys(spark, root).collect():
        pairs[r.snapshot, r.old_visitor_id] = r.final_visitor_id
    got = {(r.snapshot, r.visitor_id): r.merged_into for r in duplicates.skipped_visitors(spark, root).collect()}
    assert got == pairs and not {(s, v) for (s, _), v in got.items()} & set(got)


def test_audits_store_their_counts(spark):
    root = data_dir("odd")
    warehouse = Warehouse(spark, scratch_folder(spark, "audit"))
    for audit, name in ((audits.audit_visitors, "visitor"), (audits.audit_activities, "activity")):
        found = audit(spark, root, warehouse).groupBy("snapshot", "rule").count().collect()
        counts = warehouse.read(f"{name}_violation_counts")
        stored = {(r.snapshot, r.rule): r[counts.columns[-1]] for r in counts.collect()}
        assert len(stored) == {"visitor": 8, "activity": 24}[name]  # every rule and snapshot, violated or not
        assert {k: n for k, n in stored.items() if n} == {(r[0], r[1]): r[2] for r in found}


def test_flagship_counts_every_booking_in_its_month_and_type(spark):
    root = data_dir("sf0.001")
    source = spark.read.parquet(f"{root}/reservation.parquet").where("snapshot = 2").toPandas()
    versions = spark.read.parquet(f"{root}/activity.parquet").toPandas().sort_values("snapshot")
    types = dict(zip(versions.activity_id, versions.activity_type))
    wanted: dict = {}
    for r in source.itertuples():
        people, bookings = wanted.get(r.booking_time.strftime("%Y-%m"), (0, 0))
        wanted[r.booking_time.strftime("%Y-%m")] = people + (0 if r.attendees != r.attendees else int(r.attendees)), bookings + 1
    rows = facts.attendees_by_type_region_month(spark, root).toPandas()
    months = rows.assign(m=[str(m)[:7] for m in rows.month]).groupby("m")[["attendees", "bookings"]].sum()
    assert {m: (int(r.attendees), int(r.bookings)) for m, r in months.iterrows()} == wanted
    assert set(rows.activity_type.dropna()) <= set(types.values())


def test_the_first_load_of_a_dimension_shuffles_nothing(spark):
    batch = spark.createDataFrame([(7, "a", "x"), (9, None, "y")], "id long, street string, name string")
    empty = spark.createDataFrame([], "sk long, id long, validity_start timestamp_ntz, validity_end timestamp_ntz, street string, name string")
    loaded = scd_load(empty, batch, "id", "sk", ["street"], ["name"], dt.datetime(2024, 1, 1), empty.columns)
    assert "Exchange" not in plan_of(loaded.dimension)
    assert {(r.sk, r.id, r.validity_end, r.street, r.name) for r in loaded.dimension.collect()} == {(1, 7, None, "a", "x"), (3, 9, None, None, "y")}
    assert loaded.audit() == {"rows_before": 0, "inserted": 2, "after_insert": 2, "deleted": 0, "final": 2, "updated": 0}


def test_bookings_of_merged_visitors_get_the_survivors_version_in_one_lookup(spark):
    run = StarRun.fresh(spark, data_dir("odd"))
    for snapshot in (1, 2):
        run.load_activities(snapshot)
        run.load_visitors(snapshot, deduplicate=True)
    translated = run.fact_rows(run.reservation_rows(2, remap=True))
    at_once = run.fact_rows(run.reservation_rows(2), targets=run.merge_targets(2))
    assert at_once.count() > 0 and at_once.exceptAll(translated).count() == translated.exceptAll(at_once).count() == 0
