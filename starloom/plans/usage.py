"""How the star is used: attendance of openings, accessibility by region, travel, and bookings through time.

Bookings are summed before they meet anything that could repeat them, and hot activities are never gathered in one task:
sums combine inside every task first, and lookups join bookings to one row per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.timeparts import opening_intervals, zoneless
from starloom.operators.intervals import minutes_between, stretches_by_day, totals_within
from starloom.operators.keys import current_version
from starloom.operators.relational import most_similar, repeat_differences
from starloom.plans.duplicates import surviving_visitors
from starloom.plans.tourism import LOAD_TIMES, SNAPSHOTS, Sources, StarRun
from starloom.session import scratch_folder
from starloom.sources.schemas import INDICATORS
from starloom.sources.storage import Warehouse

LAST = SNAPSHOTS[-1]


def _total(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast("long").alias(column)


def _bookings(spark: SparkSession, root: str, *keys: str) -> DataFrame:
    """Number of bookings and attendees of the last snapshot for each combination of ``keys``."""
    rows = Sources(spark, root).snapshot("reservation", LAST)
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("bookings"), _total("attendees"))


def opening_attendance(spark: SparkSession, root: str) -> DataFrame:
    """Bookings and attendees whose visit starts while an activity is open, for every opening.

    Openings are the links that both loads left at each activity's newest version, each once. Unused ones are listed too.
    """
    run = StarRun.fresh(spark, root)
    for s in SNAPSHOTS:
        run.load_activities(s)
        run.load_opening_hours(s)
    newest = current_version(run.warehouse.read("dim_activity"), "activity_id", ["activity_sk"]).select("activity_id", "activity_sk")
    links = run.warehouse.read("bridge_activity_hours").join(newest, "activity_sk")
    openings = links.join(run.warehouse.read("dim_opening_hours"), "activity_opening_hours_id").select(
        "activity_id", "start_time", "end_time").distinct()
    openings = run.warehouse.replace("current_openings", openings)
    return totals_within(openings, _bookings(spark, root, "activity_id", "booking_period_start"), "activity_id", "start_time",
                         "end_time", "booking_period_start", ["bookings", "attendees"])


def accessibility_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Activities that serve each accessibility need, and the bookings they draw, for every tourist region.

    Nine rows per region, one for each need. An activity counts under every need it serves.
    """
    run = StarRun.fresh(spark, root)
    for s in SNAPSHOTS:
        run.load_activities(s, repair=True)
    valid = run.warehouse.read("dim_activity").where(F.col("validity_end").isNull())
    booked = valid.join(_bookings(spark, root, "activity_id"), "activity_id", "left")
    needs = F.explode(F.array(*[F.struct(F.lit(c).alias("need"), F.col(c).alias("serves")) for c in INDICATORS]))
    served = lambda c: F.coalesce(F.sum(F.when(F.col("n.serves"), F.col(c))), F.lit(0)).cast("long").alias(c)
    return booked.select("tourist_region", "bookings", "attendees", needs.alias("n")).groupBy(
        "tourist_region", F.col("n.need").alias("need")).agg(
        F.count(F.lit(1)).alias("activities"), F.count_if("n.serves").alias("serving"), served("bookings"), served("attendees"))


def travel_flows(spark: SparkSession, root: str) -> DataFrame:
    """Bookings and attendees from each home zip code to each activity zip code, by the newest versions of both."""
    run = StarRun.fresh(spark, root)
    for s in SNAPSHOTS:
        run.load_visitors(s)
        run.load_activities(s)
    flows = _bookings(spark, root, "visitor_id", "activity_id")
    for table, key, name in (("dim_visitor", "visitor_id", "zipcode_from"), ("dim_activity", "activity_id", "zipcode_to")):
        zips = run.newest(table, key, ["address_zipcode"]).select(key, F.col("address_zipcode").alias(name))
        flows = flows.join(zips, key, "left")
    return flows.groupBy("zipcode_from", "zipcode_to").agg(_total("bookings"), _total("attendees"))


def reservation_changes(spark: SparkSession, root: str) -> DataFrame:
    """The bookings that one snapshot holds more often than the other, and whether they were removed, late or new.

    Bookings have no id, so equal ones are counted. A late booking was made before the first snapshot was extracted,
    which lacks it.
    """
    src = Sources(spark, root)
    differences = repeat_differences(*[src.snapshot("reservation", s) for s in SNAPSHOTS])
    late = F.col("booking_time") < zoneless(LOAD_TIMES[SNAPSHOTS[0]])
    change = F.when(F.col("rows_after") < F.col("rows_before"), F.lit("removed")).when(late, F.lit("late")).otherwise(F.lit("new"))
    return differences.select("visitor_id", "activity_id", "booking_period_start", "booking_time", "attendees", "rows_before",
                              "rows_after", change.alias("change"))


def load_reservations_as_of(spark: SparkSession, root: str) -> DataFrame:
    """The reservation fact linked to the versions that were valid when each booking was made, and when its visit starts."""
    run = StarRun.fresh(spark, root)
    for s in SNAPSHOTS:
        run.load_visitors(s)
        run.load_activities(s)
    return run.load_reservations_as_of(LAST)


def opening_calendar(spark: SparkSession, root: str) -> DataFrame:
    """When each activity of the last snapshot is really open: its openings joined where they meet, day by day."""
    openings = opening_intervals(Sources(spark, root).snapshot("activity_opening_hours", LAST))
    return stretches_by_day(openings, "activity_id", "start_time", "end_time").withColumn(
        "minutes", minutes_between("opens_at", "closes_at"))


def co_booked_activities(spark: SparkSession, root: str) -> DataFrame:
    """People who booked this also booked: for each activity, the ten others that share most of its bookers.

    Registrations of one person count as one, and so do their repeated bookings. Unknown visitors and activities are left out.
    """
    src = Sources(spark, root)
    known = src.snapshot("activity", LAST).select("activity_id")
    booked = src.snapshot("reservation", LAST).select("visitor_id", "activity_id").distinct().join(known, "activity_id", "left_semi")
    people = booked.join(surviving_visitors(spark, root, LAST), "visitor_id").select("survivor", "activity_id").distinct()
    people = Warehouse(spark, scratch_folder(spark, "warehouse")).replace("activities_by_person", people)
    return most_similar(people, "survivor", "activity_id", 10).withColumnRenamed("shared", "shared_persons")
