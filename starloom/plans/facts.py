"""Time-dimension, booking and fact reports over both snapshots.

The reservation table is by far the largest input, and one activity holds about a tenth of its rows. No
report here groups or sorts bookings by activity alone: joins to the small dimension side leave the hot
key to adaptive execution (a broadcast when the measured side is small, a split skewed partition when
not), and aggregates combine partially inside every task before any shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.timeparts import (
    distinct_epochs, epoch_seconds, epoch_to_date, epochs_to_time_rows, instants_to_time_rows,
    opening_intervals as with_intervals, total_months)
from starloom.operators.keys import lookup_surrogates
from starloom.operators.relational import first_per_key, insert_if_absent as keyed_insert
from starloom.operators.scd import exclude_covered
from starloom.plans.tourism import SNAPSHOTS, Sources, StarRun
from starloom.sources.schemas import DIM_TIME

TIME_COLUMNS = DIM_TIME.fieldNames()
BOOKING_COLUMNS = ["visitor_id", "activity_id", "booking_time", "attendees"]


def _instants(df: DataFrame, col: str) -> DataFrame:
    return df.select(F.col(col).cast("timestamp_ntz").alias("instant"))


def time_parts(spark: SparkSession, root: str) -> DataFrame:
    """One time row per distinct second among the booking times of both snapshots."""
    rows = Sources(spark, root).all("reservation")
    return instants_to_time_rows(_instants(rows, "booking_time")).select(*TIME_COLUMNS)


def star_instants(spark: SparkSession, root: str) -> DataFrame:
    """Every instant of the five time roles of the star, both snapshots, as column ``instant``."""
    src = Sources(spark, root)
    bookings = src.all("reservation")
    openings = with_intervals(src.all("activity_opening_hours"))
    roles = [
        _instants(src.visitors(), "birthdate"),
        bookings.select(F.explode(F.array("booking_time", "booking_period_start")).alias("instant")),
        openings.select(F.explode(F.array("start_time", "end_time")).alias("instant")),
    ]
    return reduce(DataFrame.unionByName, roles)


def build_time_dimension(spark: SparkSession, root: str, existing: DataFrame | None = None) -> DataFrame:
    """The sparse time dimension of the star: ``existing`` plus one row per unseen second.

    All roles are stacked and reduced to distinct seconds in one aggregation, then inserted with the
    existing rows winning; a second without any event has no row.
    """
    existing = existing if existing is not None else spark.createDataFrame([], DIM_TIME)
    fresh = instants_to_time_rows(star_instants(spark, root))
    return keyed_insert(existing.select(*TIME_COLUMNS), fresh.select(*TIME_COLUMNS), ["epoch"])


def insert_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """Booking seconds of snapshot 1, then those of snapshot 2 inserted where the key is new."""
    src = Sources(spark, root)
    target, rows = [distinct_epochs(_instants(src.snapshot("reservation", s), "booking_time")) for s in SNAPSHOTS]
    # the parts follow from the key, so only keys are inserted
    return epochs_to_time_rows(keyed_insert(target, rows, ["epoch"])).select(*TIME_COLUMNS)


def opening_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Every opening row with its end, its length in minutes and the epoch keys of both ends."""
    rows = with_intervals(Sources(spark, root).all("activity_opening_hours"))
    return rows.select("snapshot", "activity_id", "start_time", "end_time", "duration_in_minutes",
                       "start_time_id", "end_time_id")


def age_in_months(spark: SparkSession, root: str, snapshot: int = 2) -> DataFrame:
    """Age of the visitor at each distinct booking, in whole months and as the month part of the age."""
    src = Sources(spark, root)
    born = (src.snapshot("visitor", snapshot).where(F.col("birthdate").isNotNull())
            .select("visitor_id", "birthdate").dropDuplicates(["visitor_id"]))
    bookings = src.snapshot("reservation", snapshot).select("visitor_id", "booking_time").distinct()
    months = total_months("birthdate", "booking_time")
    return bookings.join(born, "visitor_id", "inner").select(
        "visitor_id", "booking_time", months.alias("total_months"),
        (months % F.lit(12)).cast("int").alias("month_part"))


def flatten_reservation_chain(spark: SparkSession, root: str) -> DataFrame:
    """Each booking joined to its visitor, activity and both addresses within its snapshot."""
    src = Sources(spark, root)
    address = src.all("address").select("snapshot", "address_id", "zipcode")
    visitors = (src.all("visitor").select("snapshot", "visitor_id", "address_id")
                .join(address, ["snapshot", "address_id"]).select("snapshot", "visitor_id",
                                                                  F.col("zipcode").alias("zipcode_from")))
    activities = (src.all("activity").select("snapshot", "activity_id", "activity_type", "address_id")
                  .join(address, ["snapshot", "address_id"]).select(
                      "snapshot", "activity_id", "activity_type", F.col("zipcode").alias("zipcode_to")))
    rows = src.all("reservation").select("snapshot", *BOOKING_COLUMNS)
    chained = rows.join(visitors, ["snapshot", "visitor_id"]).join(activities, ["snapshot", "activity_id"])
    return chained.select("snapshot", *BOOKING_COLUMNS, "zipcode_from", "zipcode_to", "activity_type")


def first_booking_per_visitor_activity(spark: SparkSession, root: str, snapshot: int = 2) -> DataFrame:
    """The earliest booking of every visitor for every activity; ties by visit start, then attendees."""
    rows = Sources(spark, root).snapshot("reservation", snapshot).select(
        "visitor_id", "activity_id", "booking_time", "booking_period_start", "attendees")
    order = [F.col("booking_time"), F.col("booking_period_start"), F.col("attendees").isNull(),
             F.col("attendees")]
    first = first_per_key(rows, ["visitor_id", "activity_id"], order)
    return first.select("visitor_id", "activity_id", "booking_time", "booking_period_start", "attendees")


# --- reports over loaded dimensions ---------------------------------------------------------------

def _dimensions(spark: SparkSession, root: str, cleaned: bool = False) -> StarRun:
    """Both dimensions loaded from both snapshots, plain or cleaned."""
    run = StarRun.fresh(spark, root)
    for s in SNAPSHOTS:
        run.load_activities(s, repair=cleaned)
        run.load_visitors(s, deduplicate=cleaned)
    return run


def lookup_current_surrogates(spark: SparkSession, root: str, snapshot: int = 2) -> DataFrame:
    """Snapshot bookings with the newest activity version's start, zip code and type."""
    run = StarRun.fresh(spark, root)
    for s in SNAPSHOTS:
        run.load_activities(s)
    newest = run.newest("dim_activity", "activity_id", ["address_zipcode", "activity_type"])
    rows = Sources(spark, root).snapshot("reservation", snapshot).select(*BOOKING_COLUMNS)
    out = lookup_surrogates(rows, newest, "activity_id",
                            {"validity_start": "activity_validity_start", "address_zipcode": "zipcode_to",
                             "activity_type": "activity_type"})
    return out.select(*BOOKING_COLUMNS, "activity_validity_start", "zipcode_to", "activity_type")


def exclude_covered_bookings(spark: SparkSession, root: str, snapshot: int = 2) -> DataFrame:
    """Bookings whose time lies in no closed validity period of their visitor."""
    run = StarRun.fresh(spark, root)
    for s in SNAPSHOTS:
        run.load_visitors(s)
    rows = Sources(spark, root).snapshot("reservation", snapshot).select(*BOOKING_COLUMNS)
    return exclude_covered(rows, run.warehouse.read("dim_visitor"), "visitor_id", "booking_time")


def unlinked_reservations(spark: SparkSession, root: str, snapshot: int = 2) -> DataFrame:
    """Bookings that the fact load cannot link to a visitor, an activity or either."""
    run = _dimensions(spark, root)
    rows = Sources(spark, root).snapshot("reservation", snapshot).select(*BOOKING_COLUMNS)
    visitors = run.newest("dim_visitor", "visitor_id", []).select("visitor_id")
    activities = run.newest("dim_activity", "activity_id", []).select("activity_id")
    flagged = (rows.join(visitors.withColumn("_v", F.lit(True)), "visitor_id", "left")
               .join(activities.withColumn("_a", F.lit(True)), "activity_id", "left"))
    missing = (F.when(F.col("_v").isNull() & F.col("_a").isNull(), F.lit("both"))
               .when(F.col("_v").isNull(), F.lit("visitor"))
               .when(F.col("_a").isNull(), F.lit("activity")))
    return flagged.select(*BOOKING_COLUMNS, missing.alias("missing")).where(F.col("missing").isNotNull())


def _fact_load(spark: SparkSession, root: str, cleaned: bool, remap: bool) -> tuple[StarRun, DataFrame]:
    run = StarRun.fresh(spark, root)
    for s in SNAPSHOTS:
        run.load_activities(s, repair=cleaned)
        run.load_visitors(s, deduplicate=cleaned)
        facts = run.load_reservations(s, remap=remap)
    return run, facts


def load_reservations(spark: SparkSession, root: str) -> DataFrame:
    """The reservation fact after both dimensions are loaded from both snapshots."""
    return _fact_load(spark, root, cleaned=False, remap=False)[1]


def load_reservations_remapped(spark: SparkSession, root: str) -> DataFrame:
    """The fact over the cleaned dimensions, with bookings of merged visitors credited to the survivor."""
    return _fact_load(spark, root, cleaned=True, remap=True)[1]


def remap_conservation(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows and attendees before and after crediting merged visitors, and facts left on losers."""
    run = _dimensions(spark, root, cleaned=True)
    last = SNAPSHOTS[-1]
    before = run.fact_rows(run.reservation_rows(last, remap=False))
    remapped_rows = run.reservation_rows(last, remap=True)
    after = run.fact_rows(remapped_rows)
    losers = (run.warehouse.read("translation_table").where(F.col("snapshot") == last)
              .select(F.col("old_visitor_id").alias("visitor_id")).distinct())
    on_losers = remapped_rows.join(losers, "visitor_id", "left_semi")

    stacked = (before.select(F.lit("before").alias("_side"), "attendees")
               .unionByName(after.select(F.lit("after").alias("_side"), "attendees"))
               .unionByName(on_losers.select(F.lit("loser").alias("_side"), "attendees")))

    def side(name: str):
        return F.col("_side") == F.lit(name)

    def attendees(name: str):
        return F.coalesce(F.sum(F.when(side(name), F.col("attendees"))), F.lit(0)).cast("long")

    return stacked.agg(F.count_if(side("before")).alias("rows_before"),
                       F.count_if(side("after")).alias("rows_after"),
                       attendees("before").alias("attendees_before"),
                       attendees("after").alias("attendees_after"),
                       F.count_if(side("loser")).alias("facts_on_losers"))


def attendees_by_type_region_month(spark: SparkSession, root: str) -> DataFrame:
    """Attendees and bookings per activity type, tourist region and booking month over the cleaned star.

    Facts are summed per activity version and month before they meet the regions. The facts of an activity are stored
    together, so each task sums most of them before anything is shuffled, whatever the skew of the bookings.
    """
    run, facts = _fact_load(spark, root, cleaned=True, remap=True)
    regions = run.warehouse.read("dim_activity").select("activity_sk", "tourist_region")
    month = F.trunc(epoch_to_date("booking_time_id"), "month")
    monthly = facts.groupBy("activity_sk", "activity_type", month.alias("month")).agg(
        F.sum("attendees").alias("attendees"), F.count(F.lit(1)).alias("bookings"))
    return monthly.join(regions, "activity_sk", "left").groupBy("activity_type", "tourist_region", "month").agg(
        F.coalesce(F.sum("attendees"), F.lit(0)).cast("long").alias("attendees"), F.sum("bookings").alias("bookings"))
