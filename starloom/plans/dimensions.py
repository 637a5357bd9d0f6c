"""Dimension reports: the steps of a versioned load shown one by one, the loads, and their checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.timeparts import epoch_to_date
from starloom.operators import scd
from starloom.operators.conform import stamp_batch as stamp
from starloom.operators.keys import current_version as newest
from starloom.plans.tourism import (
    ACTIVITY_TRACKED_NAMES, ADDRESS_RENAMES, LOAD_TIMES, SNAPSHOTS, Sources, StarRun, load_dimension)
from starloom.sources.schemas import DIM_ACTIVITY, DIM_VISITOR
from starloom.sources.snapshot import read_snapshot as read_checked

TRACKED = list(ADDRESS_RENAMES.values())
PERSONAL = ["firstname", "surname", "email_address", "birthdate"]


def _candidates(spark: SparkSession, root: str) -> DataFrame:
    src = Sources(spark, root)
    batches = [stamp(src.visitors(s), ADDRESS_RENAMES, LOAD_TIMES[s]) for s in SNAPSHOTS]
    stacked = reduce(DataFrame.unionByName, batches)
    return stacked.select("visitor_id", "validity_start", *PERSONAL, *TRACKED)


def stamp_batch(spark: SparkSession, root: str) -> DataFrame:
    """Each snapshot's joined visitors renamed to warehouse columns, stamped with the load time."""
    return _candidates(spark, root)


def _kept(spark: SparkSession, root: str) -> DataFrame:
    return scd.drop_unchanged_versions(_candidates(spark, root), "visitor_id", TRACKED)


def drop_unchanged_versions(spark: SparkSession, root: str) -> DataFrame:
    """Candidate versions that differ from the previous surviving version of their visitor."""
    return _kept(spark, root).select("visitor_id", "validity_start", *TRACKED)


def delete_unchanged_versions(spark: SparkSession, root: str) -> DataFrame:
    """The candidates deleted as unchanged, removed from the candidates by their composite key."""
    candidates = _candidates(spark, root).select("visitor_id", "validity_start", *TRACKED)
    unchanged = scd.unchanged_versions(candidates, "visitor_id", TRACKED)
    _, deleted = scd.delete_matching(candidates, unchanged, ["visitor_id", "validity_start"])
    return deleted


def close_validity(spark: SparkSession, root: str) -> DataFrame:
    """Kept versions with their periods closed at the next kept start."""
    closed = scd.close_validity(_kept(spark, root), "visitor_id")
    return closed.select("visitor_id", "validity_start", "validity_end")


def flag_current(spark: SparkSession, root: str) -> DataFrame:
    """Closed versions with ``last_version`` marking each visitor's open one."""
    closed = scd.close_validity(_kept(spark, root), "visitor_id")
    return scd.flag_current(closed).select("visitor_id", "validity_start", "validity_end", "last_version")


def _visitor_dim(spark: SparkSession, root: str) -> tuple[StarRun, DataFrame]:
    run = load_dimension(spark, root, "visitor")
    return run, run.warehouse.read("dim_visitor")


def _activity_dim(spark: SparkSession, root: str, repaired: bool = False) -> tuple[StarRun, DataFrame]:
    run = load_dimension(spark, root, "activity", cleaned=repaired)
    return run, run.warehouse.read("dim_activity")


def load_visitors(spark: SparkSession, root: str) -> DataFrame:
    """The hybrid visitor dimension after loading both snapshots."""
    return _visitor_dim(spark, root)[1].select(*DIM_VISITOR.fieldNames())


def load_activities(spark: SparkSession, root: str) -> DataFrame:
    """The type 2 activity dimension after loading both snapshots."""
    return _activity_dim(spark, root)[1].select(*DIM_ACTIVITY.fieldNames())


def load_activities_repaired(spark: SparkSession, root: str) -> DataFrame:
    """The activity dimension when implied indicators are repaired before versioning."""
    return _activity_dim(spark, root, repaired=True)[1].select(*DIM_ACTIVITY.fieldNames())


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    """The six counts of each visitor load."""
    run, _ = _visitor_dim(spark, root)
    return run.load_audit("dim_visitor")


def activity_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """The six counts of each activity load."""
    run, _ = _activity_dim(spark, root)
    return run.load_audit("dim_activity")


def assign_surrogates(spark: SparkSession, root: str) -> DataFrame:
    """Every visitor version with the surrogate key its load gave it."""
    return _visitor_dim(spark, root)[1].select("visitor_id", "validity_start", "visitor_sk")


def current_version(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of every visitor and activity."""
    _, visitors = _visitor_dim(spark, root)
    _, activities = _activity_dim(spark, root)
    v = newest(visitors, "visitor_id", ["address_zipcode"]).select(
        F.lit("visitor").alias("entity"), F.col("visitor_id").alias("natural_id"), "validity_start",
        "address_zipcode", F.lit(None).cast("string").alias("activity_type"))
    a = newest(activities, "activity_id", ["address_zipcode", "activity_type"]).select(
        F.lit("activity").alias("entity"), F.col("activity_id").alias("natural_id"), "validity_start",
        "address_zipcode", "activity_type")
    return v.unionByName(a)


def activity_attribute_changes(spark: SparkSession, root: str) -> DataFrame:
    """Which attributes made each new version of an activity, with their old and new values as text."""
    _, dim = _activity_dim(spark, root)
    return scd.attribute_changes(dim, "activity_id", ACTIVITY_TRACKED_NAMES)


def scd1_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Versions of the first load with personal fields overwritten from the second snapshot."""
    run = StarRun.fresh(spark, root)
    run.load_visitors(1)
    dim = run.warehouse.read("dim_visitor").withColumn("birthdate", epoch_to_date("birthdate_time_id"))
    batch = Sources(spark, root).visitors(2).select("visitor_id", *PERSONAL)
    out = scd.scd1_overwrite(dim, batch, "visitor_id", PERSONAL)
    return out.select("visitor_id", "validity_start", *PERSONAL)


def visitors_who_moved(spark: SparkSession, root: str) -> DataFrame:
    """Every version of the visitors with more than one address version."""
    _, dim = _visitor_dim(spark, root)
    versions = F.count(F.lit(1)).over(Window.partitionBy("visitor_id"))
    return dim.withColumn("_n", versions).where(F.col("_n") > 1).select(
        "visitor_id", "validity_start", "validity_end", *TRACKED)


def history_problems(dim: DataFrame, key: str, sk: str, name: str) -> DataFrame:
    """Keys whose versions break the period rules: one row per key and problem.

    Period checks share one shuffle and sort per key; repeated surrogate keys are found by a partial
    aggregate on the surrogate and joined back.
    """
    w = Window.partitionBy(key).orderBy("validity_start")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    checked = dim.select(
        key, "validity_start", "validity_end",
        F.lead("validity_start").over(w).alias("_next"),
        F.lag("validity_start").over(w).alias("_previous"),
        F.count_if(F.col("validity_end").isNull()).over(whole).alias("_open"))
    problems = F.array(
        F.when(F.col("_open") == 0, F.lit("no open version")),
        F.when(F.col("_open") > 1, F.lit("several open versions")),
        F.when(F.col("_next").isNotNull() & ~F.col("validity_end").eqNullSafe(F.col("_next")),
               F.lit("period does not meet the next start")),
        F.when(F.col("_previous") == F.col("validity_start"), F.lit("versions share a start")),
        F.when(F.col("validity_end") <= F.col("validity_start"), F.lit("period ends before it starts")))
    periods = checked.select(F.col(key).alias("natural_id"), F.explode(problems).alias("problem"))
    repeated = dim.groupBy(sk).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(sk)
    surrogates = dim.join(repeated, sk, "left_semi").select(
        F.col(key).alias("natural_id"), F.lit("surrogate repeats").alias("problem"))
    found = periods.where(F.col("problem").isNotNull()).unionByName(surrogates)
    return found.distinct().select(F.lit(name).alias("dimension"), "natural_id", "problem")


def dimension_history_violations(spark: SparkSession, root: str) -> DataFrame:
    """Validation of both dimensions' version histories; a correct load gives no rows."""
    _, visitors = _visitor_dim(spark, root)
    _, activities = _activity_dim(spark, root)
    return history_problems(visitors, "visitor_id", "visitor_sk", "visitor").unionByName(
        history_problems(activities, "activity_id", "activity_sk", "activity"))


def visitor_snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each visitor classified as arrived, left, changed or unchanged between the snapshots."""
    fields = ["firstname", "surname", "email_address", "birthdate", "address_id",
              "zipcode", "housenumber", "municipality", "street_name"]
    src = Sources(spark, root)
    one = src.visitors(1).select("visitor_id", F.struct(*fields).alias("_a"))
    two = src.visitors(2).select("visitor_id", F.struct(*fields).alias("_b"))
    both = one.join(two, "visitor_id", "full")
    same = F.lit(True)
    for f in fields:
        same = same & F.col(f"_a.{f}").eqNullSafe(F.col(f"_b.{f}"))
    change = (F.when(F.col("_a").isNull(), F.lit("arrived")).when(F.col("_b").isNull(), F.lit("left"))
              .when(same, F.lit("unchanged")).otherwise(F.lit("changed")))
    return both.select("visitor_id", change.alias("change"))


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot 2 of the visitor table with its declared schema; bad keys are quarantined apart."""
    rows, _ = read_checked(spark, root, "visitor", 2)
    return rows


def read_snapshot_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot 2 visitor rows with a NULL or repeated key."""
    return read_checked(spark, root, "visitor", 2)[1]


def _opening_run(spark: SparkSession, root: str) -> StarRun:
    run = StarRun.fresh(spark, root)
    for s in SNAPSHOTS:
        run.load_activities(s)
        run.load_opening_hours(s)
    return run


def _links(run: StarRun) -> DataFrame:
    wh = run.warehouse
    bridge = wh.read("bridge_activity_hours")
    intervals = wh.read("dim_opening_hours")
    versions = wh.read("dim_activity").select("activity_sk", "activity_id",
                                              F.col("validity_start").alias("activity_validity_start"))
    return bridge.join(intervals, "activity_opening_hours_id", "inner").join(versions, "activity_sk", "left")


def load_opening_hours(spark: SparkSession, root: str) -> DataFrame:
    """The final opening-hour links of both loads, with each linked version and interval."""
    return _links(_opening_run(spark, root)).select(
        "activity_id", "activity_validity_start", "start_time", "end_time", "duration_in_minutes")


def replace_bridge_groups(spark: SparkSession, root: str) -> DataFrame:
    """Links per linked activity version after both loads, and the load that made them.

    Links to unknown activities have no version; no load replaces them, so that group gathers the
    links of every load and reports the latest.
    """
    links = _links(_opening_run(spark, root))
    return links.groupBy("activity_id", "activity_validity_start").agg(
        F.count(F.lit(1)).alias("links"), F.max("snapshot").alias("from_snapshot"))
