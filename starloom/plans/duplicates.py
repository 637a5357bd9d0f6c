"""Duplicate-visitor reports over both snapshots: positions, pairs, scores, matches and survivors.

Visitors are matched within their own snapshot only. Every report starts from the visitors joined to
their address, numbered 1..N per snapshot by birthdate, e-mail and id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import matching as M
from starloom.plans.tourism import Sources, StarRun
from starloom.sources.storage import Warehouse
from starloom.session import scratch_folder

IDS = ["snapshot", "visitor_id_1", "visitor_id_2"]


def _visitors(spark: SparkSession, root: str) -> DataFrame:
    return Sources(spark, root).visitors().select("snapshot", "visitor_id", *M.MATCH_FIELDS)


def _pairs(spark: SparkSession, root: str, window: int = 8) -> DataFrame:
    positioned = M.sorted_positions(_visitors(spark, root))
    return M.neighbour_pairs(positioned, window, M.MATCH_FIELDS)


def _matches(spark: SparkSession, root: str, window: int = 8) -> DataFrame:
    return M.find_matches(_visitors(spark, root), window=window)


def global_position(spark: SparkSession, root: str) -> DataFrame:
    """Every joined visitor with its position 1..N in its snapshot."""
    return M.sorted_positions(_visitors(spark, root)).select("snapshot", "visitor_id", "position")


def neighbour_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Candidate pairs within window 8, with both ids and positions."""
    return _pairs(spark, root).select(*IDS, "position_1", "position_2")


def phonetic_scores(spark: SparkSession, root: str) -> DataFrame:
    """First-name Soundex score of every candidate pair."""
    return M.phonetic_scores(_pairs(spark, root)).select(*IDS, "score_firstname")


def edit_scores(spark: SparkSession, root: str) -> DataFrame:
    """Edit-distance scores of five fields for every candidate pair."""
    return M.edit_scores(_pairs(spark, root)).select(*IDS, *[f"score_{f}" for f in M.EDIT_FIELDS])


def owa_scores(spark: SparkSession, root: str) -> DataFrame:
    """Combined score of every candidate pair."""
    return M.owa_scores(_pairs(spark, root)).select(*IDS, "owa_score")


MATCH_COLUMNS = IDS + [f"{f}_{s}" for f in M.MATCH_FIELDS for s in ("1", "2")] + ["owa_score"]


def match_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Matching pairs within window 8, both sides' fields as stored."""
    return _matches(spark, root).select(*MATCH_COLUMNS)


def find_duplicate_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate report within window 7, weakest match first per snapshot."""
    ranked = M.order_matches(_matches(spark, root, window=7), by="score", name="match_rank")
    return ranked.select(*MATCH_COLUMNS, "match_rank")


def order_matches(spark: SparkSession, root: str) -> DataFrame:
    """Matches within window 8 ranked by score and by ids."""
    matches = _matches(spark, root).select(*IDS, "owa_score")
    ranked = M.order_matches(M.order_matches(matches, by="score"), by="id")
    return ranked.select(*IDS, "owa_score", "score_rank", "id_rank")


def _with_last(spark: SparkSession, root: str) -> DataFrame:
    reservations = Sources(spark, root).all("reservation")
    return M.latest_event_per_pair(_matches(spark, root), reservations, "visitor_id", "booking_time",
                                   on=("snapshot",))


def latest_booking_per_pair(spark: SparkSession, root: str) -> DataFrame:
    """Each match with the last booking time of each side."""
    return _with_last(spark, root).select(*IDS, F.col("_last_1").alias("last_booking_1"),
                                          F.col("_last_2").alias("last_booking_2"))


def survivor_tables(spark: SparkSession, root: str, warehouse: Warehouse | None = None
                    ) -> tuple[DataFrame, DataFrame]:
    """Write the matches and the translation table of both snapshots; return both, read back."""
    warehouse = warehouse or Warehouse(spark, scratch_folder(spark, "warehouse"))
    with_last = _with_last(spark, root)
    translation = M.pick_survivors(with_last)
    duplicates = warehouse.replace("duplicates", with_last.select(*MATCH_COLUMNS))
    translation = warehouse.replace("translation_table", translation)
    return duplicates, translation


def pick_survivors(spark: SparkSession, root: str) -> DataFrame:
    """Loser and winner of each match; the visitor who booked last survives."""
    return survivor_tables(spark, root)[1]


def exclude_merged_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Every joined visitor, with whether it lost a match in its snapshot."""
    translation = survivor_tables(spark, root)[1]
    rows = _visitors(spark, root).select("snapshot", "visitor_id")
    return M.mark_merged(rows, translation).select("snapshot", "visitor_id", "skipped")


def skipped_visitors(spark: SparkSession, root: str) -> DataFrame:
    """The visitors that each deduplicated load skipped, with the visitor they were merged into."""
    run = StarRun.fresh(spark, root)
    for s in (1, 2):
        run.load_visitors(s, deduplicate=True)
    return run.warehouse.read("skipped_visitors").select("snapshot", "visitor_id", "merged_into")


def remap_visitor_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every losing id's final surviving id, per snapshot."""
    translation = survivor_tables(spark, root)[1]
    return M.final_targets(translation).select("snapshot", "old_visitor_id", "final_visitor_id")


def load_visitors_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """The visitor dimension after deduplicated loads of both snapshots."""
    run = StarRun.fresh(spark, root)
    for s in (1, 2):
        run.load_visitors(s, deduplicate=True)
    return run.warehouse.read("dim_visitor")


def surviving_visitors(spark: SparkSession, root: str, snapshot: int = 2) -> DataFrame:
    """``visitor_id, survivor`` for every visitor of a snapshot: whom it was merged into, or itself.

    Visitors without an address are never matched and stand for themselves.
    """
    src = Sources(spark, root)
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    matches = M.find_matches(src.visitors(snapshot), group=None)
    translation = warehouse.replace("translation_table", M.survivors(matches, src.snapshot("reservation", snapshot), group=None))
    final = M.final_targets(translation, group=None).withColumnRenamed("old_visitor_id", "visitor_id")
    visitors = src.snapshot("visitor", snapshot).select("visitor_id").distinct().join(final, "visitor_id", "left")
    return visitors.select("visitor_id", F.coalesce("final_visitor_id", "visitor_id").alias("survivor"))


def merged_visitor_profiles(spark: SparkSession, root: str, snapshot: int = 2) -> DataFrame:
    """One row per real person: how many registrations they have, and the bookings of all of them together.

    Bookings are summed per registration before they meet the merges, so none is counted twice.
    """
    bookings = Sources(spark, root).snapshot("reservation", snapshot).groupBy("visitor_id").agg(
        F.count(F.lit(1)).alias("bookings"), F.sum("attendees").alias("attendees"),
        F.min("booking_time").alias("first_booking"), F.max("booking_time").alias("last_booking"))
    people = surviving_visitors(spark, root, snapshot).join(bookings, "visitor_id", "left")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
    return people.groupBy(F.col("survivor").alias("visitor_id")).agg(
        F.count(F.lit(1)).alias("registrations"), total("bookings"), total("attendees"),
        F.min("first_booking").alias("first_booking"), F.max("last_booking").alias("last_booking"))
