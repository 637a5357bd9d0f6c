"""The tourism warehouse: its sources, its two snapshot loads and the jobs that build the star.

Snapshot 1 was extracted at 2024-02-01 00:00:00 and snapshot 2 at 2024-03-01 00:00:00; each load stamps
its versions with that time. Jobs run per snapshot in order: activities, opening hours, visitors, then
the reservation fact, which looks up the newest version of each dimension.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.flags import present, truthy
from starloom.functions.timeparts import (
    epoch_seconds, epochs_to_time_rows, opening_intervals, unseen_epochs, zoneless)
from starloom.operators.conform import denormalize_activity, denormalize_visitor
from starloom.operators.intervals import version_at, version_history
from starloom.operators.keys import assign_surrogates, current_version, lookup_surrogates, translate_keys
from starloom.operators.matching import exclude_merged, final_targets, find_matches, survivors
from starloom.operators.quality import repair_implications, repair_log
from starloom.operators.relational import matching_rows, replace_bridge_groups
from starloom.operators.scd import scd_load
from starloom.session import scratch_folder
from starloom.sources.schemas import (
    ACTIVITY_TRACKED, DIM_ACTIVITY, DIM_VISITOR, INDICATORS, PRESENCE_FIELDS, SATELLITES)
from starloom.sources.snapshot import read_table, scan_snapshot
from starloom.sources.storage import Warehouse

LOAD_TIMES = {1: datetime(2024, 2, 1), 2: datetime(2024, 3, 1)}
SNAPSHOTS = tuple(sorted(LOAD_TIMES))

VISITOR_TRACKED = ["address_zipcode", "address_housenumber", "address_municipality", "address_street_name"]
VISITOR_OVERWRITTEN = ["firstname", "surname", "email_address", "birthdate_time_id"]
ACTIVITY_TRACKED_NAMES = [n for n, _ in ACTIVITY_TRACKED]
ADDRESS_RENAMES = {"zipcode": "address_zipcode", "housenumber": "address_housenumber",
                   "municipality": "address_municipality", "street_name": "address_street_name"}


LOAD_AUDIT = ("table_name string, snapshot int, rows_before long, inserted long, after_insert long, deleted long, "
              "final long, updated long")


class Sources:
    """Source tables under one folder, with declared schemas enforced on every scan."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def all(self, table: str) -> DataFrame:
        return read_table(self.spark, self.root, table)

    def snapshot(self, table: str, snapshot: int) -> DataFrame:
        return scan_snapshot(self.spark, self.root, table, snapshot)

    def visitors(self, snapshot: int | None = None) -> DataFrame:
        """Visitors joined to their address; both snapshots (with ``snapshot``) when none is named."""
        if snapshot is None:
            return denormalize_visitor(self.all("visitor"), self.all("address"), on=("snapshot",))
        return denormalize_visitor(self.snapshot("visitor", snapshot), self.snapshot("address", snapshot))

    def activities(self, snapshot: int | None = None, with_address: bool = False) -> DataFrame:
        """Activities joined to their five satellites (and address); all snapshots when none is named."""
        if snapshot is None:
            sats = [self.all(t) for t in SATELLITES]
            addr = self.all("address") if with_address else None
            return denormalize_activity(self.all("activity"), sats, addr, on=("snapshot",))
        sats = [self.snapshot(t, snapshot) for t in SATELLITES]
        activity = self.snapshot("activity", snapshot)
        addr = matching_rows(self.snapshot("address", snapshot), activity, "address_id") if with_address else None
        return denormalize_activity(activity, sats, addr)


def visitor_candidates(joined: DataFrame) -> DataFrame:
    """Warehouse columns of a visitor batch: personal fields, birthdate key and address fields."""
    return joined.select("visitor_id", "firstname", "surname", "email_address",
                         epoch_seconds("birthdate").alias("birthdate_time_id"),
                         *[F.col(a).alias(b) for a, b in ADDRESS_RENAMES.items()])


def activity_flags(joined: DataFrame) -> DataFrame:
    """Activity rows with presence flags and boolean indicators, before any repair."""
    cols = {
        "is_operational": F.col("operational"),
        **{f"has_{c}": present(c) for c in PRESENCE_FIELDS},
        **{c: truthy(c) for c in INDICATORS},
    }
    return joined.withColumns(cols)


def activity_candidates(flagged: DataFrame) -> DataFrame:
    """The 31 tracked activity attributes, address fields renamed."""
    renamed = flagged.withColumnsRenamed(ADDRESS_RENAMES)
    return renamed.select("activity_id", *ACTIVITY_TRACKED_NAMES)


@dataclass
class StarRun:
    """A warehouse being loaded, and what each load reported."""

    spark: SparkSession
    sources: Sources
    warehouse: Warehouse
    load_times: dict[int, datetime] = field(default_factory=lambda: dict(LOAD_TIMES))

    @classmethod
    def fresh(cls, spark: SparkSession, root: str) -> "StarRun":
        return cls(spark, Sources(spark, root), Warehouse(spark, scratch_folder(spark, "warehouse")))

    # --- time dimension ----------------------------------------------------------------------

    def add_instants(self, instants: DataFrame) -> None:
        """Append the time rows of unseen instants (column ``instant``); existing rows never change."""
        self.add_seconds(instants.where(F.col("instant").isNotNull()).select(epoch_seconds("instant").alias("epoch")))

    def add_seconds(self, epochs: DataFrame) -> None:
        """Append the time rows of unseen epoch seconds (column ``epoch``, no NULLs)."""
        dim = self.warehouse.read("dim_time")
        self.warehouse.append("dim_time", epochs_to_time_rows(unseen_epochs(epochs, dim)))

    # --- dimensions --------------------------------------------------------------------------

    def _load(self, table: str, batch: DataFrame, key: str, sk: str, tracked: list[str],
              overwrite: list[str], snapshot: int, schema, dim: DataFrame | None = None) -> DataFrame:
        """Load a written batch into a dimension as it is stored, or as ``dim`` gives it."""
        dim = self.warehouse.read(table, schema) if dim is None else dim
        columns = [f.name for f in schema.fields]
        result = scd_load(dim, batch, key, sk, tracked, overwrite, self.load_times[snapshot], columns)
        written = self.warehouse.replace(table, result.dimension)
        counts = self.spark.createDataFrame([(table, snapshot, *result.audit().values())], LOAD_AUDIT)
        if self.warehouse.exists("load_audit"):
            same = (F.col("table_name") == table) & (F.col("snapshot") == snapshot)
            counts = self.warehouse.read("load_audit").where(~same).unionByName(counts)
        self.warehouse.replace("load_audit", counts)
        return written

    def _staged(self, name: str, rows: DataFrame) -> DataFrame:
        """A batch, written before its several uses so that its joins run once."""
        return self.warehouse.replace(f"staged_{name}", rows)

    def load_audit(self, table: str) -> DataFrame:
        """The stored counts of every load of a dimension."""
        return self.warehouse.read("load_audit").where(F.col("table_name") == table).drop("table_name")

    def not_loaded(self, table: str, snapshot: int, rows: DataFrame, key: str) -> DataFrame:
        """The rows whose key has no version of this snapshot's load yet."""
        if not self.warehouse.exists(table):
            return rows
        seen = self.warehouse.read(table).where(F.col("validity_start") == zoneless(self.load_times[snapshot]))
        return rows.join(seen.select(key), key, "left_anti")

    def _keep(self, table: str, rows: DataFrame, snapshot: int) -> DataFrame:
        """Store a snapshot's rows beside those of other snapshots, in place of its own; return its rows."""
        rows = rows.withColumn("snapshot", F.lit(snapshot))
        if self.warehouse.exists(table):
            rows = self.warehouse.read(table).where(F.col("snapshot") != snapshot).unionByName(rows)
        return self.warehouse.replace(table, rows).where(F.col("snapshot") == snapshot)

    def load_visitors(self, snapshot: int, deduplicate: bool = False, window: int = 8,
                      rows: DataFrame | None = None) -> DataFrame:
        """Hybrid SCD load of one snapshot's visitors; with ``deduplicate``, losers of a match are skipped.

        ``rows`` are the snapshot's visitor rows when they arrive from elsewhere than the source folder,
        such as a stream; they are joined to the same snapshot's addresses.
        """
        if rows is None:
            joined = self.sources.visitors(snapshot)
        else:
            joined = denormalize_visitor(rows, self.sources.snapshot("address", snapshot))
        if not deduplicate:
            return self._load_visitor_batch(snapshot, joined)
        joined = self._staged("visitors", joined)
        return self.load_survivors(snapshot, joined, find_matches(joined, window=window, group=None))

    def load_survivors(self, snapshot: int, joined: DataFrame, matches: DataFrame, dim: DataFrame | None = None) -> DataFrame:
        """Load the visitors that lost none of ``matches``; store the matches, the translations and the skipped ids."""
        # the matches are written first and the survivors chosen from the written table, so the
        # pairs are scored once
        matches = self._keep("duplicates", matches, snapshot)
        reservations = self.sources.snapshot("reservation", snapshot)
        translation = survivors(matches.drop("snapshot"), reservations, group=None)
        translation = self._keep("translation_table", translation, snapshot)
        final = final_targets(translation.drop("snapshot"), group=None)
        joined, _ = exclude_merged(joined, translation.drop("snapshot"), group=None)
        self._keep("skipped_visitors", final.select(F.col("old_visitor_id").alias("visitor_id"),
                                                    F.col("final_visitor_id").alias("merged_into")), snapshot)
        return self._load_visitor_batch(snapshot, joined, dim)

    def _load_visitor_batch(self, snapshot: int, joined: DataFrame, dim: DataFrame | None = None) -> DataFrame:
        batch = self._staged("visitor_batch", visitor_candidates(joined))
        # times first: if the load breaks off between the two writes, running it again adds what is missing
        self.add_seconds(batch.select(F.col("birthdate_time_id").alias("epoch")).where(F.col("epoch").isNotNull()))
        return self._load("dim_visitor", batch, "visitor_id", "visitor_sk", VISITOR_TRACKED,
                          VISITOR_OVERWRITTEN, snapshot, DIM_VISITOR, dim)

    def load_activities(self, snapshot: int, repair: bool = False) -> DataFrame:
        """SCD2 load of one snapshot's activities; with ``repair``, implied indicators are set first."""
        flagged = activity_flags(self.sources.activities(snapshot, with_address=True))
        if repair:
            flagged = self._staged("activities", flagged)
            log = repair_log(flagged, ["activity_id"]).withColumn("snapshot", F.lit(snapshot))
            self.warehouse.append("repair_log", log)
            flagged = repair_implications(flagged)
        batch = activity_candidates(flagged)
        return self._load("dim_activity", batch if repair else self._staged("activities", batch), "activity_id", "activity_sk",
                          ACTIVITY_TRACKED_NAMES, [], snapshot, DIM_ACTIVITY)

    # --- opening hours and bridge ------------------------------------------------------------

    def load_opening_hours(self, snapshot: int) -> DataFrame:
        """New intervals for every opening row, linked to the newest version of their activity."""
        openings = opening_intervals(self.sources.snapshot("activity_opening_hours", snapshot))
        # intervals have no natural key (repeated rows are separate intervals), so they are numbered
        # densely above the stored ones
        numbered = assign_surrogates(openings, self.warehouse.read("dim_opening_hours"),
                                     "activity_opening_hours_id",
                                     ["activity_id", "start_time", "duration_seconds"])
        intervals = numbered.select("activity_opening_hours_id", "start_time_id", "end_time_id",
                                    "duration_in_minutes", "start_time", "end_time",
                                    F.lit(snapshot).alias("snapshot"))
        self.warehouse.append("dim_opening_hours", intervals)
        newest = current_version(self.warehouse.read("dim_activity"), "activity_id", ["activity_sk"])
        links = lookup_surrogates(numbered, newest, "activity_id", {"activity_sk": "activity_sk"})
        links = links.select("activity_sk", "activity_opening_hours_id")
        bridge = replace_bridge_groups(self.warehouse.read("bridge_activity_hours"), links, "activity_sk")
        bridge = self.warehouse.replace("bridge_activity_hours", bridge)
        self.add_instants(numbered.select(F.explode(F.array("start_time", "end_time")).alias("instant")))
        return bridge

    # --- reservation fact --------------------------------------------------------------------

    def reservation_rows(self, snapshot: int, remap: bool = False) -> DataFrame:
        """Booking rows of a snapshot; with ``remap``, visitor ids of merged losers point at the survivor.

        A visitor merged in an earlier snapshot, and never loaded since, keeps that survivor, or the visitor whom
        the survivor was itself merged into in this snapshot.
        """
        rows = self.sources.snapshot("reservation", snapshot)
        targets = self.merge_targets(snapshot) if remap else None
        return rows if targets is None else translate_keys(rows, targets, "visitor_id", "old_visitor_id", "merged_into")

    def merge_targets(self, snapshot: int) -> DataFrame | None:
        """``old_visitor_id, merged_into`` for every visitor whose bookings go to a survivor; None before any merge."""
        if not self.warehouse.exists("skipped_visitors"):
            return None
        skipped = self.warehouse.read("skipped_visitors").where(F.col("snapshot") <= snapshot)
        final = skipped.where(F.col("snapshot") == snapshot).drop("snapshot")
        loaded = self.warehouse.read("dim_visitor").select("visitor_id")
        earlier = (skipped.where(F.col("snapshot") < snapshot).join(loaded, "visitor_id", "left_anti")
                   .join(final.select("visitor_id"), "visitor_id", "left_anti")
                   .groupBy("visitor_id").agg(F.max_by("merged_into", "snapshot").alias("merged_into")))
        now = final.select(F.col("visitor_id").alias("merged_into"), F.col("merged_into").alias("now"))
        earlier = earlier.join(now, "merged_into", "left").select(
            "visitor_id", F.coalesce("now", "merged_into").alias("merged_into"))
        return final.unionByName(earlier).withColumnRenamed("visitor_id", "old_visitor_id")

    def newest(self, table: str, key: str, carry: list[str], attributes: str = "newest") -> DataFrame:
        """One version per key, written before it is joined.

        Adaptive execution splits the partition of a hot key only when both sides of the join are plain shuffles,
        not when one is an aggregate.
        """
        return self.warehouse.replace(f"{attributes}_{table}", current_version(
            self.warehouse.read(table), key, carry, attributes=attributes))

    def survivor_versions(self, visitor: DataFrame, targets: DataFrame) -> DataFrame:
        """``visitor`` keyed by every id that bookings may name: merged ids have their survivor's version.

        Ids are far fewer than bookings, so they are translated here and the bookings are shuffled by visitor only once.
        """
        ids = visitor.select("visitor_id").unionByName(targets.select(F.col("old_visitor_id").alias("visitor_id"))).distinct()
        final = translate_keys(ids.withColumn("_booked_as", F.col("visitor_id")), targets, "visitor_id", "old_visitor_id", "merged_into")
        found = lookup_surrogates(final, visitor, "visitor_id", {c: c for c in visitor.columns if c != "visitor_id"})
        return self.warehouse.replace("survivor_versions", found.drop("visitor_id").withColumnRenamed("_booked_as", "visitor_id"))

    def fact_rows(self, rows: DataFrame, attributes: str = "newest", targets: DataFrame | None = None) -> DataFrame:
        """Look up the visitor and activity versions of each booking and shape the fact row.

        With ``targets``, bookings of merged visitors get the version of the survivor. Activities come last: their text
        is then never shuffled with the bookings, and the facts of an activity are stored together.
        """
        activity = self.newest("dim_activity", "activity_id", ["activity_sk", "address_zipcode", "activity_type"], attributes)
        visitor = self.newest("dim_visitor", "visitor_id", ["visitor_sk", "address_zipcode"], attributes)
        if targets is not None:
            visitor = self.survivor_versions(visitor, targets)
        out = rows.select("visitor_id", "activity_id", epoch_seconds("booking_period_start").alias("booking_start_time_id"),
                          epoch_seconds("booking_time").alias("booking_time_id"), "attendees")
        out = lookup_surrogates(out, visitor, "visitor_id",
                                {"visitor_sk": "visitor_sk", "address_zipcode": "zipcode_from"}).drop("visitor_id")
        out = lookup_surrogates(out, activity, "activity_id",
                                {"activity_sk": "activity_sk", "address_zipcode": "zipcode_to",
                                 "activity_type": "activity_type"})
        return out.select("activity_sk", "visitor_sk", "booking_start_time_id", "booking_time_id",
                          "attendees", "zipcode_from", "zipcode_to", "activity_type")

    def load_reservations(self, snapshot: int, remap: bool = False, mode: str = "replace") -> DataFrame:
        """Rebuild (or, with ``mode="append"``, extend) the fact from one snapshot's bookings."""
        targets = self.merge_targets(snapshot) if remap else None
        facts = self.fact_rows(self.reservation_rows(snapshot), targets=targets)
        if mode == "append":
            facts = self.warehouse.append("fact_reservation", facts)
        else:
            facts = self.warehouse.replace("fact_reservation", facts)
        # from the written fact, so the bookings are read once
        times = facts.select(F.explode(F.array("booking_time_id", "booking_start_time_id")).alias("epoch"))
        self.add_seconds(times.where(F.col("epoch").isNotNull()))
        return facts

    def history(self, table: str, key: str, carry: list[str]) -> DataFrame:
        """All versions of each key in one row, written before they are joined, for the reason given in ``newest``."""
        return self.warehouse.replace(f"history_{table}", version_history(self.warehouse.read(table), key, carry))

    def load_reservations_as_of(self, snapshot: int) -> DataFrame:
        """Rebuild the fact that links bookings to the versions valid at their times instead of the newest ones."""
        visitors = self.history("dim_visitor", "visitor_id", ["address_zipcode"])
        activities = self.history("dim_activity", "activity_id", ["address_zipcode", "activity_type"])
        rows = self.sources.snapshot("reservation", snapshot)
        rows = rows.join(visitors, "visitor_id", "left").withColumn("_visitor", version_at("versions", "booking_time")).drop("versions")
        rows = rows.join(activities, "activity_id", "left").withColumns({
            "_activity": version_at("versions", "booking_time"), "_visit": version_at("versions", "booking_period_start")})
        return self.warehouse.replace("fact_reservation_as_of", rows.select(
            "visitor_id", "activity_id", "booking_time", "booking_period_start", "attendees",
            F.col("_visitor.start").alias("visitor_version_start"), F.col("_activity.start").alias("activity_version_start"),
            F.col("_visit.start").alias("visit_version_start"), F.col("_visitor.address_zipcode").alias("zipcode_from"),
            F.col("_activity.address_zipcode").alias("zipcode_to"), F.col("_activity.activity_type").alias("activity_type"),
            F.col("_visit.activity_type").alias("visit_activity_type")))


def load_star(run: StarRun, cleaned: bool = True) -> None:
    """Load both snapshots into the six star tables.

    ``cleaned`` repairs activity indicators, skips duplicate visitors and credits their bookings to the
    surviving visitor; otherwise the plain loads run.
    """
    for s in SNAPSHOTS:
        run.load_activities(s, repair=cleaned)
        run.load_opening_hours(s)
        run.load_visitors(s, deduplicate=cleaned)
        run.load_reservations(s, remap=cleaned)


def load_dimension(spark: SparkSession, root: str, which: str, cleaned: bool = False) -> StarRun:
    """Run only the loads of one dimension ('visitor' or 'activity') over both snapshots."""
    run = StarRun.fresh(spark, root)
    for s in SNAPSHOTS:
        if which == "visitor":
            run.load_visitors(s, deduplicate=cleaned)
        else:
            run.load_activities(s, repair=cleaned)
    return run
