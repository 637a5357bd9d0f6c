"""Reports on how the star is used, each against plain Python over the loaded tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from starloom.operators import relational
from starloom.operators.intervals import totals_within, version_at, version_history
from starloom.operators.scd import attribute_changes
from starloom.plans import dimensions, duplicates, usage
from starloom.plans.tourism import ACTIVITY_TRACKED_NAMES, StarRun, Sources
from starloom.sources.schemas import INDICATORS
from tests.conftest import data_dir, plan_of

BOTH = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


def bookings(spark, folder, snapshot=2):
    return Sources(spark, data_dir(folder)).snapshot("reservation", snapshot).collect()


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


def newest(versions, key):
    return {r[key]: r for r in sorted(versions, key=lambda r: r["validity_start"])}


def tally(rows, key):
    """Bookings and attendees per key."""
    out = defaultdict(lambda: [0, 0])
    for r in rows:
        for k in key(r):
            out[k][0] += 1
            out[k][1] += r["attendees"] or 0
    return out


@BOTH
def test_opening_attendance(spark, folder):
    root = data_dir(folder)
    got = rows_of(usage.opening_attendance(spark, root))
    current = newest(dimensions.load_activities(spark, root).collect(), "activity_id")
    openings = defaultdict(set)
    for r in dimensions.load_opening_hours(spark, root).collect():
        if r["activity_id"] is not None and r["activity_validity_start"] == current[r["activity_id"]]["validity_start"]:
            openings[r["activity_id"]].add((r["start_time"], r["end_time"]))
    visits = tally(bookings(spark, folder), lambda r: [(r["activity_id"], s, e) for s, e in openings[r["activity_id"]]
                                                       if e is not None and s <= r["booking_period_start"] < e])
    assert got == Counter((a, s, e, *visits[a, s, e]) for a in openings for s, e in openings[a])


def test_totals_within_intervals_of_any_length(spark):
    rng = random.Random(4)
    start = dt.datetime(1969, 12, 30)
    moment = lambda: start + dt.timedelta(seconds=rng.randrange(400_000), microseconds=rng.randrange(3))
    intervals = {(k, s, s + dt.timedelta(seconds=rng.choice([-5, 0, 1, 60, 3600, 90_000, 10 ** 7, 4 * 10 ** 9])))
                 for k in (1, 2, None) for s in (moment() for _ in range(60))}
    intervals |= {(1, start, None), (3, start, start + dt.timedelta(days=1))}
    events = [(rng.choice([1, 1, 1, 2, None]), moment(), rng.choice([1, 2, -3, None])) for _ in range(300)]
    events += [(k, s, 1) for k, s, _ in intervals] + [(k, e, 1) for k, _, e in intervals]
    got = totals_within(spark.createDataFrame(list(intervals), "k int, s timestamp_ntz, e timestamp_ntz"),
                        spark.createDataFrame(events, "k int, at timestamp_ntz, n int"), "k", "s", "e", "at", ["n"])
    inside = lambda k, s, e: [n or 0 for key, at, n in events if k is not None and key == k and None not in (e, at) and s <= at < e]
    assert rows_of(got) == Counter((k, s, e, sum(inside(k, s, e))) for k, s, e in intervals)


@BOTH
def test_activity_attribute_changes(spark, folder):
    def text(value):
        if isinstance(value, bool):
            return str(value).lower()
        return value.strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(value, dt.datetime) else None if value is None else str(value)

    versions = defaultdict(list)
    for r in sorted(dimensions.load_activities(spark, data_dir(folder)).collect(), key=lambda r: r["validity_start"]):
        versions[r["activity_id"]].append(r)
    expected = Counter((key, new["validity_start"], c, text(old[c]), text(new[c])) for key, rows in versions.items()
                       for old, new in zip(rows, rows[1:]) for c in ACTIVITY_TRACKED_NAMES if old[c] != new[c])
    got = rows_of(dimensions.activity_attribute_changes(spark, data_dir(folder)))
    assert got == expected
    changed = {(key, at) for key, at, *_ in got}
    assert len(changed) == sum(len(rows) - 1 for rows in versions.values())


def test_attribute_changes_compare_values_as_stored(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    rows = [(1, day(1), None, "a", day(1), True), (1, day(2), 3, "a ", dt.datetime(2024, 1, 1, 0, 0, 0, 120), True),
            (1, day(3), 3, "", None, False), (1, day(4), 3, None, None, False), (2, day(1), 1, "x", None, None)]
    dim = spark.createDataFrame(rows, "k int, validity_start timestamp_ntz, n int, s string, t timestamp_ntz, b boolean")
    assert sorted(map(tuple, attribute_changes(dim, "k", ["n", "s", "t", "b"]).drop("k").collect()), key=lambda r: r[:2]) == [
        (day(2), "n", None, "3"), (day(2), "s", "a", "a "),
        (day(2), "t", "2024-01-01 00:00:00.000000", "2024-01-01 00:00:00.000120"), (day(3), "b", "true", "false"),
        (day(3), "s", "a ", ""), (day(3), "t", "2024-01-01 00:00:00.000120", None), (day(4), "s", "", None)]


@BOTH
def test_merged_visitor_profiles(spark, folder):
    root = data_dir(folder)
    final = {r["old_visitor_id"]: r["final_visitor_id"] for r in duplicates.remap_visitor_keys(spark, root).collect() if r["snapshot"] == 2}
    visitors = {r["visitor_id"] for r in Sources(spark, root).snapshot("visitor", 2).collect()}
    registrations = Counter(final.get(v, v) for v in visitors)
    booked = defaultdict(list)
    for r in bookings(spark, folder):
        if r["visitor_id"] in visitors:
            booked[final.get(r["visitor_id"], r["visitor_id"])].append(r)
    expected = Counter()
    for v, n in registrations.items():
        times = [r["booking_time"] for r in booked[v]]
        expected[v, n, len(times), sum(r["attendees"] or 0 for r in booked[v]), min(times, default=None), max(times, default=None)] += 1
    assert rows_of(duplicates.merged_visitor_profiles(spark, root)) == expected
    assert sum(registrations.values()) == len(visitors) and max(registrations.values()) > 1


@BOTH
def test_reservation_changes_turn_one_snapshot_into_the_other(spark, folder):
    before, after = (Counter(map(tuple, bookings(spark, folder, s))) for s in (1, 2))
    changes = usage.reservation_changes(spark, data_dir(folder)).collect()
    for *booking, rows_before, rows_after, change in changes:
        booking = tuple(booking)
        assert (before[booking], after[booking]) == (rows_before, rows_after) and rows_before != rows_after
        late = booking[3] < dt.datetime(2024, 2, 1)
        assert change == ("removed" if rows_after < rows_before else "late" if late else "new")
        before[booking] += rows_after - rows_before
    assert +before == after


@BOTH
def test_accessibility_by_region(spark, folder):
    root = data_dir(folder)
    current = [r for r in dimensions.load_activities_repaired(spark, root).collect() if r["validity_end"] is None]
    visits = tally(bookings(spark, folder), lambda r: [r["activity_id"]])
    expected = Counter()
    for region in {r["tourist_region"] for r in current}:
        here = [r for r in current if r["tourist_region"] == region]
        for need in INDICATORS:
            serving = [visits[r["activity_id"]] for r in here if r[need]]
            expected[region, need, len(here), len(serving), sum(n for n, _ in serving), sum(a for _, a in serving)] += 1
    assert rows_of(usage.accessibility_by_region(spark, root)) == expected


@BOTH
def test_travel_flows(spark, folder):
    root = data_dir(folder)
    home = newest(dimensions.load_visitors(spark, root).collect(), "visitor_id")
    place = newest(dimensions.load_activities(spark, root).collect(), "activity_id")
    zipcode = lambda versions, key: versions[key]["address_zipcode"] if key in versions else None
    flows = tally(bookings(spark, folder), lambda r: [(zipcode(home, r["visitor_id"]), zipcode(place, r["activity_id"]))])
    assert rows_of(usage.travel_flows(spark, root)) == Counter((*zips, *totals) for zips, totals in flows.items())


def plain_version(versions, at):
    """The version that holds at an instant, or None."""
    for v in versions:
        if v["validity_start"] <= at and (v["validity_end"] is None or at < v["validity_end"]):
            return v
    return versions[0] if versions and at < versions[0]["validity_start"] else None


@BOTH
def test_load_reservations_as_of(spark, folder):
    root = data_dir(folder)
    run = StarRun.fresh(spark, root)
    for s in (1, 2):
        run.load_visitors(s)
        run.load_activities(s)
    history = {}
    for table, key in (("dim_visitor", "visitor_id"), ("dim_activity", "activity_id")):
        history[key] = defaultdict(list)
        for r in sorted(run.warehouse.read(table).collect(), key=lambda r: r["validity_start"]):
            history[key][r[key]].append(r)
    pick = lambda version, column: None if version is None else version[column]
    expected = Counter()
    for r in bookings(spark, folder):
        visitor = plain_version(history["visitor_id"][r["visitor_id"]], r["booking_time"])
        activity, visit = (plain_version(history["activity_id"][r["activity_id"]], r[c]) for c in ("booking_time", "booking_period_start"))
        expected[r["visitor_id"], r["activity_id"], r["booking_time"], r["booking_period_start"], r["attendees"],
                 pick(visitor, "validity_start"), pick(activity, "validity_start"), pick(visit, "validity_start"),
                 pick(visitor, "address_zipcode"), pick(activity, "address_zipcode"), pick(activity, "activity_type"),
                 pick(visit, "activity_type")] += 1
    facts = run.load_reservations_as_of(2)
    assert rows_of(facts) == expected
    assert rows_of(run.warehouse.read("fact_reservation_as_of")) == expected


def test_version_at_every_instant(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    periods = [(1, day(3), day(5)), (1, day(5), day(7)), (1, day(9), None), (2, day(3), day(4))]
    history = version_history(spark.createDataFrame(periods, "k int, validity_start timestamp_ntz, validity_end timestamp_ntz"), "k", [])
    at = spark.createDataFrame([(k, day(n)) for k in (1, 2, 3) for n in range(1, 12)], "k int, at timestamp_ntz")
    got = {(r[0], r[1]): r[2] for r in at.join(history, "k", "left").select("k", "at", version_at("versions", "at")["start"]).collect()}
    for k in (1, 2, 3):
        versions = [{"validity_start": s, "validity_end": e} for key, s, e in periods if key == k]
        for n in range(1, 12):
            found = plain_version(versions, day(n))
            assert got[k, day(n)] == (found and found["validity_start"])


@BOTH
def test_co_booked_activities(spark, folder):
    root = data_dir(folder)
    person = {r["visitor_id"]: r["survivor"] for r in duplicates.surviving_visitors(spark, root).collect()}
    known = {r["activity_id"] for r in Sources(spark, root).snapshot("activity", 2).collect()}
    bookers = defaultdict(set)
    for r in bookings(spark, folder):
        if r["visitor_id"] in person and r["activity_id"] in known:
            bookers[r["activity_id"]].add(person[r["visitor_id"]])
    expected = Counter()
    for a, mine in bookers.items():
        others = [(-len(mine & b) / len(mine | b), other, len(mine & b)) for other, b in bookers.items() if other != a and mine & b]
        expected.update((a, rank, other, shared, -value) for rank, (value, other, shared) in enumerate(sorted(others)[:10], 1))
    assert rows_of(usage.co_booked_activities(spark, root)) == expected


def test_tasks_are_counted_by_the_pairs_they_make(spark, monkeypatch):
    pairs = spark.createDataFrame([(m, i) for m in range(6) for i in range(m)], "member long, item long").localCheckpoint()
    whole = {tuple(r) for r in relational.most_similar(pairs, "member", "item", 3).collect()}
    monkeypatch.setattr(relational, "PAIRS_PER_TASK", 2)
    spread = relational.most_similar(pairs, "member", "item", 3)
    assert "REPARTITION_BY_NUM" in plan_of(spread) and ", 11)" in plan_of(spread)  # 20 pairs, two a task
    assert whole and {tuple(r) for r in spread.collect()} == whole
