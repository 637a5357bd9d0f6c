"""The opening calendar and the column profile against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from starloom.operators.intervals import minutes_between, stretches_by_day
from starloom.plans import profile, usage
from starloom.plans.tourism import Sources
from starloom.sources.schemas import SOURCE_SCHEMAS
from tests.conftest import data_dir, plan_of

DAY = dt.timedelta(days=1)


def plain_calendar(intervals):
    """Key, day, start, end and minutes of each stretch, from (key, start, end)."""
    pieces = defaultdict(list)
    for key, start, end in intervals:
        while end is not None and start < end:
            midnight = dt.datetime.combine(start.date(), dt.time()) + DAY
            pieces[key, start.date()].append([start, min(end, midnight)])
            start = midnight
    out = Counter()
    for (key, day), found in pieces.items():
        joined = []
        for start, end in sorted(found):
            if joined and start <= joined[-1][1]:
                joined[-1][1] = max(joined[-1][1], end)
            else:
                joined.append([start, end])
        out.update((key, day, start, end, round((end - start).total_seconds() / 60, 6)) for start, end in joined)
    return out


def rows_of(df):
    return Counter((*r[:4], round(r[4], 6)) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_opening_calendar(spark, folder):
    openings = Sources(spark, data_dir(folder)).snapshot("activity_opening_hours", 2).collect()
    intervals = [(r["activity_id"], r["start_time"], r["start_time"] + dt.timedelta(seconds=r["duration_seconds"] or 0)) for r in openings]
    assert rows_of(usage.opening_calendar(spark, data_dir(folder))) == plain_calendar(intervals)


def test_stretches_that_touch_overlap_and_pass_midnight(spark):
    at = lambda day, hour, micro=0: dt.datetime(2023, 12, 30 + day, hour, 0, 0, micro) if day < 2 else dt.datetime(2024, 1, day - 1, hour)
    rows = [(1, at(0, 9), at(0, 10)), (1, at(0, 10), at(0, 11)), (1, at(0, 10), at(0, 11)), (1, at(0, 12, 1), at(0, 13)), (1, at(0, 8), at(0, 9, 5)),
            (1, at(1, 22), at(5, 3)), (2, at(0, 9), at(1, 0)), (2, at(0, 9), None), (2, at(1, 5), at(1, 5)), (None, at(0, 1), at(0, 2))]
    got = stretches_by_day(spark.createDataFrame(rows, "k int, s timestamp_ntz, e timestamp_ntz"), "k", "s", "e")
    assert rows_of(got.withColumn("minutes", minutes_between("opens_at", "closes_at"))) == plain_calendar(rows)


def plain_text(value):
    if isinstance(value, bool):
        return str(value).lower()
    return value.strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(value, dt.datetime) else str(value)


def test_profile_of_every_column(spark):
    root = data_dir("odd")
    src = Sources(spark, root)
    tables = {name: src.all(name).collect() for name in SOURCE_SCHEMAS}
    expected = set()
    for name, rows in tables.items():
        names = SOURCE_SCHEMAS[name].fieldNames()
        for snapshot in (1, 2) if "snapshot" in names else (None,):
            here = [r for r in rows if snapshot is None or r["snapshot"] == snapshot]
            for c in names:
                if c == "snapshot":
                    continue
                values = [r[c] for r in here if r[c] is not None]
                owner = {"activity_id": "activity", "visitor_id": "visitor", "address_id": "address"}.get(c)
                known = {r[c] for r in tables[owner] if r["snapshot"] == snapshot} if owner else ()
                low, high = (plain_text(f(values)) if values else None for f in (min, max))
                expected.add((snapshot, name, c, len(here), len(here) - len(values), sum(isinstance(v, str) and not v.strip(" ") for v in values),
                              len(set(values)), low, high, sum(v not in known for v in values) if owner not in (None, name) else None))
    got = [tuple(r) for r in profile.profile_snapshots(spark, root).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_no_task_holds_the_values_of_several_columns(spark):
    rows = spark.createDataFrame([(1, "a", 3), (1, None, 3), (2, " ", None)], "snapshot int, word string, n long")
    found = profile.column_profile(rows, "snapshot")
    assert "Expand" not in plan_of(found)
    assert {tuple(r) for r in found.collect()} == {
        (1, "word", 2, 1, 0, 1, "a", "a"), (1, "n", 2, 0, 0, 1, "3", "3"),
        (2, "word", 1, 0, 1, 1, " ", " "), (2, "n", 1, 1, 0, 0, None, None)}
