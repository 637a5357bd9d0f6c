"""Operators on small hand-built frames: NULLs, ties, boundaries and the laws the loads rely on.

Every name, address, URL and date below is made up for these tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.functions import similarity as S
from starloom.functions.timeparts import instants_to_time_rows, opening_intervals, time_parts, total_months, unseen_epochs
from starloom.operators import keys as K
from starloom.operators import matching as M
from starloom.operators import quality as Q
from starloom.operators import relational
from starloom.operators.relational import first_per_key, insert_if_absent, replace_bridge_groups
from starloom.operators.scd import close_validity, drop_unchanged_versions, exclude_covered, scd_load
from starloom.plans import facts
from tests.conftest import data_dir, plan_of

T1, T2, T3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)


@pytest.mark.parametrize("scores, total", [
    ([10, 10, 10, 10, 10, 10], 466560),
    ([10, 10, 10, 10, 10, 9], 435529),
    ([10, 10, 10, 10, 10, 0], 156250),
    ([10, 10, 10, 0, 0, 0], 7290),
    ([10, 10, 9, 0, 0, 0], 6625),
    ([1, 1, 1, 1, 1, 0], 15625),
    ([1, 1, 1, 1, 0, 0], 4096),
    ([0, 10, 0, 10, 0, 10], 7290),
])
def test_owa_sum(spark, scores, total):
    df = spark.createDataFrame([tuple(scores)], [f"s{i}" for i in range(6)])
    assert df.select(S.owa_sum_by_levels([F.col(f"s{i}") for i in range(6)], S.SCORE_LEVELS)).first()[0] == total


def test_edit_tenths_with_nulls_and_bound(spark):
    rows = [("abc", "abc", 10), ("abc", "abd", 9), ("abc", "xbd", 4), ("abc", "xyz", 1), ("abcd", "wxyz", 0),
            ("ABC", "abc", 10), ("", "", 10), (None, "abc", 0), (None, None, 0), ("é", "É", 10)]
    df = spark.createDataFrame(rows, "a string, b string, want int")
    got = df.select(S.edit_tenths("a", "b").alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_phonetic_tenths(spark):
    rows = [("Robert", "Rupert", 10), ("JAN", "jan", 10), ("Ömer", "Ömer", 10), ("Ömer", "Omer", 0),
            (None, "Jan", 0), ("", "", 10), ("Pieter", "Peter", 10), ("Sofie", "Marie", 0)]
    df = spark.createDataFrame(rows, "a string, b string, want int")
    got = df.select(S.phonetic_tenths("a", "b").alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]


@pytest.mark.parametrize("window, pairs", [(7, 39), (8, 42), (2, 9), (20, 45)])
def test_neighbour_pair_count(spark, window, pairs):
    df = spark.createDataFrame([(i, i) for i in range(1, 11)], "visitor_id long, position long")
    out = M.neighbour_pairs(df, window, group=None, bucket_rows=3)
    got = {(r.position_1, r.position_2) for r in out.collect()}
    assert len(got) == pairs == out.count()
    assert all(0 < b - a < window for a, b in got)


def test_global_position_ignores_partitioning_and_hot_keys(spark):
    rows = [(i % 2, i, dt.date(1900, 1, 1) if i % 3 else dt.date(1980, 1, i % 28 + 1),
             None if i % 7 == 0 else f"m{i % 11}@x") for i in range(500)]
    df = spark.createDataFrame(rows, "snapshot int, visitor_id long, birthdate date, email_address string")
    a = {(r.snapshot, r.visitor_id): r.position for r in M.sorted_positions(df.repartition(7)).collect()}
    b = {(r.snapshot, r.visitor_id): r.position
         for r in K.number_rows(df.repartition(3), M.visitor_order(), group="snapshot", partitions=5).collect()}
    assert a == b
    for snap in (0, 1):
        group = sorted((r for r in rows if r[0] == snap),
                       key=lambda r: (r[2], r[3] is None, r[3] or "", r[1]))
        assert [a[(snap, r[1])] for r in group] == list(range(1, len(group) + 1))


def test_pick_survivors_rules(spark):
    pairs = spark.createDataFrame([
        (1, 2, 1, 2, T2, T1),      # side 1 booked later: side 1 wins
        (3, 4, 3, 4, T1, None),    # only side 1 booked: side 1 wins
        (5, 6, 5, 6, T1, T1),      # tie: side 2 wins
        (7, 8, 7, 8, None, None),  # neither booked: side 2 wins
        (9, 10, 9, 10, T1, T2),    # side 2 booked later
    ], "visitor_id_1 long, visitor_id_2 long, position_1 long, position_2 long, _last_1 timestamp_ntz, "
       "_last_2 timestamp_ntz")
    got = {(r.old_visitor_id, r.new_visitor_id) for r in M.pick_survivors(pairs, group=None).collect()}
    assert got == {(2, 1), (4, 3), (5, 6), (7, 8), (9, 10)}


def test_remap_follows_chains_and_best_winner(spark):
    translation = spark.createDataFrame([
        (1, 2, T1, 10), (2, 3, T2, 20),        # 1 -> 2 -> 3
        (5, 6, T1, 60), (5, 7, T2, 70),        # 5 loses to 6 and 7; 7 booked last
    ], "old_visitor_id long, new_visitor_id long, new_last_booking timestamp_ntz, new_position long")
    final = {r.old_visitor_id: r.final_visitor_id for r in
             K.remap_keys(K.best_target(translation)).collect()}
    assert final == {1: 3, 2: 3, 5: 7}


def test_time_parts_floor_before_1970(spark):
    df = spark.createDataFrame([(dt.datetime(1969, 12, 31, 23, 59, 59, 500000),),
                                (dt.datetime(2024, 2, 29, 13, 5, 7, 999999),)], "t timestamp_ntz")
    rows = time_parts(df, "t").orderBy("t").collect()
    assert (rows[0].epoch, rows[0].year, rows[0].second) == (-1, 1969, 59)
    assert rows[1].epoch == int(dt.datetime(2024, 2, 29, 13, 5, 7, tzinfo=dt.timezone.utc).timestamp())
    assert (rows[1].month, rows[1].day, rows[1].hour, rows[1].minute) == (2, 29, 13, 5)


def test_opening_interval_across_year_end(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 12, 31, 23, 0), 90 * 60 + 30), (T1, None), (T1, -60)],
                               "start_time timestamp_ntz, duration_seconds long")
    rows = opening_intervals(df).collect()
    assert rows[0].end_time == dt.datetime(2025, 1, 1, 0, 30, 30) and rows[0].duration_in_minutes == 90.5
    assert rows[1].end_time is None and rows[1].duration_in_minutes is None
    assert rows[2].end_time == T1 - dt.timedelta(minutes=1) and rows[2].duration_in_minutes == -1.0


def test_total_months(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, 31), dt.datetime(2021, 3, 30)),
                                (dt.date(2020, 1, 31), dt.datetime(2020, 2, 29, 23, 59)),
                                (dt.date(2000, 5, 15), dt.datetime(2024, 5, 15))], "b date, t timestamp_ntz")
    assert [r.m for r in df.select(total_months("b", "t").alias("m")).collect()] == [13, 0, 288]


def _versions(spark, rows):
    return spark.createDataFrame(rows, "k long, validity_start timestamp_ntz, a string, b int")


def test_drop_unchanged_keeps_a_b_a_and_first_all_null(spark):
    df = _versions(spark, [(1, T1, "A", 1), (1, T2, "B", 1), (1, T3, "A", 1),
                           (2, T1, "A", None), (2, T2, "A", None),
                           (3, T1, None, None), (3, T2, None, None)])
    kept = close_validity(drop_unchanged_versions(df, "k", ["a", "b"]), "k")
    got = sorted((r.k, r.validity_start, r.validity_end) for r in kept.collect())
    assert got == [(1, T1, T2), (1, T2, T3), (1, T3, None), (2, T1, None), (3, T1, None)]


def _load(spark, dim, rows, when):
    batch = spark.createDataFrame(rows, "k long, a string, name string")
    cols = ["sk", "k", "validity_start", "validity_end", "a", "name"]
    return scd_load(dim, batch, "k", "sk", ["a"], ["name"], when, cols)


def test_scd_load_versions_overwrites_and_audits(spark):
    empty = spark.createDataFrame([], "sk long, k long, validity_start timestamp_ntz, "
                                      "validity_end timestamp_ntz, a string, name string")
    first = _load(spark, empty, [(1, "A", "x"), (2, "B", "y"), (3, None, "z")], T1)
    dim1 = first.dimension.checkpoint()
    second = _load(spark, dim1, [(1, "A", None), (2, "C", "y2"), (4, "D", "w")], T2)
    dim2 = {(r.k, r.validity_start): r for r in second.dimension.collect()}
    assert set(dim2) == {(1, T1), (2, T1), (2, T2), (3, T1), (4, T2)}
    assert dim2[(1, T1)].name is None                       # a NULL overwrites
    assert dim2[(2, T1)].name == dim2[(2, T2)].name == "y2"
    assert dim2[(2, T1)].validity_end == T2 and dim2[(2, T2)].validity_end is None
    assert dim2[(3, T1)].validity_end is None and dim2[(3, T1)].name == "z"   # absent later: stays open
    first_keys = {(r.k, r.validity_start): r.sk for r in dim1.collect()}
    assert all(dim2[k].sk == sk for k, sk in first_keys.items())
    assert min(dim2[(2, T2)].sk, dim2[(4, T2)].sk) > max(first_keys.values())
    assert len({r.sk for r in dim2.values()}) == len(dim2)
    assert second.audit() == {"rows_before": 3, "inserted": 3, "after_insert": 6, "deleted": 1, "final": 5, "updated": 2}


def test_scd_load_without_overwritten_columns_keeps_closed_versions(spark):
    dim = spark.createDataFrame([], "sk long, k long, validity_start timestamp_ntz, validity_end timestamp_ntz, a string")
    loads = [(T1, [(1, "A"), (2, "B"), (3, None)]), (T2, [(1, "B"), (2, "B"), (3, "C")]), (T3, [(1, "A"), (3, "C"), (4, "D")])]
    for when, rows in loads:
        result = scd_load(dim, spark.createDataFrame(rows, "k long, a string"), "k", "sk", ["a"], [], when, dim.columns)
        dim = result.dimension.checkpoint()
    assert sorted((r.k, r.validity_start, r.validity_end, r.a) for r in dim.collect()) == [
        (1, T1, T2, "A"), (1, T2, T3, "B"), (1, T3, None, "A"), (2, T1, None, "B"), (3, T1, T2, None), (3, T2, None, "C"),
        (4, T3, None, "D")]
    assert dim.select("sk").distinct().count() == 7
    assert result.audit() == {"rows_before": 5, "inserted": 3, "after_insert": 8, "deleted": 1, "final": 7, "updated": 2}


def test_scd_load_rejects_repeated_batch_key(spark):
    empty = spark.createDataFrame([], "sk long, k long, validity_start timestamp_ntz, "
                                      "validity_end timestamp_ntz, a string, name string")
    with pytest.raises(ValueError, match="batch repeats k 1"):
        _load(spark, empty, [(1, "A", "x"), (1, "B", "y"), (2, "C", "z")], T1)


def test_scd_load_refuses_older_and_repeated_loads(spark):
    empty = spark.createDataFrame([], "sk long, k long, validity_start timestamp_ntz, "
                                      "validity_end timestamp_ntz, a string, name string")
    dim = _load(spark, empty, [(1, "A", "x")], T2).dimension.checkpoint()
    with pytest.raises(ValueError, match="later than"):
        _load(spark, dim, [(2, "B", "y")], T1)
    with pytest.raises(ValueError, match="already loaded"):
        _load(spark, dim, [(1, "B", "y")], T2)
    rest = _load(spark, dim, [(2, "B", "y")], T2).dimension   # the rest of the same load
    assert sorted(r.k for r in rest.collect()) == [1, 2]


def test_insert_if_absent_existing_row_wins(spark):
    target = spark.createDataFrame([(1, "old")], "k long, v string")
    rows = spark.createDataFrame([(1, "new"), (2, "a"), (2, "a")], "k long, v string")
    assert sorted(insert_if_absent(target, rows, ["k"]).collect()) == [(1, "old"), (2, "a")]


def test_new_seconds_are_found_by_their_keys_alone(spark):
    """Calendar parts follow from the key, so no aggregate holds them."""
    plan = facts.insert_if_absent(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan and "first(" not in plan and "min(" not in plan


def test_time_rows_of_early_and_fractional_instants(spark):
    moments = [dt.datetime(1969, 12, 31, 23, 59, 59, 500_000), dt.datetime(1969, 12, 31, 23, 59, 59), dt.datetime(2024, 2, 29, 1, 2, 3), None]
    rows = spark.createDataFrame([(m,) for m in moments], "instant timestamp_ntz")
    assert sorted(map(tuple, instants_to_time_rows(rows).collect())) == [(-1, 1969, 12, 31, 23, 59, 59), (1709168523, 2024, 2, 29, 1, 2, 3)]


def test_replace_bridge_groups(spark):
    bridge = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "n")], "sk long, link string")
    links = spark.createDataFrame([(1, "d"), (None, "m")], "sk long, link string")
    got = sorted(replace_bridge_groups(bridge, links, "sk").collect(), key=str)
    assert got == sorted([(1, "d"), (2, "c"), (None, "n"), (None, "m")], key=str)


def test_first_per_key_ties_and_null_last(spark):
    rows = [(1, T2, T1, 3), (1, T1, T2, None), (1, T1, T2, 5), (1, T1, T2, 5), (2, T3, T3, None)]
    df = spark.createDataFrame(rows, "k long, t timestamp_ntz, s timestamp_ntz, n int")
    order = [F.col("t"), F.col("s"), F.col("n").isNull(), F.col("n")]
    got = sorted(first_per_key(df, ["k"], order).collect())
    assert got == [(1, T1, T2, 5), (2, T3, T3, None)]


def test_exclude_covered_bounds(spark):
    dim = spark.createDataFrame([(1, T1, T2), (1, T2, None)], "k long, validity_start timestamp_ntz, "
                                                              "validity_end timestamp_ntz")
    rows = spark.createDataFrame([(1, T1), (1, T2), (1, T3), (2, T1)], "k long, ts timestamp_ntz")
    assert sorted(exclude_covered(rows, dim, "k", "ts").collect()) == [(1, T3), (2, T1)]


def test_current_version_and_lookup(spark):
    dim = spark.createDataFrame([(1, 10, T1, 9000), (2, 10, T2, 1000)],
                                "sk long, k long, validity_start timestamp_ntz, zip int")
    rows = spark.createDataFrame([(10,), (11,)], "k long")
    newest = K.current_version(dim, "k", ["sk", "zip"])
    got = sorted(K.lookup_surrogates(rows, newest, "k", {"sk": "sk", "zip": "zip"}).collect())
    assert got == [(10, 2, 1000), (11, None, None)]
    oldest = K.current_version(dim, "k", ["sk", "zip"], attributes="oldest").first()
    assert (oldest.sk, oldest.zip) == (1, 9000)


CLEAN = (9000, "12a", "Gent", "Veldstraat")


@pytest.mark.parametrize("change, default, strict", [
    ({}, set(), set()),
    ({"zipcode": 999}, {"zipcode"}, {"zipcode"}),
    ({"zipcode": None}, {"zipcode", "housenumber", "municipality", "street_name"}, {"zipcode"}),
    ({"housenumber": "07"}, {"zipcode", "housenumber"}, {"housenumber"}),
    ({"housenumber": "12 b"}, {"housenumber"}, {"housenumber"}),
    ({"housenumber": None}, set(), {"housenumber"}),
    ({"municipality": "gent"}, {"municipality"}, {"municipality"}),
    ({"municipality": "Évere"}, {"municipality"}, {"municipality"}),
    ({"street_name": "Veldstraat 5"}, {"street_name"}, {"street_name"}),
    ({"street_name": "Veldstraat 5\n"}, set(), set()),
    ({"street_name": ""}, {"street_name"}, {"street_name"}),
])
def test_address_rules(spark, change, default, strict):
    row = dict(zip(("zipcode", "housenumber", "municipality", "street_name"), CLEAN), **change)
    df = spark.createDataFrame([row], "zipcode int, housenumber string, municipality string, street_name string")
    for is_strict, want in ((False, default), (True, strict)):
        rules = Q.address_rules(strict=is_strict)
        got = {r.rule for r in Q.violations(df, rules, []).collect()}
        assert got == want, (change, is_strict)


@pytest.mark.parametrize("url, label, bad", [
    ("https://example.org", "A", False),
    ("http://abcd", "A", False),
    ("example.org", None, True),
    ("http://wwww", "A", True),
    ("https://example.org/a b", "A", True),
    ("https://example.org/a\nb", "A", True),
    ("", "A", True),
    ("", "", False),
    ("", None, False),
    (None, "A", False),
    ("unknown", "A", True),
    ("www.example.org", None, False),
])
def test_accessibility_url_rule(spark, url, label, bad):
    df = spark.createDataFrame([(url, label)], "accessibility_info_url string, accessibility_label string")
    assert Q.violations(df, [Q.check_accessibility_url()], []).count() == int(bad)


def test_repair_sets_implied_flags_and_is_idempotent(spark):
    raw = spark.createDataFrame([(1, None, None, 2, 0)], "deaf int, hearing_impaired int, "
                                "hearing_impaired_details string, blind int, visually_impaired int")
    from starloom.functions.flags import truthy
    flags = raw.select(*[truthy(c).alias(c) for c in ("deaf", "hearing_impaired", "blind", "visually_impaired")],
                       "hearing_impaired_details")
    rules = [r for r in Q.IMPLICATIONS if r[1] in ("deaf", "blind")]
    once = Q.repair_implications(flags, rules)
    twice = Q.repair_implications(once, rules)
    assert once.collect() == twice.collect()
    row = once.first()
    assert row.hearing_impaired and row.visually_impaired and row.deaf and row.blind
    log = {r.rule for r in Q.repair_log(flags, [], rules).collect()}
    assert log == {"deaf_implies_hearing", "blind_implies_visual"}
    # the repair sets a flag without details, so the details rule now finds the row
    from starloom.functions.flags import blank
    undescribed = F.col("hearing_impaired") & blank("hearing_impaired_details")
    assert once.where(undescribed).count() == 1 and flags.where(undescribed).count() == 0


def test_read_quarantines_null_and_repeated_keys(spark):
    from starloom.sources.snapshot import key_problem
    df = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d")], "visitor_id long, v string")
    got = {r.v: (r.visitor_id, r.problem) for r in key_problem(df, ("visitor_id",)).collect()}
    assert got == {"a": (1, None), "b": (2, "repeated key"), "c": (2, "repeated key"), "d": (None, "null key")}


def test_zip_city_rule(spark):
    lookup = spark.createDataFrame([(9000, "Gent"), (9050, "Gent"), (1000, "Brussel")], "zipcode int, city string")
    rows = spark.createDataFrame([
        (1, 9000, "Gent"),        # a zip of the town
        (2, 9050, "GENT"),        # case does not matter
        (3, 1000, "Gent"),        # known town, zip of another town: flagged
        (4, 1000, "Gent "),       # trailing space: unknown town, passes
        (5, None, "Gent"),        # NULL zip passes
        (6, 9000, None),          # NULL town passes
        (7, 2000, "Antwerpen"),   # town not in the lookup passes
    ], "visitor_id long, zipcode int, municipality string")
    got = {(r.visitor_id, r.observed) for r in Q.check_zip_city(rows, lookup).collect()}
    assert got == {(3, "1000 Gent")}


def test_history_problems_finds_each_break(spark):
    from starloom.plans.dimensions import history_problems
    rows = [
        (1, 1, T1, T2), (2, 1, T2, None),          # clean
        (3, 2, T1, None), (4, 2, T2, None),        # two open versions, first does not meet the next
        (5, 3, T1, T3),                            # no open version
        (6, 4, T1, T2), (7, 4, T1, None),          # versions share a start
        (8, 5, T2, None), (8, 6, T1, None),        # surrogate 8 used twice
    ]
    dim = spark.createDataFrame(rows, "sk long, k long, validity_start timestamp_ntz, validity_end timestamp_ntz")
    got = {(r.natural_id, r.problem) for r in history_problems(dim, "k", "sk", "d").collect()}
    assert got == {(2, "several open versions"), (2, "period does not meet the next start"),
                   (3, "no open version"), (4, "versions share a start"),
                   (4, "period does not meet the next start"),
                   (5, "surrogate repeats"), (6, "surrogate repeats")}


def test_unseen_epochs(spark):
    found = [-1, -1, 0, 16383, 16384, 16384, -16384, -16385, 1_700_000_000, 5 * 10**11]
    stored = [0, 16384, -16385, 3]
    frame = lambda values: spark.createDataFrame([(v,) for v in values], "epoch long")
    unseen = lambda a, b: sorted(r.epoch for r in unseen_epochs(frame(a), frame(b)).collect())
    assert unseen(found, stored) == sorted(set(found) - set(stored))
    assert unseen(found, []) == sorted(set(found)) and unseen([], stored) == []


def test_matching_rows(spark, monkeypatch):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (3, "c"), (None, "d")], "k long, v string")
    few = spark.createDataFrame([(1,), (1,), (3,), (None,)], "k long")
    values = lambda: sorted(r.v for r in relational.matching_rows(rows, few, "k").collect())
    assert values() == ["a", "a", "c"]
    monkeypatch.setattr(relational, "BROADCAST_KEYS", 1)
    assert values() == ["a", "a", "b", "c", "d"]


def test_windows_build_their_structs_after_the_shuffle(spark):
    dim = spark.createDataFrame([(1, 7, T1, None, "x", "y")], "sk long, k long, validity_start timestamp_ntz, validity_end timestamp_ntz, a string, b string")
    batch = spark.createDataFrame([(7, "x", "z"), (8, "x", "y")], "k long, a string, b string")
    loaded = scd_load(dim, batch, "k", "sk", ["a"], ["b"], T2, dim.columns).dimension
    visitors = spark.createDataFrame([(1, 1, "x"), (2, 2, "y")], "visitor_id long, position long, firstname string")
    for frame in (loaded, M.neighbour_pairs(visitors, 2, ("firstname",), group=None)):
        before, shuffled = plan_of(frame).split("Exchange hashpartitioning", 1)
        assert "Window" in before and "struct(" not in shuffled
