"""Duplicate detection checked against a plain-Python scorer over the same joined visitors.

The Python side sorts the visitors, forms the neighbour pairs and scores them one by one with its own
Soundex and edit distance, so it shares no code with the Spark jobs.
"""

from __future__ import annotations

import datetime as dt

import pytest

from starloom.plans import duplicates
from tests.conftest import data_dir

WEIGHTS = (1, 63, 665, 3367, 11529, 31031)
CODES = {**dict.fromkeys("BFPV", "1"), **dict.fromkeys("CGJKQSXZ", "2"), **dict.fromkeys("DT", "3"),
         "L": "4", **dict.fromkeys("MN", "5"), "R": "6"}


def soundex(text: str) -> str:
    """American Soundex; a text that does not start with an ASCII letter is its own code."""
    if not text or not ("a" <= text[0].lower() <= "z"):
        return text
    first = text[0].upper()
    out, last = [first], CODES.get(first, "0")
    for ch in text[1:]:
        up = ch.upper() if ch.isascii() else ch
        if up in "HW":
            continue
        code = CODES.get(up, "0")
        if code != "0" and code != last:
            out.append(code)
            if len(out) == 4:
                break
        last = code
    return "".join(out).ljust(4, "0")


def distance(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def as_text(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def edit_tenths(a, b) -> int:
    a, b = as_text(a), as_text(b)
    if a is None or b is None:
        return 0
    return {0: 10, 1: 9, 2: 4, 3: 1}.get(distance(a.lower(), b.lower()), 0)


def phonetic_tenths(a, b) -> int:
    return 10 if a is not None and b is not None and soundex(a) == soundex(b) else 0


FIELDS = ("surname", "birthdate", "email_address", "zipcode", "street_name")


def brute_force(rows, window):
    """(snapshot, id1, id2) -> (positions, tenths, owa sum) for every neighbour pair."""
    by_snapshot = {}
    for r in rows:
        by_snapshot.setdefault(r["snapshot"], []).append(r)
    out = {}
    for snap, group in by_snapshot.items():
        group.sort(key=lambda r: (r["birthdate"] is None, r["birthdate"] or dt.date.min,
                                  r["email_address"] is None, r["email_address"] or "", r["visitor_id"]))
        for i, a in enumerate(group):
            for j in range(i + 1, min(i + window, len(group))):
                b = group[j]
                tenths = [phonetic_tenths(a["firstname"], b["firstname"])] + [
                    edit_tenths(a[f], b[f]) for f in FIELDS]
                total = sum(w * s for w, s in zip(WEIGHTS, sorted(tenths, reverse=True)))
                out[(snap, a["visitor_id"], b["visitor_id"])] = (i + 1, j + 1, tenths, total)
    return out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark):
    root = data_dir(request.param)
    rows = [r.asDict() for r in duplicates._visitors(spark, root).collect()]
    return root, brute_force(rows, 8)


def test_neighbour_pairs_and_positions(spark, case):
    root, expected = case
    got = {(r.snapshot, r.visitor_id_1, r.visitor_id_2): (r.position_1, r.position_2)
           for r in duplicates.neighbour_pairs(spark, root).collect()}
    assert got == {k: v[:2] for k, v in expected.items()}


def test_field_scores(spark, case):
    root, expected = case
    phon = {(r.snapshot, r.visitor_id_1, r.visitor_id_2): r.score_firstname
            for r in duplicates.phonetic_scores(spark, root).collect()}
    edit = {(r.snapshot, r.visitor_id_1, r.visitor_id_2): [r[f"score_{f}"] for f in FIELDS]
            for r in duplicates.edit_scores(spark, root).collect()}
    for key, (_, _, tenths, _) in expected.items():
        assert round(phon[key] * 10) == tenths[0], key
        assert [round(s * 10) for s in edit[key]] == tenths[1:], key


def test_owa_scores_and_matches(spark, case):
    root, expected = case
    owa = {(r.snapshot, r.visitor_id_1, r.visitor_id_2): r.owa_score
           for r in duplicates.owa_scores(spark, root).collect()}
    assert set(owa) == set(expected)
    for key, (_, _, _, total) in expected.items():
        assert owa[key] == pytest.approx(total / 466560, abs=1e-12)
    matches = {(r.snapshot, r.visitor_id_1, r.visitor_id_2) for r in duplicates.match_pairs(spark, root).collect()}
    assert matches == {k for k, v in expected.items() if v[3] >= 6999}


def test_report_ranks_weakest_first(spark, case):
    root, _ = case
    rows = duplicates.find_duplicate_visitors(spark, root).collect()
    for snap in {r.snapshot for r in rows}:
        ranked = sorted((r for r in rows if r.snapshot == snap), key=lambda r: r.match_rank)
        assert [r.match_rank for r in ranked] == list(range(1, len(ranked) + 1))
        keys = [(r.owa_score, r.visitor_id_1, r.visitor_id_2) for r in ranked]
        assert keys == sorted(keys)


def test_survivors_follow_last_booking(spark, case):
    root, _ = case
    last = {(r.snapshot, r.visitor_id_1, r.visitor_id_2): (r.last_booking_1, r.last_booking_2)
            for r in duplicates.latest_booking_per_pair(spark, root).collect()}
    picks = duplicates.pick_survivors(spark, root).collect()
    assert len(picks) == len(last)
    for p in picks:
        key = next(k for k in last if k[0] == p.snapshot and {k[1], k[2]} == {p.old_visitor_id, p.new_visitor_id})
        one, two = last[key]
        one_wins = one is not None and (two is None or one > two)
        assert p.new_visitor_id == (key[1] if one_wins else key[2])
        assert p.new_last_booking == (one if one_wins else two)


def test_remap_reaches_final_survivors(spark, case):
    root, _ = case
    picks = duplicates.pick_survivors(spark, root).collect()
    final = {(r.snapshot, r.old_visitor_id): r.final_visitor_id
             for r in duplicates.remap_visitor_keys(spark, root).collect()}
    losers = {(p.snapshot, p.old_visitor_id) for p in picks}
    assert set(final) == losers
    for (snap, _), target in final.items():
        assert (snap, target) not in losers


def test_matches_are_ranked_by_score_and_by_ids(spark, case):
    root, expected = case
    totals = {k: v[3] for k, v in expected.items() if v[3] >= 6999}
    got = {(r.snapshot, r.visitor_id_1, r.visitor_id_2): (r.score_rank, r.id_rank)
           for r in duplicates.order_matches(spark, root).collect()}
    wanted = {}
    for snapshot in {k[0] for k in totals}:
        keys = sorted(k for k in totals if k[0] == snapshot)
        by_score = {k: i for i, k in enumerate(sorted(keys, key=lambda k: (totals[k], k)), 1)}
        wanted |= {k: (by_score[k], i) for i, k in enumerate(keys, 1)}
    assert got == wanted


def test_last_bookings_decide_who_is_loaded(spark, case):
    root, expected = case
    last: dict = {}
    for r in spark.read.parquet(f"{root}/reservation.parquet").select("snapshot", "visitor_id", "booking_time").collect():
        if r.booking_time is not None:
            last[r.snapshot, r.visitor_id] = max(r.booking_time, last.get((r.snapshot, r.visitor_id), r.booking_time))
    pairs = {k: (last.get(k[:2]), last.get((k[0], k[2]))) for k, v in expected.items() if v[3] >= 6999}
    assert pairs == {(r.snapshot, r.visitor_id_1, r.visitor_id_2): (r.last_booking_1, r.last_booking_2)
                     for r in duplicates.latest_booking_per_pair(spark, root).collect()}
    losers = {(s, b if one is not None and (two is None or one > two) else a) for (s, a, b), (one, two) in pairs.items()}
    marked = duplicates.exclude_merged_visitors(spark, root).collect()
    assert {(r.snapshot, r.visitor_id) for r in marked if r.skipped} == losers
    loaded = {r.visitor_id for r in duplicates.load_visitors_deduplicated(spark, root).select("visitor_id").collect()}
    assert loaded == {r.visitor_id for r in marked if not r.skipped}
