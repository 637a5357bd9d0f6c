"""Duplicate detection by sorted neighbourhood, scored with Soundex, edit distances and an OWA.

Candidate pairs are rows whose global positions differ by less than a window. Instead of a join on
position, positions are cut into fixed-size buckets, the first ``window - 1`` rows of each bucket are
copied into the bucket before it, and ``lead`` inside each bucket yields the pairs. That is one shuffle
of little more than N rows, each task holds at most one bucket, and no pair is lost at a bucket edge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.similarity import (
    MATCH_THRESHOLD, OWA_DENOMINATOR, SCORE_LEVELS, edit_tenths, owa_sum_by_levels, phonetic_tenths)
from starloom.operators.keys import best_target, number_rows

# Rows per bucket when pairing neighbours; any size of at least window - 1 gives the same pairs.
PAIR_BUCKET_ROWS = 4096

# Fields compared between two visitors, in report order.
MATCH_FIELDS = ("firstname", "surname", "birthdate", "email_address", "zipcode", "street_name")
# Fields scored by edit distance, with how each is turned into text.
EDIT_FIELDS = ("surname", "birthdate", "email_address", "zipcode", "street_name")
OWA_FIELDS_COUNT = 1 + len(EDIT_FIELDS)


def visitor_order() -> list[Column]:
    """Birthdate, then e-mail by code point, both ascending with NULLs last, then visitor_id."""
    return [F.col("birthdate").asc_nulls_last(), F.col("email_address").asc_nulls_last(),
            F.col("visitor_id").asc_nulls_last()]


def sorted_positions(df: DataFrame, group: str | None = "snapshot") -> DataFrame:
    """Number visitors 1..N per group in the matching order."""
    return number_rows(df, visitor_order(), group=group, name="position")


def neighbour_pairs(positioned: DataFrame, window: int = 8, fields: tuple[str, ...] = (),
                    group: str | None = "snapshot", id_col: str = "visitor_id",
                    bucket_rows: int = PAIR_BUCKET_ROWS) -> DataFrame:
    """Pairs of positions i < j with j - i < window, with ``id_col`` and ``fields`` of both sides.

    Columns: ``group``, ``<id>_1``, ``<id>_2``, ``position_1``, ``position_2`` and each field with
    suffixes ``_1`` and ``_2``. N rows give (window-1)N - window(window-1)/2 pairs when N >= window.
    """
    if window < 2:
        raise ValueError("window must be at least 2")
    bucket_rows = max(bucket_rows, window - 1)
    gcols = [group] if group else []
    side = [id_col, "position", *fields]
    base = positioned.select(*gcols, *side).withColumn(
        "_bucket", F.floor((F.col("position") - 1) / F.lit(bucket_rows)).cast("long"))
    own = base.withColumn("_own", F.lit(True))
    spill = (base.where(F.pmod(F.col("position") - 1, F.lit(bucket_rows)) < F.lit(window - 1))
             .withColumn("_bucket", F.col("_bucket") - 1).where(F.col("_bucket") >= 0)
             .withColumn("_own", F.lit(False)))
    # shuffled first, because the structs below would otherwise be shuffled beside the columns they repeat
    stacked = own.unionByName(spill).repartition(*gcols, "_bucket")
    w = Window.partitionBy(*gcols, "_bucket").orderBy("position")
    row = F.struct(*side)
    ahead = F.array(*[F.lead(row, k).over(w) for k in range(1, window)])
    windowed = stacked.select(*gcols, "_own", row.alias("_a"), ahead.alias("_ahead")).where(F.col("_own"))
    pairs = (windowed.select(*gcols, "_a", F.explode("_ahead").alias("_b"))
             .where(F.col("_b").isNotNull()))
    return pairs.select(*gcols, *[F.col(f"_a.{c}").alias(f"{c}_1") for c in side],
                        *[F.col(f"_b.{c}").alias(f"{c}_2") for c in side])


def phonetic_scores(pairs: DataFrame, fields=("firstname",)) -> DataFrame:
    """Add ``score_<field>``: 1.0 when both sides have equal Soundex codes, else 0.0."""
    return pairs.withColumns({f"score_{f}": phonetic_tenths(f"{f}_1", f"{f}_2") / F.lit(10.0)
                              for f in fields})


def _as_text(field: str, side: str) -> Column:
    c = F.col(f"{field}_{side}")
    return c.cast("string")


def edit_scores(pairs: DataFrame, fields=EDIT_FIELDS) -> DataFrame:
    """Add ``score_<field>`` from the edit distance of the lower-cased texts: 1, 0.9, 0.4, 0.1 or 0.

    Dates compare as yyyy-MM-dd and numbers as decimal text.
    """
    return pairs.withColumns({f"score_{f}": edit_tenths(_as_text(f, "1"), _as_text(f, "2")) / F.lit(10.0)
                              for f in fields})


def field_tenths() -> list[Column]:
    """The six field scores of a visitor pair, in integer tenths."""
    return ([phonetic_tenths("firstname_1", "firstname_2")]
            + [edit_tenths(_as_text(f, "1"), _as_text(f, "2")) for f in EDIT_FIELDS])


def owa_scores(pairs: DataFrame) -> DataFrame:
    """Add ``owa_score``: the ordered weighted average of the six field scores."""
    total = owa_sum_by_levels(field_tenths(), SCORE_LEVELS)
    return pairs.withColumn("owa_score", total.cast("double") / F.lit(float(OWA_DENOMINATOR)))


def match_pairs(pairs: DataFrame, threshold: float = MATCH_THRESHOLD) -> DataFrame:
    """Keep pairs whose combined score is strictly above ``threshold``, with ``owa_score``.

    The six field scores are computed once per pair as columns. The combined score is then produced by
    a one-element explode: Catalyst cannot push the threshold filter below a generator whose output it
    tests, so it cannot inline the scores into the filter (where they would be recomputed per use, as
    filters get no common-subexpression elimination). Everything stays in generated code.
    """
    tenths = [f"_t{i}" for i in range(OWA_FIELDS_COUNT)]
    scored = pairs.select("*", *[t.alias(n) for t, n in zip(field_tenths(), tenths)])
    total = owa_sum_by_levels([F.col(n) for n in tenths], SCORE_LEVELS)
    limit = F.lit(threshold * OWA_DENOMINATOR)
    kept = scored.select("*", F.explode(F.array(total)).alias("_owa")).where(F.col("_owa") > limit)
    return (kept.withColumn("owa_score", F.col("_owa").cast("double") / F.lit(float(OWA_DENOMINATOR)))
            .drop("_owa", *tenths))


def find_matches(visitors: DataFrame, window: int = 8, threshold: float = MATCH_THRESHOLD,
                 group: str | None = "snapshot") -> DataFrame:
    """Number visitors, pair neighbours and keep the matches, with both sides' fields and positions."""
    narrow = visitors.select(*([group] if group else []), "visitor_id", *MATCH_FIELDS)
    positioned = sorted_positions(narrow, group)
    return match_pairs(neighbour_pairs(positioned, window, MATCH_FIELDS, group), threshold)


def extend_matches(matches: DataFrame | None, visitors: DataFrame, new: str, window: int = 8,
                   threshold: float = MATCH_THRESHOLD) -> DataFrame:
    """The matches among ``visitors`` when those without the flag ``new`` were matched before, as ``matches``.

    New visitors only ever move earlier ones apart. An earlier match therefore stays if its two sides are still
    neighbours, and only pairs with a new side are scored. The result is that of ``find_matches`` over all visitors.
    """
    positioned = sorted_positions(visitors.select("visitor_id", *MATCH_FIELDS, new), group=None)
    pairs = neighbour_pairs(positioned, window, (*MATCH_FIELDS, new), group=None)
    fresh = match_pairs(pairs.where(F.col(f"{new}_1") | F.col(f"{new}_2")).drop(f"{new}_1", f"{new}_2"), threshold)
    if matches is None:
        return fresh
    earlier = positioned.where(~F.col(new))
    kept = matches.drop("position_1", "position_2")
    for side in ("1", "2"):
        kept = kept.join(earlier.select(F.col("visitor_id").alias(f"visitor_id_{side}"), F.col("position").alias(f"position_{side}")),
                         f"visitor_id_{side}")
    return kept.where(F.col("position_2") - F.col("position_1") < window).unionByName(fresh)


def order_matches(matches: DataFrame, by: str = "score", group: str | None = "snapshot",
                  name: str | None = None) -> DataFrame:
    """Number matches 1..n per group for review: by score ascending, or by the two ids.

    A window partitioned only by the group would gather all of a group's matches in one task, so the
    numbering uses the same range-partitioned global numbering as the visitor positions.
    """
    ids = [F.col("visitor_id_1").asc(), F.col("visitor_id_2").asc()]
    order = ([F.col("owa_score").asc()] + ids) if by == "score" else ids
    return number_rows(matches, order, group=group, name=name or f"{by}_rank")


def latest_event_per_pair(pairs: DataFrame, events: DataFrame, key: str, ts: str,
                          on: tuple[str, ...] = ()) -> DataFrame:
    """Add each side's latest event time (``last_<ts>_1`` and ``_2``), NULL when it has none.

    Events are aggregated to one row per key first, so each side's join meets at most one row.
    """
    latest = events.groupBy(*on, key).agg(F.max(ts).alias("_last"))
    out = pairs
    for side in ("1", "2"):
        out = out.join(latest.withColumnsRenamed({key: f"{key}_{side}", "_last": f"_last_{side}"}),
                       [*on, f"{key}_{side}"], "left")
    return out


def pick_survivors(pairs_with_last: DataFrame, group: str | None = "snapshot") -> DataFrame:
    """Translation rows: the loser (old) and winner (new) of each match.

    Side 1 wins when its last booking is later than side 2's or only side 1 booked; otherwise side 2
    wins, ties and neither booked included. The winner always ranks higher by (last booking with NULL
    lowest, position), so following losers to winners never cycles.
    """
    one_wins = (F.col("_last_1") > F.col("_last_2")) | (F.col("_last_1").isNotNull() & F.col("_last_2").isNull())
    one_wins = F.coalesce(one_wins, F.lit(False))
    gcols = [group] if group else []

    def pick(a: str, b: str) -> Column:
        return F.when(one_wins, F.col(a)).otherwise(F.col(b))

    return pairs_with_last.select(
        *gcols,
        pick("visitor_id_2", "visitor_id_1").alias("old_visitor_id"),
        pick("visitor_id_1", "visitor_id_2").alias("new_visitor_id"),
        pick("_last_1", "_last_2").alias("new_last_booking"),
        pick("position_1", "position_2").alias("new_position"))


def survivors(matches: DataFrame, reservations: DataFrame, group: str | None = "snapshot") -> DataFrame:
    """Translation table of a set of matches, from each side's last booking time."""
    on = (group,) if group else ()
    with_last = latest_event_per_pair(matches, reservations, "visitor_id", "booking_time", on)
    return pick_survivors(with_last, group)


def losers(translation: DataFrame, group: str | None = "snapshot") -> DataFrame:
    """Distinct losing ids."""
    gcols = [group] if group else []
    return translation.select(*gcols, F.col("old_visitor_id").alias("visitor_id")).distinct()


def exclude_merged(rows: DataFrame, translation: DataFrame, group: str | None = "snapshot"
                   ) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose id lost no match and the report of skipped ids."""
    gone = losers(translation, group)
    on = ([group] if group else []) + ["visitor_id"]
    return rows.join(gone, on, "left_anti"), rows.join(gone, on, "left_semi")


def mark_merged(rows: DataFrame, translation: DataFrame, group: str | None = "snapshot") -> DataFrame:
    """Add ``skipped``: whether the row's id lost a match."""
    gone = losers(translation, group).withColumn("skipped", F.lit(True))
    on = ([group] if group else []) + ["visitor_id"]
    return rows.join(gone, on, "left").withColumn("skipped", F.coalesce("skipped", F.lit(False)))


def final_targets(translation: DataFrame, group: str | None = "snapshot") -> DataFrame:
    """Each loser's final surviving id: its best winner, followed along chains of merges."""
    from starloom.operators.keys import remap_keys

    by = (group,) if group else ()
    best = best_target(translation, by=by)
    return remap_keys(best, by=by)
