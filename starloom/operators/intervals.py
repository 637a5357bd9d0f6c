"""Joins by time: events that fall into intervals, and the version of a key that was valid at an instant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.timeparts import epoch_seconds

#: Seconds in the narrowest time bin; each level's bins are twice as wide as those of the level below.
NARROWEST = 3600


def _width(level: Column) -> Column:
    return F.lit(NARROWEST) * F.pow(F.lit(2.0), level).cast("long")


def _bin(seconds: Column, level: Column) -> Column:
    return F.floor(seconds / _width(level)).cast("long")


def totals_within(intervals: DataFrame, events: DataFrame, key: str, start: str, end: str, at: str,
                  totals: list[str]) -> DataFrame:
    """Add up the ``totals`` of the events of the same ``key`` with start <= at < end, for every interval.

    ``intervals`` has one row per ``key``, ``start`` and ``end``, and is read twice. Those without events keep 0, also when a
    bound is NULL or the end is not after the start; overlapping intervals each count an event.

    A join on the key alone would compare every event of a busy key with each of its intervals, in one task. Both sides
    are therefore joined by time bin as well. An interval lies in bins at least as wide as itself, so it meets two of them
    at most, however long it is; an event is copied once for each width that the intervals need, 40 at most.
    """
    first, last = epoch_seconds(start), epoch_seconds(end)
    level = F.greatest(F.ceil(F.log2((last - first + 1) / F.lit(NARROWEST))), F.lit(0)).cast("int")
    sized = intervals.select(key, start, end, F.when(F.col(start) < F.col(end), level).alias("_level"))
    levels = [row[0] for row in sized.select("_level").distinct().where("_level is not null").collect()]
    bins = F.sequence(_bin(first, F.col("_level")), _bin(last, F.col("_level")))
    binned = sized.select("*", F.explode_outer(bins).alias("_bin"))
    summed = events.groupBy(key, at).agg(*[F.sum(c).alias(c) for c in totals])
    spread = summed.select(F.col(key).alias("_key"), F.col(at).alias("_at"), *totals,
                           F.explode(F.array(*map(F.lit, levels)).cast("array<int>")).alias("_width"))
    spread = spread.withColumn("_event_bin", _bin(epoch_seconds("_at"), F.col("_width")))
    inside = ((F.col(key) == F.col("_key")) & (F.col("_level") == F.col("_width")) & (F.col("_bin") == F.col("_event_bin"))
              & (F.col("_at") >= F.col(start)) & (F.col("_at") < F.col(end)))
    return binned.join(spread, inside, "left").groupBy(key, start, end).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in totals])


def version_history(dim: DataFrame, key: str, carry: list[str], start: str = "validity_start",
                    end: str = "validity_end") -> DataFrame:
    """One row per key with ``versions``: the period and carried columns of each, oldest first.

    A key has one version per load at most, so the array stays short while the events that look it up grow.
    """
    version = F.struct(F.col(start).alias("start"), F.col(end).alias("end"), *carry)
    return dim.groupBy(key).agg(F.array_sort(F.collect_list(version)).alias("versions"))


def version_at(versions: Column | str, instant: Column | str) -> Column:
    """The version whose period holds the instant: its start does, its end doesn't, and no end means still valid.

    History begins with the first load, so the first version also holds for any time before it.
    """
    versions, instant = (F.col(c) if isinstance(c, str) else c for c in (versions, instant))
    valid = F.filter(versions, lambda v: (v["start"] <= instant) & (v["end"].isNull() | (instant < v["end"])))
    first = F.get(versions, F.lit(0))
    return F.coalesce(F.get(valid, F.lit(0)), F.when(instant < first["start"], first))


def minutes_between(start: str, end: str) -> Column:
    """Minutes from one timestamp to the other, fractions of a second kept."""
    part = lambda c: epoch_seconds(c) + F.extract(F.lit("SECOND"), F.col(c)) - F.second(c)
    return ((part(end) - part(start)) / F.lit(60)).cast("double")


def stretches_by_day(intervals: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """``key, day, opens_at, closes_at``: the time that at least one interval of the key covers, day by day.

    Intervals that overlap or touch are joined, and cut at midnight. Those with a NULL bound, or an end that is not after
    the start, cover nothing. Every interval is first cut into its days, so that the intervals of one key and day are all
    that ever has to be sorted together, however many the key has.
    """
    midnight = lambda day: day.cast("timestamp_ntz")
    days = intervals.where(F.col(start) < F.col(end)).select(
        key, start, end, F.explode(F.sequence(F.col(start).cast("date"), F.col(end).cast("date"))).alias("day"))
    cut = days.select(key, "day", F.greatest(F.col(start), midnight(F.col("day"))).alias("_from"),
                      F.least(F.col(end), midnight(F.date_add("day", 1))).alias("_to")).where("_from < _to").distinct()
    ordered = Window.partitionBy(key, "day").orderBy("_from", "_to")
    covered = F.max("_to").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    begins = cut.withColumn("_begins", F.coalesce(F.col("_from") > covered, F.lit(True)).cast("int"))
    stretches = begins.withColumn("_stretch", F.sum("_begins").over(ordered))
    return stretches.groupBy(key, "day", "_stretch").agg(F.min("_from").alias("opens_at"), F.max("_to").alias("closes_at")).drop("_stretch")
