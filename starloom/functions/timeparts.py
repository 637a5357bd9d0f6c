"""Zoneless epochs, calendar parts, interval ends and ages.

Timestamps are ``timestamp_ntz``. Functions that measure the time between two timestamps shift them to the session's
time zone first, where an hour may be missing or repeated. Epochs and ages are therefore put together from calendar
parts, which zoneless timestamps give without a shift.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def zoneless(moment: datetime) -> Column:
    """A Python datetime as it reads on the clock, whatever the machine's and the session's time zones."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def as_instant(c: str | Column) -> Column:
    """A date becomes its midnight; a timestamp stays as it is."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("timestamp_ntz")


def epoch_seconds(c: str | Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00, floored; NULL stays NULL."""
    ts = as_instant(c)
    days = F.date_diff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def epoch_to_instant(epoch: str | Column) -> Column:
    """The zoneless timestamp of an epoch second."""
    epoch = F.col(epoch) if isinstance(epoch, str) else epoch
    return interval_end(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), epoch)


def epoch_to_date(epoch: str | Column) -> Column:
    """The calendar date of an epoch second, without any time zone."""
    epoch = F.col(epoch) if isinstance(epoch, str) else epoch
    days = ((epoch - F.pmod(epoch, F.lit(86400))) / F.lit(86400)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def time_part_columns(c: str | Column) -> dict[str, Column]:
    """epoch plus year, month, day, hour, minute and second of the floored instant."""
    ts = as_instant(c)
    return {
        "epoch": epoch_seconds(ts),
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "hour": F.hour(ts),
        "minute": F.minute(ts),
        "second": F.second(ts),
    }


def time_parts(df: DataFrame, col: str) -> DataFrame:
    """Add the epoch key and calendar parts of ``col`` (a date counts as midnight)."""
    return df.withColumns(time_part_columns(col))


def distinct_epochs(instants: DataFrame, col: str = "instant") -> DataFrame:
    """The distinct epoch seconds among ``instants[col]`` as column ``epoch``, NULLs dropped."""
    return instants.where(F.col(col).isNotNull()).select(epoch_seconds(col).alias("epoch")).distinct()


def unseen_epochs(epochs: DataFrame, stored: DataFrame) -> DataFrame:
    """The distinct epoch seconds of ``epochs`` that ``stored`` lacks; both have them as column ``epoch``, without NULLs.

    Seconds are shuffled as sets, one for each span of 2^14 seconds, in which a second takes two bytes.
    """
    def spans(df: DataFrame, name: str) -> DataFrame:
        place = F.col("epoch").bitwiseAND(F.lit((1 << 14) - 1)).cast("short")
        return df.groupBy(F.shiftright("epoch", 14).alias("_span")).agg(F.collect_set(place).alias(name))

    both = spans(epochs, "_found").join(spans(stored, "_stored"), "_span", "left")
    unseen = F.when(F.col("_stored").isNull(), F.col("_found")).otherwise(F.array_except("_found", "_stored"))
    return both.select("_span", F.explode(unseen).alias("_place")).select(
        (F.shiftleft("_span", 14) + F.col("_place")).alias("epoch"))


def epochs_to_time_rows(epochs: DataFrame) -> DataFrame:
    """The time-dimension row of every epoch second."""
    p = time_part_columns("_ts")
    return epochs.select("epoch", epoch_to_instant("epoch").alias("_ts")).select(
        "epoch", *[p[k].alias(k) for k in ("year", "month", "day", "hour", "minute", "second")])


def instants_to_time_rows(instants: DataFrame, col: str = "instant") -> DataFrame:
    """One time-dimension row per distinct epoch second among ``instants[col]`` (NULLs dropped).

    Only the seconds are shuffled; their parts are computed afterwards.
    """
    return epochs_to_time_rows(distinct_epochs(instants, col))


def interval_end(start: str | Column, seconds: str | Column) -> Column:
    """start plus a number of seconds; NULL seconds give NULL."""
    start = F.col(start) if isinstance(start, str) else start
    seconds = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.timestamp_add("SECOND", seconds, start)


def opening_intervals(df: DataFrame, start: str = "start_time",
                      duration: str = "duration_seconds") -> DataFrame:
    """Add the end of each opening, its length in minutes and the epoch keys of both ends."""
    return df.withColumns({
        "end_time": interval_end(start, duration),
        "duration_in_minutes": F.col(duration).cast("double") / F.lit(60.0),
    }).withColumns({
        "start_time_id": epoch_seconds(start),
        "end_time_id": epoch_seconds("end_time"),
    })


def total_months(since: str | Column, at: str | Column) -> Column:
    """Whole calendar months from ``since`` to ``at``; a month counts once day and time are reached."""
    since, at = as_instant(since), as_instant(at)
    clock = lambda ts: ts - ts.cast("date").cast("timestamp_ntz")
    first, last = since.cast("date"), at.cast("date")
    # a last day that is not complete does not count
    last = (F.when((last > first) & (clock(at) < clock(since)), F.date_sub(last, 1))
            .when((last < first) & (clock(at) > clock(since)), F.date_add(last, 1)).otherwise(last))
    days = lambda day: (F.year(day) * 12 + F.month(day)) * 32 + F.dayofmonth(day)
    return ((days(last) - days(first)) / 32).cast("int")
