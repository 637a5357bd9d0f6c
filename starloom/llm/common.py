"""Shared pieces: what counts as a word, reading a table, and cutting lineage in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import checkpoint_root

#: Words are maximal runs of characters other than space, tab, newline, vertical tab, form feed and return.
WHITE = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``, a file or a folder of part files."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for a NULL text."""
    plain = F.coalesce(text, F.lit(""))
    for space in WHITE[1:]:
        plain = F.replace(plain, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(plain, " ", -1), "")  # a single space is split without a regular expression


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, which may use it several times."""
    return F.transform(F.array(value), body)[0]


def saved(df: DataFrame) -> DataFrame:
    """Write the rows to the session's shared checkpoint folder and continue from there.

    A lost executor then costs a re-read, not a recomputation, and later plans start from plain rows.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def joinable(table: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """The saved table, marked for a broadcast join when a count shows that it is small.

    For tables of narrow rows only: 100,000 of them take a few megabytes. A larger table is joined by
    shuffling both sides, where adaptive execution splits hot keys.
    """
    return F.broadcast(table) if table.count() <= max_rows else table
