"""Joins that denormalise the source tables, and renaming a batch to warehouse columns."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.timeparts import zoneless


def denormalize_visitor(visitor: DataFrame, address: DataFrame, on: tuple[str, ...] = ()) -> DataFrame:
    """Inner join of visitors to their address; a visitor without a known address is dropped.

    ``on`` adds further equal columns, such as ``snapshot`` when both inputs hold several snapshots.
    """
    keys = ["address_id", *on]
    return visitor.join(address, keys, "inner")


def denormalize_activity(activity: DataFrame, satellites: list[DataFrame],
                         address: DataFrame | None = None, on: tuple[str, ...] = ()) -> DataFrame:
    """Inner join of activities to each satellite on activity_id and, for loads, to the address.

    A missing partner drops the activity. Satellites are joined first: they share the activity key, so
    the chain keeps one hash partitioning and each satellite is shuffled once.
    """
    keys = ["activity_id", *on]
    out = activity
    for sat in satellites:
        out = out.join(sat, keys, "inner")
    if address is not None:
        out = out.join(address, ["address_id", *on], "inner")
    return out


def stamp_batch(df: DataFrame, renames: dict[str, str], load_ts: datetime,
                start: str = "validity_start") -> DataFrame:
    """Rename columns to warehouse names and give every row of the batch the same validity start."""
    return df.withColumnsRenamed(renames).withColumn(start, zoneless(load_ts))


def flatten_snowflake(root: DataFrame, links: list[tuple[DataFrame, list[str], dict[str, str]]]) -> DataFrame:
    """Follow a chain of inner joins: each link is (table, join keys, columns to rename after it)."""
    out = root
    for table, keys, renames in links:
        out = out.join(table, keys, "inner")
        if renames:
            out = out.withColumnsRenamed(renames)
    return out
