"""Keyed inserts, first row per group and bridge replacement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def insert_if_absent(target: DataFrame, rows: DataFrame, key: list[str]) -> DataFrame:
    """Keyed union in which the existing row wins; repeated keys among ``rows`` collapse to one."""
    fresh = rows.dropDuplicates(key).join(target.select(*key), key, "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def new_keys(target: DataFrame, rows: DataFrame, key: list[str]) -> DataFrame:
    """Only the rows of ``rows`` whose key is not yet in ``target``, one per key."""
    return rows.dropDuplicates(key).join(target.select(*key), key, "left_anti")


#: Keys that are sent to every task; they take some 50 MB there.
BROADCAST_KEYS = 2_000_000


def matching_rows(rows: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """The rows that an inner join with ``few`` on an integer ``key`` can use, or all rows when ``few`` has too many keys.

    Rows are dropped where they are read, so a large table is not shuffled to meet a small one.
    """
    keys = few.select(key).where(F.col(key).isNotNull()).distinct()
    return rows.join(F.broadcast(keys), key, "left_semi") if keys.count() <= BROADCAST_KEYS else rows


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row of each group in ``order`` (like DISTINCT ON).

    ``order`` is a list of ascending sort columns; put ``col.isNull()`` before a column to sort its NULLs
    last. Implemented as a minimum over a struct, so partial aggregation collapses each group inside
    every task before the shuffle and a hot group never gathers in one place.
    """
    others = [c for c in df.columns if c not in keys]
    rank = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in others])
    return df.groupBy(*keys).agg(F.min(rank).alias("_r")).select(*keys, *[F.col(f"_r.{c}").alias(c)
                                                                          for c in others])


def replace_bridge_groups(bridge: DataFrame, links: DataFrame, key: str) -> DataFrame:
    """Replace every link of each ``key`` value in ``links``; other values keep their links.

    A NULL key matches nothing, so links to unknown parents are never replaced.
    """
    kept = bridge.join(links.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_anti")
    return kept.unionByName(links.select(*bridge.columns))


def repeat_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows without a key that two tables hold differently often, with ``rows_before`` and ``rows_after``.

    Rows are equal when all columns are, NULL equalling NULL. Adding and removing the differences turns one table into
    the other, repeats included.
    """
    sides = before.withColumn("_after", F.lit(False)).unionByName(after.withColumn("_after", F.lit(True)))
    counts = sides.groupBy(*before.columns).agg(F.count_if(~F.col("_after")).alias("rows_before"),
                                                F.count_if(F.col("_after")).alias("rows_after"))
    return counts.where(F.col("rows_before") != F.col("rows_after"))


#: Pairs of items that one task counts; their hash table then takes some 100 MB.
PAIRS_PER_TASK = 1_000_000


def most_similar(pairs: DataFrame, member: str, item: str, most: int) -> DataFrame:
    """``item, rank, other_item, shared, similarity``: for each item the ``most`` others that share most of its members.

    ``pairs`` has one row per member and item, and is read four times. Similarity is the number of members of both items
    over the number of members of either; equal ones go by the smaller other item. Items that share no member have no
    rows. Pairs of items are counted within each task before they are shuffled, so an item with very many members costs no
    more than its number of partners. Members are spread by the number of pairs they make, not by their rows, so the memory
    of a task does not grow with the table.
    """
    made = pairs.groupBy(member).agg(F.count(F.lit(1)).alias("_n")).agg(F.sum(F.col("_n") * (F.col("_n") - 1) / 2)).first()[0]
    tasks = int((made or 0) // PAIRS_PER_TASK) + 1
    spread = pairs.repartition(tasks, member)
    other, left, right = f"other_{item}", spread.alias("a"), spread.alias("b")
    both = left.join(right, (F.col(f"a.{member}") == F.col(f"b.{member}")) & (F.col(f"a.{item}") < F.col(f"b.{item}")))
    shared = both.groupBy(F.col(f"a.{item}").alias("_a"), F.col(f"b.{item}").alias("_b")).agg(F.count(F.lit(1)).alias("shared"))
    sizes = pairs.groupBy(item).agg(F.count(F.lit(1)).alias("_n"))
    for side in ("_a", "_b"):
        shared = shared.repartition(tasks, side).join(sizes.select(F.col(item).alias(side), F.col("_n").alias(f"_n{side}")), side)
    scored = shared.withColumn("similarity", F.col("shared") / (F.col("_n_a") + F.col("_n_b") - F.col("shared")))
    ways = F.explode(F.array(F.struct(F.col("_a").alias(item), F.col("_b").alias(other)), F.struct(F.col("_b").alias(item), F.col("_a").alias(other))))
    best = Window.partitionBy(item).orderBy(F.col("similarity").desc(), F.col(other))
    return scored.select(ways.alias("_w"), "shared", "similarity").select("_w.*", "shared", "similarity").withColumn(
        "rank", F.row_number().over(best)).where(F.col("rank") <= most).select(item, "rank", other, "shared", "similarity")
