"""Global row numbering, surrogate keys, newest-version lookups and key translation.

Numbering all rows in one order is the one shape Catalyst cannot distribute: a window without a
partition key moves every row to a single task. ``number_rows`` instead range-partitions on the full
sort key (so a hot prefix such as a placeholder birthdate is split across tasks), numbers rows inside
each partition, saves that result to the checkpoint folder so every later use sees the same partitions,
and adds each partition's offset from a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import checkpoint_root


def _sort_columns(order: list[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]


def number_rows(df: DataFrame, order: list[str | Column], group: str | None = None,
                name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1..N within each ``group`` (or over all rows) in the given order.

    The order should be total; ties are broken arbitrarily but every number is still given once.
    Strings without an explicit ordering sort ascending with NULLs last.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = ([F.col(group).asc_nulls_last()] if group else []) + _sort_columns(order)
    pid = F.spark_partition_id().cast("long")
    tagged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_part", pid)
              .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(pid, 33)))
    tagged = tagged.checkpoint(eager=True)
    gcols = [group] if group else []
    counts = tagged.groupBy(*gcols, "_part").agg(F.count(F.lit(1)).alias("_n"),
                                                F.min("_local").alias("_first"))
    before = Window.partitionBy(*gcols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    offsets = offsets.select(*gcols, "_part", "_offset", "_first")
    # one row per (group, partition): bounded by the partition count, so it is broadcast
    joined = tagged.join(F.broadcast(offsets), [*gcols, "_part"], "inner")
    return joined.withColumn(name, F.col("_offset") + F.col("_local") - F.col("_first") + F.lit(1)) \
        .drop("_part", "_local", "_offset", "_first")


def max_key(dim: DataFrame, key: str) -> int:
    """The largest surrogate key in a dimension, 0 when it is empty (a single scalar to the driver)."""
    value = dim.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def assign_surrogates(new_rows: DataFrame, dim: DataFrame, key: str, order: list[str | Column]) -> DataFrame:
    """Give new rows keys above every key already in ``dim``, numbered 1.. in ``order``.

    Existing keys never change, and the keys depend only on the data and the order, not on partitioning.
    """
    base = max_key(dim, key)
    numbered = number_rows(new_rows, order, name="_n")
    return numbered.withColumn(key, F.col("_n") + F.lit(base)).drop("_n")


LONG_MAX = (1 << 63) - 1


def offset_surrogates(batch: DataFrame, dim: DataFrame, sk: str, natural: str,
                      bounds: tuple[int | None, int | None] | None = None) -> DataFrame:
    """Give a batch with unique integer natural keys surrogate keys above every key in ``dim``.

    A row's key is the largest stored key plus its natural key's offset from the batch's smallest
    natural key, plus one. That needs two scalars and no shuffle: keys are distinct because natural keys
    are, larger than every stored key, and independent of partitioning. Gaps are allowed. Keys beyond 64 bits
    are refused with an OverflowError. ``bounds`` passes the batch's smallest and largest natural key when they are already known.
    """
    base = max_key(dim, sk)
    low, high = bounds if bounds is not None else batch.agg(F.min(natural), F.max(natural)).first()
    if low is None:
        return batch.withColumn(sk, F.lit(None).cast("long"))
    if base + (int(high) - int(low)) + 1 > LONG_MAX:
        raise OverflowError(f"{natural} spans too wide a range for keys of 64 bits")
    return batch.withColumn(sk, F.col(natural).cast("long") - F.lit(int(low)) + F.lit(base + 1))


def current_version(dim: DataFrame, key: str, carry: list[str], start: str = "validity_start",
                    attributes: str = "newest") -> DataFrame:
    """The newest version of each natural key (largest start), with the carried columns.

    ``attributes="oldest"`` picks the first version instead. An aggregate rather than a window: the
    partial aggregation keeps one row per key per task before the shuffle, so a key with many versions
    costs no more than one with few.
    """
    pick = F.max_by if attributes == "newest" else F.min_by
    newest = pick(F.struct(start, *carry), start)
    return dim.groupBy(key).agg(newest.alias("_v")).select(key, "_v.*")


def lookup_surrogates(rows: DataFrame, current: DataFrame, key: str, carry: dict[str, str]) -> DataFrame:
    """Left join rows to the newest version of their natural key; no match gives NULLs.

    ``carry`` maps a column of ``current`` to its name in the result.
    """
    picked = current.select(F.col(key), *[F.col(c).alias(a) for c, a in carry.items()])
    return rows.join(picked, key, "left")


def best_target(translation: DataFrame, old: str = "old_visitor_id", new: str = "new_visitor_id",
                rank: list[str] = ("new_last_booking", "new_position"), by: tuple[str, ...] = ()) -> DataFrame:
    """One target per losing id: the winner with the largest rank, NULLs lowest."""
    rank_struct = F.struct(*[F.struct(F.col(r).isNotNull(), F.col(r)) for r in rank], F.col(new))
    best = F.max_by(F.col(new), rank_struct)
    return translation.groupBy(*by, old).agg(best.alias(new))


def remap_keys(translation: DataFrame, old: str = "old_visitor_id", new: str = "new_visitor_id",
               by: tuple[str, ...] = (), max_rounds: int = 64) -> DataFrame:
    """Map each losing id to its final target, following chains of merges by path doubling.

    ``translation`` holds one target per losing id. Each round replaces a target that is itself a loser
    by that loser's target, so a chain of length L is resolved in about log2(L) rounds. Every round is
    saved to the checkpoint folder so the plan does not grow. The graph has no cycles when every winner
    ranks strictly above its loser; ``max_rounds`` guards against input that breaks that rule.
    """
    keys = list(by)
    checkpoint_root(translation.sparkSession)
    current = translation.select(*keys, old, F.col(new).alias("_target")).checkpoint(eager=True)
    for _ in range(max_rounds):
        step = current.select(*keys, F.col(old).alias("_target"), F.col("_target").alias("_next"))
        advanced = current.join(step, [*keys, "_target"], "left").select(
            *keys, old, F.coalesce("_next", "_target").alias("_target"),
            F.col("_next").isNotNull().alias("_moved"))
        advanced = advanced.checkpoint(eager=True)
        moved = advanced.where("_moved").limit(1).count()
        current = advanced.drop("_moved")
        if moved == 0:
            return current.withColumnRenamed("_target", "final_" + new.removeprefix("new_"))
    raise RuntimeError("key translation did not converge; the translation graph has a cycle")


def translate_keys(rows: DataFrame, final: DataFrame, key: str, old: str, target: str,
                   on: tuple[str, ...] = ()) -> DataFrame:
    """Replace ``key`` by its final target where one exists, else keep it."""
    mapping = final.select(*on, F.col(old).alias(key), F.col(target).alias("_to"))
    return rows.join(mapping, [*on, key], "left").withColumn(key, F.coalesce("_to", key)).drop("_to")
