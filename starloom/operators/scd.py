"""Slowly changing dimension maintenance.

A load stacks the stored versions of a dimension and the batch's candidate versions, then works per
natural key in start order. Overwriting SCD1 columns, dropping unchanged candidates and closing the
periods all use windows with the same partitioning and ordering, so Spark shuffles and sorts once.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from starloom.functions.timeparts import zoneless
from starloom.operators.keys import offset_surrogates

START, END = "validity_start", "validity_end"


def _by_key(key: str, start: str = START) -> Window:
    return Window.partitionBy(key).orderBy(F.col(start).asc())


def same_as_previous(tracked: list[str], key: str, start: str = START) -> Column:
    """True when every tracked column is NULL-safe equal to the previous row of the key.

    The first row of a key has no predecessor and is never the same, even when all its fields are NULL.
    """
    prev = F.lag(F.struct(*tracked)).over(_by_key(key, start))
    equal = F.lit(True)
    for c in tracked:
        equal = equal & prev[c].eqNullSafe(F.col(c))
    return prev.isNotNull() & equal


def drop_unchanged_versions(df: DataFrame, key: str, tracked: list[str], start: str = START) -> DataFrame:
    """Keep a version only when it differs from the version before it; A, B, A keeps all three.

    Comparing with the previous row is the same as comparing with the previous kept row, because NULL-safe
    equality is transitive: every row dropped between them equals the kept one.
    """
    return (df.withColumn("_same", same_as_previous(tracked, key, start))
            .where(~F.col("_same")).drop("_same"))


def unchanged_versions(df: DataFrame, key: str, tracked: list[str], start: str = START) -> DataFrame:
    """The versions that ``drop_unchanged_versions`` drops."""
    return (df.withColumn("_same", same_as_previous(tracked, key, start))
            .where(F.col("_same")).drop("_same"))


def delete_matching(df: DataFrame, keys: DataFrame, on: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows whose ``on`` columns do not appear in ``keys`` and those that do."""
    k = keys.select(*on)
    return df.join(k, on, "left_anti"), df.join(k, on, "left_semi")


def close_validity(df: DataFrame, key: str, start: str = START, end: str = END) -> DataFrame:
    """Each version ends where the next version of its key starts; the last stays open (NULL)."""
    return df.withColumn(end, F.lead(start).over(_by_key(key, start)))


def flag_current(df: DataFrame, end: str = END, name: str = "last_version") -> DataFrame:
    """``last_version`` is true exactly when the period is open."""
    return df.withColumn(name, F.col(end).isNull())


def scd1_overwrite(dim: DataFrame, batch: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Overwrite ``cols`` on every version of a key present in the batch, NULLs included."""
    incoming = batch.select(key, F.struct(*cols).alias("_new"))
    out = dim.join(incoming, key, "left")
    return out.withColumns({c: F.when(F.col("_new").isNotNull(), F.col("_new")[c]).otherwise(F.col(c))
                            for c in cols}).drop("_new")


def as_text(df: DataFrame, column: str) -> Column:
    """A column as text: true or false, numbers in decimal, timestamps always with six digits of a second."""
    text = F.col(column).cast("string")
    if df.schema[column].dataType.simpleString().startswith("timestamp"):
        fraction = F.when(F.contains(text, F.lit(".")), F.substring_index(text, ".", -1)).otherwise(F.lit(""))
        return F.concat(F.substring_index(text, ".", 1), F.lit("."), F.rpad(fraction, 6, "0"))
    return text


def attribute_changes(dim: DataFrame, key: str, tracked: list[str], start: str = START) -> DataFrame:
    """``key, changed_at, attribute, old_value, new_value``: what set each version apart from the one before it.

    Values are compared NULL-safely and as stored; only then they become text. First versions have no rows.
    """
    before = dim.select(key, start, F.struct(*[F.struct(F.col(c).alias("value"), as_text(dim, c).alias("text")).alias(c)
                                               for c in tracked]).alias("_new"))
    both = before.withColumn("_old", F.lag("_new").over(_by_key(key, start))).where(F.col("_old").isNotNull())
    changes = F.array(*[F.when(~F.col(f"_old.{c}.value").eqNullSafe(F.col(f"_new.{c}.value")), F.struct(
        F.lit(c).alias("attribute"), F.col(f"_old.{c}.text").alias("old_value"), F.col(f"_new.{c}.text").alias("new_value")))
        for c in tracked])
    return both.select(key, F.col(start).alias("changed_at"), F.explode(F.array_compact(changes)).alias("_c")).select(
        key, "changed_at", "_c.*")


def exclude_covered(rows: DataFrame, dim: DataFrame, key: str, ts: str,
                    start: str = START, end: str = END) -> DataFrame:
    """Keep rows whose time lies in no closed period of their key; both bounds count, open periods none."""
    closed = dim.where(F.col(end).isNotNull()).select(F.col(key).alias("_k"), F.col(start).alias("_s"),
                                                      F.col(end).alias("_e"))
    cond = (F.col(key) == F.col("_k")) & F.col(ts).between(F.col("_s"), F.col("_e"))
    return rows.join(closed, cond, "left_anti")


@dataclass
class LoadResult:
    """A loaded dimension, and the counts of its load, which are known once the dimension is written."""

    dimension: DataFrame
    counts: Observation

    def audit(self) -> dict[str, int]:
        """The six counts of the load. Waits for the dimension to be written."""
        got = {k: int(v or 0) for k, v in self.counts.get.items()}
        stacked = got["rows_before"] + got["inserted"]
        return {"rows_before": got["rows_before"], "inserted": got["inserted"], "after_insert": stacked,
                "deleted": got["deleted"], "final": stacked - got["deleted"], "updated": got["updated"]}


def scd_load(dim: DataFrame, batch: DataFrame, key: str, sk: str, tracked: list[str], overwrite: list[str],
             load_ts: datetime, columns: list[str], start: str = START, end: str = END) -> LoadResult:
    """Load one batch into a dimension with versioned (SCD2) and overwritten (SCD1) columns.

    * Every batch row is a candidate version starting at ``load_ts``. A load is refused with a ValueError when the
      batch repeats a key, when a stored version starts later, or when a key already has a version of this load.
      A load may therefore arrive in parts, but never after a later one.
    * ``overwrite`` columns take the batch value on every version of a key in the batch (SCD1).
    * A candidate equal in ``tracked`` to the key's newest stored version is dropped (SCD2).
    * Periods are closed at the next surviving start.
    * An empty dimension takes the batch as it is, without a shuffle.
    * Without ``overwrite`` columns a closed version can't change, so closed versions are neither shuffled nor sorted.
    * Candidates get surrogate keys above every stored one, offset by natural key, so existing keys
      never change and the keys do not depend on partitioning; dropped candidates leave gaps.

    The result is lazy; write it before using it twice.
    """
    # one partial aggregate over the batch keys finds a repeated key and the key range for the surrogates
    per_key = batch.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    most, repeated, low, high = per_key.agg(F.max("_n"), F.max_by(key, "_n"), F.min(key), F.max(key)).first()
    if most is not None and most > 1:
        raise ValueError(f"batch repeats {key} {repeated}")
    stamp = zoneless(load_ts)
    versions, later, same = dim.agg(F.count(F.lit(1)), F.count_if(F.col(start) > stamp), F.count_if(F.col(start) == stamp)).first()
    if later:
        raise ValueError(f"the dimension holds versions later than {load_ts}")
    if same and dim.where(F.col(start) == stamp).join(batch.select(key), key, "left_semi").limit(1).count():
        raise ValueError(f"part of the batch is already loaded for {load_ts}")
    cand = batch.withColumns({start: stamp,
                              end: F.lit(None).cast("timestamp_ntz")})
    cand = offset_surrogates(cand, dim, sk, key, bounds=(low, high))
    if not versions:
        return _counted(cand.select(*columns).withColumns({"_new": F.lit(True), "_stored": F.lit(False), "_drop": F.lit(False)}), columns)
    stored = dim.select(*columns).withColumn("_new", F.lit(False))
    changeable = stored if overwrite else stored.where(F.col(end).isNull())
    stacked = changeable.unionByName(cand.select(*columns).withColumn("_new", F.lit(True)))
    ordered = _by_key(key, start)
    # the same ordering as ``ordered`` with a frame over the whole key, so every window shares one sort
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    derived = {
        "_stored": F.max((~F.col("_new")).cast("int")).over(whole) == F.lit(1),
        "_drop": F.col("_new") & same_as_previous(tracked, key, start),
    }
    if overwrite:
        derived["_incoming"] = F.max(F.when(F.col("_new"), F.struct(*overwrite))).over(whole)
    # shuffled first, because the windows' structs repeat most columns and would otherwise be shuffled beside them
    staged = stacked.repartition(key).withColumns(derived)
    if overwrite:
        staged = staged.withColumns({c: F.when(F.col("_incoming").isNotNull(), F.col("_incoming")[c])
                                     .otherwise(F.col(c)) for c in overwrite})
    # a candidate is the last version of its key, so only a last version can be dropped
    staged = staged.withColumn(end, F.lead(F.when(~F.col("_drop"), F.col(start))).over(ordered))
    if not overwrite:
        closed = stored.where(F.col(end).isNotNull())
        staged = staged.unionByName(closed.withColumns({"_stored": F.lit(True), "_drop": F.lit(False)}))
    return _counted(staged, columns)


def _counted(staged: DataFrame, columns: list[str]) -> LoadResult:
    """The kept versions of a load, and the counts that writing them yields."""
    counts = Observation()
    staged = staged.observe(
        counts, F.count_if(~F.col("_new")).alias("rows_before"), F.count_if(F.col("_new")).alias("inserted"),
        F.count_if(F.col("_new") & F.col("_drop")).alias("deleted"),
        F.count_if(F.col("_new") & F.col("_stored")).alias("updated"))
    return LoadResult(staged.where(~F.col("_drop")).select(*columns), counts)
