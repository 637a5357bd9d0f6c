"""Mix sources to target weights by Pareto order sampling.

Every source gets a target in words. When the target exceeds the source's size, each of its documents is first
taken a certain number of whole times. The rest is drawn without replacement: documents are ranked by their
random odds divided by their inclusion odds (Rosén, 1997) and taken in that order until the target is reached.
The random number of a document is a hash of its id, so a rerun draws the same mix.

The cut in each source's order is found from sums over slices of the order and a running sum inside the one
slice that crosses the target, so no task ever holds a whole source. A document that no longer fits is skipped
and later passes fill what is left with documents that do fit. The outcome is a short list of cuts per source,
which any scan of the documents can apply row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.common import joinable, saved

SLICE_ROWS = 10_000
PASSES = 5


def uniform(key: Column, seed: int) -> Column:
    """A repeatable random number in (0, 1) for each key."""
    return (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 12) + 0.5) / float(1 << 52)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to one row per ``source`` with its ``source_size``.

    Weights go round the sources in code-point order, NULL last. The targets add up to ``share`` times all
    sizes; none exceeds ``most`` times its source's size, and what a capped source leaves goes to the others by
    weight. That is ``min(level * weight, cap)`` with one level for all, found by a running sum over the
    sources in the order in which they reach their cap. The windows sort one row per source in one task.
    """
    if not 0 < share <= most:
        raise ValueError("share must be positive and no larger than most")
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    caps = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), place)).withColumn(
        "cap", F.col("source_size") * float(most)).withColumn("full_at", F.col("cap") / F.col("weight")).withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    everything = Window.partitionBy()
    before = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    earlier = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0.0))
    level = (F.sum("source_size").over(everything) * float(share) - earlier("cap")) / (
        F.sum("weight").over(everything) - earlier("weight"))
    levels = caps.withColumn("level", level)
    # the first source that stays below its cap sets the level for itself and all after it
    first = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "place", "level"))).over(everything)
    common = first["level"]
    return levels.withColumn("target", F.coalesce(F.least(common * F.col("weight"), F.col("cap")), F.col("cap"))) \
        .select("source", "source_size", "target")


def _order(seed: int) -> Column:
    """Place in the Pareto order, in (0, 1): uniform when all documents of a source weigh the same."""
    u = uniform(F.col("doc_id"), seed)
    odds = u / (1 - u)
    mean = F.least(F.col("chance"), F.lit(1 - 1e-9))
    own = F.least(mean * F.col("weight") / F.col("mean_weight"), F.lit(1 - 1e-9))
    ratio = odds * (mean / (1 - mean)) * (1 - own) / own
    return F.when((mean > 0) & (own > 0), ratio / (1 + ratio)).otherwise(F.lit(1.0))


def plan_mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
             seed: int = 7) -> DataFrame:
    """One row per source: its size, target, whole copies and the cuts in its order.

    ``docs`` has ``doc_id, source, size, weight``: the words of each document and how much likelier than
    others of its source it should be drawn. They are read several times, so pass saved rows. An empty table gives
    an empty plan.
    """
    sources = docs.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"),
        (F.sum(F.col("size") * F.col("weight")) / F.sum("size")).alias("mean_weight"))
    targets = source_targets(sources.select("source", "source_size"), weights, share, most)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    state = (
        sources.select(F.col("source").alias("s"), "n", "mean_weight").join(targets, F.col("s").eqNullSafe(F.col("source")))
        .withColumn("whole", F.floor(ratio + 1e-9)).withColumn("chance", F.greatest(ratio - F.col("whole"), F.lit(0.0)))
        .withColumn("need", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))
        .withColumn("slices", F.floor(F.col("n") / SLICE_ROWS) + 1)
        .withColumn("cuts", F.array().cast("array<struct<size:double,place:double>>")).drop("s", "n")
    )
    state = saved(state)
    for _ in range(PASSES):
        state = saved(_fill(docs, state, seed))
    return state


def _with_state(docs: DataFrame, state: DataFrame, seed: int) -> DataFrame:
    plan = joinable(state.withColumnRenamed("source", "s"))
    return docs.join(plan, F.col("source").eqNullSafe(F.col("s"))).drop("s").withColumn("place", _order(seed)).withColumn(
        "drawn", F.exists("cuts", lambda c: (F.col("size") <= c["size"]) & (F.col("place") <= c["place"])))


def _fill(docs: DataFrame, state: DataFrame, seed: int) -> DataFrame:
    """One pass: extend each source's cuts by the first documents in its order that still fit."""
    left = _with_state(docs, state, seed).where(~F.col("drawn") & (F.col("size") > 0) & (F.col("size") <= F.col("need")))
    left = left.withColumn("slice", F.least(F.floor(F.col("place") * F.col("slices")), F.col("slices") - 1)).select(
        "source", "slice", "slices", "place", "size", "need")
    sums = left.groupBy("source", "slice", "slices", "need").agg(F.sum("size").alias("words"))
    upto = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    running = sums.withColumn("upto", F.sum("words").over(upto))
    crossing = running.where("upto > need").groupBy("source").agg(
        F.min_by(F.struct("slice", (F.col("upto") - F.col("words")).alias("before"), "slices"), "slice").alias("x"))
    crossing = joinable(saved(crossing.select(F.col("source").alias("s"), F.col("x.slice").alias("at"), "x.before",
                                              (F.col("x.slice") / F.col("x.slices") - 1e-15).alias("edge"))))
    within = left.join(crossing, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("at")))
    # rows of equal place count together, so documents with one id are drawn or left as one
    peers = Window.partitionBy("source").orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    fits = within.withColumn("upto", F.col("before") + F.sum("size").over(peers)).groupBy("source").agg(
        F.max(F.when(F.col("upto") <= F.col("need"), F.struct("place", "upto"))).alias("last"),
        F.first("edge").alias("edge"), F.first("before").alias("before"))
    cut = fits.select(F.col("source").alias("s"), F.coalesce("last.place", "edge").alias("place"),
                      F.coalesce("last.upto", "before").alias("taken"))
    totals = sums.groupBy("source").agg(F.sum("words").alias("all_left")).withColumnRenamed("source", "t")
    return (
        state.join(totals, F.col("source").eqNullSafe(F.col("t")), "left").join(cut, F.col("source").eqNullSafe(F.col("s")), "left")
        .withColumn("cuts", F.when(F.col("all_left").isNull(), F.col("cuts")).otherwise(F.concat("cuts", F.array(F.struct(
            F.col("need").cast("double").alias("size"), F.coalesce("place", F.lit(2.0)).alias("place"))))))
        .withColumn("need", F.col("need") - F.coalesce("taken", "all_left", F.lit(0)))
        .drop("s", "t", "place", "taken", "all_left")
    )


def with_copies(docs: DataFrame, plan: DataFrame, seed: int = 7) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, how often the mix takes the document (0 to 2).

    A NULL source is a source of its own. Documents without words are taken the certain number of times.
    Repeated rows, and rows that share an id and a source, are drawn or left together.
    """
    known = _with_state(docs, plan, seed)
    drawn = F.col("drawn") & (F.col("size") > 0)
    return known.withColumn("copies", (F.col("whole") + drawn.cast("long")).cast("long")).drop(
        "whole", "chance", "need", "slices", "cuts", "place", "drawn", "mean_weight")
