"""Connected components of a link table that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import saved


def components(links: DataFrame, a: str = "a", b: str = "b", max_rounds: int = 100) -> DataFrame:
    """``node, component`` for every node of the links; ``component`` is the smallest node it reaches.

    Alternating star rounds: each node hands its larger neighbours, then its smaller ones, to the smallest
    neighbour it knows, until every node points straight at its component's smallest node. The number of
    links never grows and the number of rounds grows with the logarithm of the graph's size. Rounds are
    saved in the shared folder. Direction, repeats and self-links don't matter; NULL ends are dropped.
    """
    x, y = F.col(a), F.col(b)
    edges = saved(links.where(x != y).select(F.greatest(x, y).alias("u"), F.least(x, y).alias("v")).distinct())
    before = None
    for _ in range(max_rounds):
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = saved(large)
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        handed = large.join(smallest, "u").select(
            F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v"))))
            .alias("e")).select("e.*").where("u != v").distinct()
        edges = saved(handed)
        now = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = now
    raise RuntimeError("components did not converge")
