"""Near-duplicate embeddings by NN-descent: a neighbour graph refined through the neighbours of neighbours.

Equal vectors are merged first. The lists start from several random orders in which similar vectors lie close:
each order is cut into chunks, and every vector keeps its best partners in its chunk. A descent round then brings
together, at every vector, those that list it or are listed by it, compares them with each other and keeps the
best. Links at or above the threshold form groups.

Short lists saturate where many vectors are alike. So every comparison also says which of its vectors hang together
over links, in one row per vector: no link that was seen is lost, however many a vector has. The members of a group
are at last compared with each other block by block, which gives the number of links of each without writing out pairs.

The larger a label, the rarer two similar vectors share a chunk, and the more orders are drawn. A sample of vectors is
compared with all others to audit the groups. Rounds with new orders go on until hardly any link between groups is
missing; if that is never reached, the search fails instead of returning incomplete groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.common import saved
from starloom.llm.components import components
from starloom.llm.mixing import uniform

LISTED = 10
ORDERS = 4
PLANES = 12
CHUNK = 1024
MEETING = 64
BLOCK = 1024
AUDITED = 4096
RECALL = 0.98
#: Wanted chance that the orders of one round bring a pair at the threshold together.
FOUND = 0.99
MAX_ROUNDS = 20
#: Partners have their cosine. Rows without one say that ``id`` reaches ``other`` over links.
LISTS = "id long, other long, cosine double"


def _units(vectors: pd.Series) -> np.ndarray:
    rows = np.array(vectors.tolist(), dtype=np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Groups of equal keys from sorted batches, also those that span several batches."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        values = batch[keys].to_numpy()
        edges = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        starts = [0, *edges.tolist()]
        for a, b in zip(starts, starts[1:]):
            yield batch.iloc[a:b]
        rest = batch.iloc[starts[-1]:]
    if rest is not None and len(rest):
        yield rest


def _best(ids: np.ndarray, units: np.ndarray, most: int) -> pd.DataFrame:
    """The ``most`` best partners of each row among the others."""
    cosines = units @ units.T
    np.fill_diagonal(cosines, -2)
    most = min(most, len(ids) - 1)
    best = np.argpartition(-cosines, most - 1, axis=1)[:, :most] if most else np.empty((len(ids), 0), dtype=int)
    return pd.DataFrame({"id": np.repeat(ids, most), "other": ids[best].ravel(),
                         "cosine": np.take_along_axis(cosines, best, axis=1).ravel()})


def _reached(ids: np.ndarray, units: np.ndarray, threshold: float) -> pd.DataFrame:
    """The smallest id that each row reaches over links among the rows; rows that reach none are left out."""
    linked = units @ units.T >= threshold
    np.fill_diagonal(linked, False)
    some = np.flatnonzero(linked.any(axis=1))
    linked, ids = linked[np.ix_(some, some)], ids[some]
    order = np.argsort(ids, kind="stable")
    linked, ids = linked[np.ix_(order, order)], ids[order]
    first = np.arange(len(ids))
    while len(ids):
        least = np.minimum(first, np.where(linked, first, len(ids)).min(axis=1))
        least = least[least]
        if (least == first).all():
            break
        first = least
    other = first != np.arange(len(ids))
    return pd.DataFrame({"id": ids[other], "other": ids[first[other]], "cosine": np.nan})


def orders_for(largest: int, threshold: float) -> int:
    """Orders after which a pair at the threshold has shared a chunk with chance ``FOUND``, in a space of that size.

    A random plane leaves both vectors on one side with a chance that depends on their angle, and a chunk is what
    as many planes cut off as the space has halvings down to a chunk, and one more for the chunk's borders.
    """
    side = 1 - np.arccos(np.clip(threshold, -1, 1)) / np.pi
    together = side ** (1 + max(0.0, np.log2(max(1, largest) / CHUNK)))
    return 1 if together >= FOUND else int(np.ceil(np.log(1 - FOUND) / np.log(1 - together)))


def distinct_vectors(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``copies`` (vec_id and key) and one row per different vector: key, id, space, unit and weight.

    Vectors share a space when their labels and lengths are equal. Rows with a NULL label, or a vector that is NULL,
    empty, zero or not finite throughout, are left out.
    """
    v = F.col("embedding")
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    usable = F.col("label").isNotNull() & F.coalesce((F.size(v) > 0) & ~bad & F.exists(v, lambda x: x != 0), F.lit(False))
    space = F.xxhash64(F.col("label").cast("string"), F.size(v))
    key = F.struct(F.xxhash64(v, space).alias("a"), F.xxhash64(space, v).alias("b"))
    copies = vectors.where(usable).select("vec_id", key.alias("key"), space.alias("space"), "embedding")
    single = copies.groupBy("key", "space").agg(
        F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("weight"), F.min_by("embedding", "vec_id").alias("embedding"))
    return copies.select("vec_id", "key"), single


def chunk_lists(single: DataFrame, threshold: float, seeds: range, planes: int = PLANES) -> DataFrame:
    """Links of each vector in chunks of several random orders; best partners too in the first ``ORDERS`` orders."""
    parts = int(single.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def place(seed: int):
        def places(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in batches:
                out = np.empty(len(batch))
                sizes = batch.map(len).to_numpy()
                for size in np.unique(sizes):
                    normals = np.random.default_rng([seed, size]).normal(size=(size, planes))
                    sides = _units(batch[sizes == size]) @ normals
                    codes = (sides[:, :-1] > 0) @ (1 << np.arange(planes - 1, dtype=np.int64))
                    out[sizes == size] = codes + 1 / (1 + np.exp(-sides[:, -1]))
                yield pd.Series(out)
        return F.pandas_udf(places, "double")

    def compare(most: int):
        def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for group in _whole_groups(batches, ["space", "chunk"]):
                ids, units = group["id"].to_numpy(), _units(group["embedding"])
                yield _reached(ids, units, threshold)
                if most:
                    yield _best(ids, units, most)
        return compared

    found = None
    for seed in seeds:
        ordered = single.select("id", "space", "embedding", place(seed)("embedding").alias("place"))
        ordered = ordered.repartitionByRange(parts, "space", "place", "id").sortWithinPartitions("space", "place", "id")
        chunked = ordered.withColumn("chunk", F.floor((F.monotonically_increasing_id() % (1 << 33)) / CHUNK))
        lists = chunked.select("id", "space", "chunk", "embedding").mapInPandas(compare(LISTED if seed < ORDERS else 0), LISTS)
        found = lists if found is None else found.union(lists)
    return saved(found)


def shortened(lists: DataFrame) -> DataFrame:
    """The best ``LISTED`` partners of each vector."""
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.col("cosine").desc(), "other"))
    partners = lists.where("cosine IS NOT NULL").distinct()
    return saved(partners.withColumn("rank", rank).where(F.col("rank") <= LISTED).drop("rank"))


def descent(single: DataFrame, lists: DataFrame, threshold: float) -> DataFrame:
    """One round: vectors that meet in a neighbour's list, or list the same neighbour, are compared."""
    both = lists.select(F.col("id").alias("at"), F.col("other").alias("id")).union(
        lists.select(F.col("other").alias("at"), "id")).distinct()
    tables = both.groupBy("at").agg(F.ceil(F.count(F.lit(1)) / MEETING).alias("tables"))
    # a vector that very many others list gets several tables, so no meeting grows with the data
    seated = both.join(tables, "at").withColumn("table", F.pmod(F.xxhash64("id", "at"), F.col("tables")))
    meetings = seated.join(single.select("id", "embedding"), "id").repartition("at", "table").sortWithinPartitions("at", "table")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _whole_groups(batches, ["at", "table"]):
            if len(group) > 1:
                ids, units = group["id"].to_numpy(), _units(group["embedding"])
                yield _reached(ids, units, threshold)
                yield _best(ids, units, 4)

    return saved(meetings.select("at", "table", "id", "embedding").mapInPandas(compare, LISTS).distinct())


def links_of(lists: DataFrame) -> DataFrame:
    """The rows that say which vectors hang together."""
    return lists.where("cosine IS NULL").select("id", "other")


def grouped(single: DataFrame, links: DataFrame) -> DataFrame:
    """``single`` with the group that each vector reaches over the links."""
    reached = components(links, "id", "other").withColumnRenamed("node", "id")
    return saved(single.join(reached, "id", "left").withColumn("group", F.coalesce("component", "id")).drop("component"))


def recall(groups: DataFrame, threshold: float, audited: int = AUDITED, seed: int = 5) -> float:
    """Share of true links whose ends are in one group, from a bounded sample of vectors compared with all others.

    The share is taken per vector and averaged twice: with equal weights, and with weights that let a group of any
    size count once. The smaller average is returned, so that neither large nor small groups hide the others' gaps.
    """
    part = audited / max(1, groups.count())
    sample = groups.where(uniform(F.col("id"), seed) < part).select("id", "space", "group", "embedding").toPandas()
    if not len(sample):
        return 1.0
    spaces = {s: (g["id"].to_numpy(), g["group"].to_numpy(), _units(g["embedding"])) for s, g in sample.groupby("space")}

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for space, rows in batch.groupby("space"):
                if space not in spaces:
                    continue
                ids, own, units = spaces[space]
                true, joined = np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)
                for low in range(0, len(rows), BLOCK):
                    some = rows.iloc[low:low + BLOCK]
                    links = (_units(some["embedding"]) @ units.T >= threshold) & (some["id"].to_numpy()[:, None] != ids)
                    true += links.sum(axis=0)
                    joined += (links & (some["group"].to_numpy()[:, None] == own)).sum(axis=0)
                linked = true > 0
                yield pd.DataFrame({"id": ids[linked], "true": true[linked], "joined": joined[linked]})

    rows = groups.select("id", "space", "group", "embedding").mapInPandas(compare, "id long, true long, joined long")
    share, weight = F.col("joined") / F.col("true"), 1 / (F.col("true") + 1)
    each, once = rows.groupBy("id").agg(F.sum("true").alias("true"), F.sum("joined").alias("joined")).agg(
        F.avg(share), F.sum(share * weight) / F.sum(weight)).first()
    return 1.0 if each is None else min(each, once)


def links_within(groups: DataFrame, threshold: float) -> DataFrame:
    """``id, links``: how many other vectors of its group each vector is linked to, copies counted."""
    sizes = groups.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"), F.count(F.lit(1)).alias("n"))
    rows = groups.join(sizes.where("n > 1"), "group").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    # every pair of blocks meets once: own block first, then the one it is compared with
    paired = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "group", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "id", "weight", "embedding")
    sorted_ = paired.repartition("group", "low", "high").sortWithinPartitions("group", "low", "high")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pair in _whole_groups(batches, ["group", "low", "high"]):
            units, weights = _units(pair["embedding"]), pair["weight"].to_numpy()
            linked = units @ units.T >= threshold
            np.fill_diagonal(linked, False)
            if pair["low"].iat[0] != pair["high"].iat[0]:
                linked &= pair["own"].to_numpy()[:, None] != pair["own"].to_numpy()
            yield pd.DataFrame({"id": pair["id"], "links": linked @ weights})

    return sorted_.mapInPandas(count, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))


def complete_groups(single: DataFrame, threshold: float) -> DataFrame:
    """``single`` with the ``group`` of each vector, once the audit finds ``RECALL`` of the links inside groups."""
    largest = single.groupBy("space").count().agg(F.max("count")).first()[0] or 0
    orders = max(ORDERS, orders_for(largest, threshold))
    planes = max(PLANES, 2 + int(np.log2(max(1, largest / CHUNK))))
    lists = links = None
    for number in range(MAX_ROUNDS):
        new = chunk_lists(single, threshold, range(number * orders, (number + 1) * orders), planes)
        lists = shortened(new if lists is None else lists.union(new))
        met = descent(single, lists, threshold)
        lists = shortened(lists.union(met))
        found = links_of(new).union(links_of(met))
        groups = grouped(single, found if links is None else links.union(found))
        reached = recall(groups, threshold)
        if reached >= RECALL:
            return groups
        links = groups.where("id != group").select("id", F.col("group").alias("other"))
    raise RuntimeError(f"only {reached:.1%} of the links were found in {MAX_ROUNDS} rounds; {RECALL:.0%} are wanted")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding, label``.

    Vectors are compared only within one label. ``component_id`` is the smallest id reachable over links, and that
    vector is kept. Rows that can't be compared link with nothing. Ids should be unique; repeated ones are linked as
    copies where their vectors are equal.
    """
    copies, single = distinct_vectors(vectors)
    single = saved(single)
    groups = complete_groups(single, threshold)
    links = links_within(groups, threshold)
    result = saved(groups.join(links, "id", "left").select(
        "key", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.col("group").alias("component_id")))
    known = copies.join(result, "key").groupBy("vec_id").agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return vectors.select("vec_id").join(known, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
