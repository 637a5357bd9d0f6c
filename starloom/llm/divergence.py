"""How far the sources of a language differ in their words, and which words set a source apart.

Terms that enough documents of a language use are kept, and every group of one language and source, like every
language as a whole, gives each of them a share: its smoothed frequency in billionths. All numbers are whole.

A source's telling terms are found from few cells instead of many terms: terms with the same count in the group and in
the language have the same shares, so the difference is evaluated once per cell. Cells of equal difference are
merged and ranked by how many terms lie above them. Only the terms of the cells that reach the report are looked up.
Distances between sources add up the differences of all terms, in blocks of terms that hold every source's share.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.common import joinable, saved
from starloom.llm.letters import word_cutter

TERM_CHARACTERS = "abcdefghijklmnopqrstuvwxyz"
LEAST_DOCUMENTS = 30
MOST_TERMS = 50
SHARES = 1_000_000_000
SMOOTHING = 5
#: Counters a task holds before it hands them on.
HELD = 500_000
#: Shares in one block, and terms at least, however many sources there are.
BLOCK_SHARES = 200_000
BLOCK_TERMS = 100
GROUP = ["lang", "source"]


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences and documents, added up within each task; keys repeat between tasks."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms_of = word_cutter(TERM_CHARACTERS)
        found: defaultdict = defaultdict(lambda: (Counter(), Counter()))

        def rows() -> Iterator[pd.DataFrame]:
            for (lang, source), (n, docs) in found.items():
                if not n:
                    continue
                yield pd.DataFrame({"lang": lang, "source": source, "term": [t.decode() for t in n], "n": list(n.values()),
                                    "docs": [docs[t] for t in n]})
            found.clear()

        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                terms = terms_of(text)
                n, docs = found[lang, source]
                n.update(terms)
                docs.update(set(terms))
                if len(n) > HELD:
                    yield from rows()
            if sum(len(n) for n, _ in found.values()) > HELD:
                yield from rows()
        yield from rows()

    return docs.mapInPandas(count, "lang string, source string, term string, n long, docs long")


def share(count: Column | str, total: Column | str, terms: Column | str) -> Column:
    """One plus the smoothed share of a count in billionths, rounded down; exact beyond 64 bits."""
    whole = lambda c: (F.col(c) if isinstance(c, str) else c).cast("decimal(20,0)")
    above = (whole(count) + SMOOTHING).cast("decimal(22,0)") * F.lit(SHARES).cast("decimal(10,0)")
    below = whole(total) + (whole(terms) * SMOOTHING).cast("decimal(22,0)")
    return F.call_function("div", above.cast("decimal(38,0)"), below.cast("decimal(38,0)")) + 1


def kept_terms(docs: DataFrame, least: int) -> DataFrame:
    """``lang, source, term, n, lang_n`` for the terms that at least ``least`` documents of the language use."""
    # one shuffle by language and term serves the sums per source and those of the language
    counts = term_counts(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    return counts.withColumns({"lang_n": F.sum("n").over(term), "docs": F.sum("docs").over(term)}).where(
        F.col("docs") >= least).select("lang", "source", "term", "n", "lang_n")


def group_totals(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """``lang, source, total, lang_total, terms, sources`` for every group that has documents."""
    groups = docs.select(*GROUP).distinct()
    totals = kept.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    # a term's rows are one per source; its first source counts it
    terms = kept.groupBy("lang", "term").agg(F.sum("n").alias("n")).groupBy("lang").agg(
        F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_total"))
    sources = groups.groupBy("lang").agg(F.count(F.lit(1)).alias("sources"))
    return groups.join(totals, GROUP, "left").join(terms, "lang", "left").join(sources, "lang").fillna(
        0, ["total", "terms", "lang_total"])


def source_distances(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value``: the sum of all terms' differences between each two sources of a language."""
    size = F.greatest(F.lit(BLOCK_TERMS), F.floor(F.lit(BLOCK_SHARES) / F.col("sources")))
    groups = groups.where("sources > 1").withColumn("blocks", F.ceil(F.col("terms") / size).cast("int"))
    base = groups.select(*GROUP, F.explode(F.sequence(F.lit(0), F.greatest(F.col("blocks") - 1, F.lit(0)))).alias("block"),
                         F.lit(None).cast("string").alias("term"),
                         F.when(F.col("terms") > 0, share(F.lit(0), "total", "terms")).otherwise(0).alias("share"))
    shares = kept.join(joinable(groups), GROUP).select(
        *GROUP, F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int").alias("block"), "term",
        share("n", "total", "terms").alias("share"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        absent = rows[rows["term"].isna()].sort_values("source")
        present = rows[rows["term"].notna()]
        sources = absent["source"].to_numpy()
        place, terms = pd.factorize(present["term"])
        table = np.tile(absent["share"].to_numpy(dtype=np.int64), (len(terms), 1))
        table[place, np.searchsorted(sources, present["source"].to_numpy())] = present["share"]
        others = ~np.eye(len(sources), dtype=bool)
        value = np.array([np.abs(table - table[:, i:i + 1]).sum(axis=0) for i in range(len(sources))])
        first, second = others.nonzero()
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "source": sources[first], "item": sources[second], "value": value[others]})

    parts = base.unionByName(shares).groupBy("lang", "block").applyInPandas(
        compare, "lang string, source string, item string, value long")
    return parts.groupBy(*GROUP, "item").agg(F.sum("value").alias("value"))


def telling_terms(kept: DataFrame, groups: DataFrame, most: int) -> DataFrame:
    """``lang, source, item, value, rank``: the terms whose share in the group is furthest above the language's."""
    cell = [*GROUP, "n", "lang_n"]
    cells = kept.groupBy(*cell).agg(F.count(F.lit(1)).alias("terms_in_cell")).join(joinable(groups), GROUP)
    above = share("n", "total", "terms") - share("lang_n", "lang_total", "terms")
    cells = saved(cells.select(*cell, "terms_in_cell", above.alias("value")).where("value > 0"))
    values = cells.groupBy(*GROUP, "value").agg(F.sum("terms_in_cell").alias("terms_here"))
    best = Window.partitionBy(*GROUP).orderBy(F.col("value").desc())
    # each value has a term at least, so no more values than terms can be needed
    values = values.withColumn("place", F.row_number().over(best)).where(F.col("place") <= most)
    values = values.withColumn("before", F.sum("terms_here").over(best) - F.col("terms_here")).where(F.col("before") < most)
    chosen = saved(cells.join(values.select(*GROUP, "value"), [*GROUP, "value"]).select(*cell, "value"))
    order = Window.partitionBy(*GROUP).orderBy(F.col("value").desc(), F.col("term"))
    return kept.join(joinable(chosen), cell).withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= most).select(*GROUP, F.col("term").alias("item"), "value", "rank")


def source_divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, most: int = MOST_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every language and source that has documents.

    Part ``pair`` lists all other sources of the language by their distance, largest first. Part ``term`` lists up to
    ``most`` terms that the source uses more than its language does, by how much more. Equal values go by the UTF-8
    bytes of the item. ``docs`` has ``text``, ``lang`` and ``source``; NULLs count as empty strings, which form groups
    of their own, and other columns are not read. Repeated rows count each. A language without kept terms has
    distances of 0 and no telling terms; an empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = saved(kept_terms(docs, least))
    groups = saved(group_totals(docs, kept))
    furthest = Window.partitionBy(*GROUP).orderBy(F.col("value").desc(), F.col("item"))
    pairs = source_distances(kept, groups).withColumn("rank", F.row_number().over(furthest))
    listed = lambda rows, part: rows.select(*GROUP, F.lit(part).alias("part"), "item", "value", "rank")
    return listed(pairs, "pair").unionByName(listed(telling_terms(kept, groups, most), "term"))
