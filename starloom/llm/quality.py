"""Quality rules for documents, evaluated as a cascade that stops at the first failing rule.

Every rule is a Spark expression that is true for a document to reject. A document is kept when no rule
rejects it, so the verdict does not depend on the order of the rules; the order only decides how much work
a rejected document costs. ``plan_cascade`` therefore measures on a bounded sample what each rule costs, starting from the
text, and how many documents it rejects, and puts the rules with the most rejections per second first.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import let, saved, words

SYMBOLS = r"[#*$%&|<>]+"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
WINDOW = 8
#: Rows of the sample on which rules are timed. The sample decides the order of the rules, never a verdict.
SAMPLE_ROWS = 1000


def repeated_words(tokens: Column) -> Column:
    """Number of words inside 8-word windows that occur at least twice in the text, the first time included.

    Windows are compared by 64-bit hashes. Sorting them brings equal windows together; the starts of
    repeated windows, in text order, then cover ``min(8, distance to the next start)`` words each.
    """
    # hashes of 1, 2, 4 and then 8 words, each from two of the step before
    singles = F.transform(tokens, lambda w: F.xxhash64(w))
    pairs = let(singles, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + 1))))
    fours = let(pairs, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + 2))))
    eights = let(fours, lambda h: F.transform(F.slice(h, 1, F.size(tokens) - WINDOW + 1),
                                              lambda x, i: F.xxhash64(x, F.get(h, i + 4))))

    def covered(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(s: Column) -> Column:
            twice = F.filter(s, lambda x, i: F.coalesce(
                (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"]),
                x["h"] == F.get(s, i - 1)["h"], x["h"] == F.get(s, i + 1)["h"], F.lit(False)))
            return F.sort_array(F.transform(twice, lambda x: x["i"]))

        def total(starts: Column) -> Column:
            spans = F.transform(starts, lambda p, i: F.least(
                F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW))))
            return F.aggregate(spans, F.lit(0).cast("long"), lambda a, x: a + x)

        return let(let(ordered, repeated), total)

    counted = let(eights, lambda found: F.when(
        F.size(F.array_distinct(found)) == F.size(found), F.lit(0).cast("long")).otherwise(covered(found)))
    return F.when(F.size(tokens) < WINDOW, F.lit(0).cast("long")).otherwise(counted)


def repeated_lines(text: Column) -> Column:
    """Number of lines that hold a word and equal an earlier line."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD_CHARACTER))
    return let(lines, lambda kept: (F.size(kept) - F.size(F.array_distinct(kept))).cast("long"))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the array ``_words`` and the counts that the rules use. A NULL text counts as an empty one."""
    body = F.coalesce(F.col(text), F.lit(""))
    return (
        docs.withColumn("_words", words(F.col(text)))
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_symbols", (F.length(body) - F.length(F.regexp_replace(body, SYMBOLS, ""))).cast("long"))
        .withColumn("n_dup_lines", repeated_lines(body))
        .withColumn("n_repeat_words", repeated_words(F.col("_words")))
    )


def base_failed() -> Column:
    """Fewer than 20 words, or more than 30% of the words in repeated windows."""
    return (F.col("n_words") < 20) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30)


def rules(text: str = "text") -> dict[str, Column]:
    """The rules by name, over the columns of ``text_statistics``; true rejects the document."""
    body = F.coalesce(F.col(text), F.lit(""))
    n = F.col("n_words")
    tokens = F.col("_words")
    stutter = F.size(F.filter(tokens, lambda w, i: (i > 0) & (w == F.get(tokens, i - 1))))
    lines = F.length(body) - F.length(F.replace(body, F.lit("\n"), F.lit(""))) + 1
    return {
        "too_short_or_repeated": base_failed(),
        "symbols": F.col("n_symbols") * 5 > n,
        "word_length": (F.col("word_chars") < n * 2) | (F.col("word_chars") > n * 15),
        "repeated_lines": F.col("n_dup_lines") * 2 > lines,
        "shouting": (F.upper(body) == body) & (F.lower(body) != body),
        "stutter": stutter * 5 > n,
    }


def plan_cascade(sample: DataFrame, named: Mapping[str, Column]) -> list[str]:
    """Order the rules by rejected documents per second of work, measured on the rows of ``sample``.

    A rule's time includes the statistics that it needs, and no others.
    """
    rejected = sample.agg(*[F.avg(rule.cast("double")).alias(name) for name, rule in named.items()]).first()
    cost = {}
    for name, rule in named.items():
        started = time.perf_counter()
        sample.agg(F.count_if(rule)).first()
        cost[name] = time.perf_counter() - started
    return sorted(named, key=lambda name: (-(rejected[name] or 0.0) / cost[name], name))


def judge(docs: DataFrame, text: str = "text", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Add the statistics, ``base_failed`` and ``kept`` to every document.

    NULL and empty texts have no words and are rejected. Repeated rows get the same verdict. An empty
    table gives an empty result. Columns of ``docs`` that carry the name of a statistic are replaced.
    """
    stats = text_statistics(docs, text)
    named = rules(text)
    texts = docs.select(F.col(text).alias(text))
    # about so many rows, drawn from the whole table; they stay on the executors
    sample = saved(texts.sample(min(1.0, sample_rows / max(texts.count(), 1)), seed=1))
    rejected = F.lit(False)
    for name in reversed(plan_cascade(text_statistics(sample, text), named)):
        rejected = F.when(F.coalesce(named[name], F.lit(False)), F.lit(True)).otherwise(rejected)
    return stats.withColumn("base_failed", base_failed()).withColumn("kept", ~rejected).drop("_words")
