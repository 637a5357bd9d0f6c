"""Quality statistics and verdicts against plain Python."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from starloom.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    text = text or ""
    tokens = WORD.findall(text)
    starts = range(len(tokens) - 7)
    seen = Counter(tuple(tokens[i:i + 8]) for i in starts)
    repeated = {j for i in starts if seen[tuple(tokens[i:i + 8])] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    failed = len(tokens) < 20 or 100 * len(repeated) > 30 * len(tokens)
    return (len(tokens), sum(map(len, tokens)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)),
            len(repeated), failed)


COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")


def test_statistics_of_odd_documents(odd_docs):
    for row in quality.judge(odd_docs).collect():
        assert tuple(row[c] for c in COLUMNS) == expected(row["text"]), row["doc_id"]
        assert not (row["base_failed"] and row["kept"])


def test_junk_goes_and_prose_stays(spark):
    # made-up texts: prose, then one kind of junk each
    prose = " ".join(f"word{i} goes with{i % 7} others" for i in range(60))
    junk = [" ".join(f"{w}###" for w in prose.split()), prose.upper(), " ".join(w for w in "abcde" for _ in range(7)),
            " | ".join(prose.split())]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([prose, *junk])], "doc_id int, text string")
    assert [r["kept"] for r in quality.judge(rows).orderBy("doc_id").collect()] == [True] + [False] * len(junk)


def test_cascade_puts_cheap_and_selective_rules_first(spark):
    rows = spark.range(200).select(F.col("id").alias("doc_id"))
    never, always = F.col("doc_id") < 0, F.col("doc_id") >= 0
    assert quality.plan_cascade(rows, {"never": never, "always": always}) == ["always", "never"]


def test_empty_table_and_clashing_columns(no_docs, odd_docs):
    assert quality.judge(no_docs).count() == 0
    clash = odd_docs.withColumn("words", F.lit("x")).withColumn("kept", F.lit(3)).withColumn("n_words", F.lit("y"))
    assert quality.judge(clash).count() == odd_docs.count()


def test_doubled_words_are_judged_alike_at_any_length(spark):
    rows = [(n, " ".join(f"word{i} word{i}" for i in range(n))) for n in (20, 99, 101, 5_000)]
    got = quality.judge(spark.createDataFrame(rows, "doc_id int, text string"))
    assert [r["kept"] for r in got.collect()] == [False] * len(rows)


def test_other_columns_stay(odd_docs):
    assert quality.judge(odd_docs.withColumn("words", F.lit("x"))).where("words = 'x'").count() == odd_docs.count()
