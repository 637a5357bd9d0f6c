"""Counts after edits equal the counts of the edited texts encoded afresh."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from starloom.llm.queries import vocabulary
from starloom.llm.token_counts import EDITS, TokenTree, leaves_of, with_edits_applied, with_token_trees
from starloom.llm.tokens import ID_BYTES, token_ids


def count(text):
    return len(token_ids(vocabulary()).encode(text)) // ID_BYTES


def test_random_edits():
    rng = random.Random(11)
    text = " ".join("".join(rng.choices("abcdé. \n'1", k=rng.randint(1, 9))) for _ in range(900))
    tree = TokenTree(leaves_of(text), count)
    for _ in range(300):
        start, length = rng.randrange(len(text) + 5), rng.choice([0, 1, 3, 40, 900])
        insert = "".join(rng.choices("xy z\n.", k=rng.choice([0, 1, 2, 30, 700])))
        tree.encoded = 0
        tree.edit(start, length, insert)
        at = min(start, len(text))
        text = text[:at] + insert + text[at + length:]
        assert "".join(tree.leaves) == text
        assert tree.tokens[1] == count(text) and tree.chars[1] == len(text)
        assert tree.encoded <= len(insert) + 2500


def test_edited_documents(spark, odd_docs, no_docs):
    made_up = [(3, 2, "new words "), (0, 0, " "), (10**6, 5, "end"), None]
    edits = F.lit(None).cast(EDITS)
    changed = F.array(*[F.lit(None).cast(EDITS[6:-1]) if e is None else F.struct(
        F.lit(e[0]).cast("long").alias("start"), F.lit(e[1]).cast("long").alias("length"), F.lit(e[2]).alias("insert")) for e in made_up])
    docs = with_token_trees(odd_docs, vocabulary())
    for column in (edits, changed):
        rows = with_edits_applied(docs.withColumn("edits", column), vocabulary()).collect()
        assert len(rows) == odd_docs.count()
        assert all(r["n_tokens"] == count(r["text"]) for r in rows)
    assert with_edits_applied(with_token_trees(no_docs, vocabulary()).withColumn("edits", edits), vocabulary()).count() == 0
