"""Odd documents that every operator must handle."""

from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
LINE = "The quick brown fox jumps over the lazy dog near the old stone bridge today. "


def odd_rows() -> list[tuple]:
    """Made-up rows: NULLs, blank, short, very long, repeated and mixed-script texts."""
    texts = [None, "", " \t\n ", "one", "one two", "ÀÉÎ öß 漢字 \U0001F600 mixed scripts", LINE, LINE * 40,
             "\n".join([LINE] * 5 + ["", " ", "last line"]), " ".join(f"w{i}" for i in range(30_000)),
             "a b c d e f g h i a b c d e f g h", "no break space", "tab\tand\rreturn\x0bvt\x0cff",
             "x" * 50_000, "double  space and\n\nblank lines  here "]
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return rows + [rows[6], rows[6], (100, None, None, None, None), (101, LINE, None, None, None)]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(odd_rows(), DOCS).repartition(4).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
