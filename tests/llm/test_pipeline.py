"""The whole pipeline over a small made-up corpus: what it returns can train a model."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np

import corpus_pipeline
from starloom.llm.queries import vocabulary
from starloom.llm.tokens import token_ids
from starloom.session import scratch_folder


def prose(stem, n):
    return " ".join(f"{stem}{i * 7 % n}" for i in range(n))


def test_sequences_hold_the_ids_of_clean_documents(spark):
    # made-up texts, one with a made-up credential
    good = {1: prose("alpha", 90), 2: prose("beta", 4_000), 3: prose("gamma", 60), 4: prose("delta", 70)}
    texts = [*good.items(), (7, good[1] + " "), (8, "### " * 50), (9, None), (4, good[4])]
    rows = [(i, t + " token=madeup12345" if i == 3 else t, "en", "s", len(t or "")) for i, t in texts]
    root = scratch_folder(spark, "corpus-test")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    out = corpus_pipeline.run(spark, root).collect()
    encode = token_ids(vocabulary()).encode
    wanted = {i: np.frombuffer(encode(t + " [secret]" if i == 3 else t), "<u4").tolist() + [0] for i, t in good.items()}
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in out:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] and ids == wanted[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        documents[r["doc_id"]].append(r["length"])
    assert documents and set(documents) <= set(good)
    for doc_id, lengths in documents.items():
        assert sum(lengths) % len(wanted[doc_id]) == 0  # whole documents, once or twice
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert max(Counter((r["doc_id"], r["piece"]) for r in out).values()) <= 2
