"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; bit ``b`` is set when more than half of the shingle hashes have it set. Two
fingerprints that differ in at most ``max_bits`` bits are linked, and documents fall into the connected
components of those links. Equal fingerprints are grouped first, so copies never pair up with each other.

The 64 bits are cut into two segments. Fingerprints at most three bits apart differ by at most one bit in one
of the segments, so it is enough to look up, per segment, the value itself and its neighbours at distance one.
Setting a cleared bit suffices for the neighbours: of two values one bit apart, one has that bit cleared.
Every candidate is verified on all 64 bits. A fingerprint sends at most 33 look-ups per segment and has at
most 43,744 neighbours within three bits, so the work per fingerprint is bounded whatever the group sizes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import saved
from starloom.llm.components import components

SEED = 42
SEGMENT_BITS = 32
_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)
_PLACES = (np.arange(8) * 256).astype(np.int64)


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The fingerprint of one text as a signed 64-bit number; 0 for a text without words."""
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    hash_of = xxhash.xxh64_intdigest
    if len(tokens) <= shingle:
        hashes = np.array([hash_of(joined, SEED)], dtype=np.uint64)
    else:
        ends = np.cumsum(np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens)) + 1)
        starts = np.concatenate(([0], ends[:-shingle])).tolist()
        stops = (ends[shingle - 1:] - 1).tolist()
        hashes = np.fromiter((hash_of(joined[a:b], SEED) for a, b in zip(starts, stops)),
                             dtype=np.uint64, count=len(starts))
    seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _PLACES).ravel(), minlength=2048)
    ones = (seen.reshape(8, 256) @ _BITS).ravel()
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """Add the column ``fingerprint`` (long)."""

    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", F.pandas_udf(fingerprints, "long")(F.col(text)))


def linked_fingerprints(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``(a, b)`` of different fingerprints at most ``max_bits`` (up to 3) bits apart."""
    if not 0 <= max_bits <= 3:
        raise ValueError("two segments with balls of radius one find pairs up to three bits apart")
    low = F.col("fingerprint").bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1))
    high = F.shiftrightunsigned("fingerprint", SEGMENT_BITS)
    segments = distinct.select("fingerprint", F.posexplode(F.array(low, high)).alias("segment", "value"))
    flips = F.array(*[F.lit(1 << bit) for bit in range(SEGMENT_BITS)])
    cleared = F.filter(flips, lambda flip: F.col("value").bitwiseAND(flip) == 0)
    ball = F.concat(F.array("value"), F.transform(cleared, lambda flip: F.col("value").bitwiseOR(flip)))
    probes = segments.select(F.col("fingerprint").alias("a"), "segment", F.explode(ball).alias("value"))
    table = segments.withColumnRenamed("fingerprint", "b")
    return (
        probes.join(table, ["segment", "value"])
        .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    ``component_id`` is the smallest id reachable over links, the document's own included. Texts without
    words (NULL, empty, blank) have fingerprint zero and are linked like any other. Repeated rows are
    returned as often as they occur. NULL ids are ignored when the smallest id is chosen.
    """
    prints = saved(with_fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")),
                                     "text", shingle).select("doc_id", "fingerprint"))
    groups = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    members = components(linked_fingerprints(groups.select("fingerprint"), max_bits))
    linked = groups.join(members.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = saved(linked.join(smallest, "component").select("fingerprint", "component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
