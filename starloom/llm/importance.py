"""Choose the documents whose words look most like those of a target collection.

Words, or runs of a few words, fall into buckets by checksum. A bucket's gain is the logarithm of how much more often
the target uses it than the documents do, in thousandths; a document's weight is the sum of its features' gains. A
draw without replacement takes the largest weights after adding Gumbel noise, which depends on the document's id alone.

Weights are summed by bits. Bit k of all of a document's bucket counts is one plane of as many bits as there are
buckets, and so is bit j of all gains. The features that share a count bit and a gain bit are the ones in the AND of
both planes; each adds 2^(k+j). Gains are in two's complement, so their highest plane counts negative. All numbers are
whole, and sums are exact in any order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import saved
from starloom.llm.letters import word_cutter
from starloom.operators.keys import number_rows

BUCKETS = 10_000
WORD_CHARACTERS = "0123456789abcdefghijklmnopqrstuvwxyz"
#: How many features' buckets a worker remembers, and of what length at most; others are computed again.
REMEMBERED = 400_000
SHORT = 64
WEIGHED = "n_words long, n_features long, weight long"


class Buckets(dict):
    """The bucket of each feature, by the checksum of its UTF-8 bytes."""

    def __init__(self, buckets: int, run: int):
        super().__init__()
        self.buckets, self.run = buckets, run
        self.words = word_cutter(WORD_CHARACTERS)

    def __missing__(self, feature: bytes) -> int:
        bucket = zlib.crc32(feature) % self.buckets
        if len(self) < REMEMBERED and len(feature) <= SHORT:
            self[feature] = bucket
        return bucket

    def of(self, text: str | None) -> tuple[int, np.ndarray]:
        """The number of words, and the bucket of every run of up to ``run`` words."""
        words = self.words(text)
        found = list(map(self.__getitem__, words))
        for n in range(2, self.run + 1):
            found += [self[b" ".join(words[i:i + n])] for i in range(len(words) - n + 1)]
        return len(words), np.array(found, dtype=np.int64)


def bucket_totals(texts: DataFrame, text: str = "text", buckets: int = BUCKETS, run: int = 1) -> DataFrame:
    """``bucket, n``: how many features of all texts fall into each bucket that has any."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, total = Buckets(buckets, run), np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for value in batch["text"]:
                total += np.bincount(known.of(value)[1], minlength=buckets)
        used = total.nonzero()[0]
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    parts = texts.select(F.col(text).alias("text")).mapInPandas(count, "bucket int, n long")
    return parts.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, text: str = "text", buckets: int = BUCKETS, run: int = 1) -> np.ndarray:
    """Gain of each bucket in thousandths: ln of its share in the target over its share in the documents.

    Every bucket counts one more than it holds, so empty ones have a gain too. Only one number per bucket reaches the
    driver, however large the tables are.
    """
    spark = docs.sparkSession
    here = bucket_totals(docs, text, buckets, run).withColumnRenamed("n", "s")
    there = bucket_totals(target, text, buckets, run).withColumnRenamed("n", "t")
    both = spark.range(buckets).select(F.col("id").cast("int").alias("bucket")).join(here, "bucket", "left").join(
        there, "bucket", "left").fillna(0).toPandas().sort_values("bucket")
    s, t = both["s"].to_numpy(dtype=np.float64), both["t"].to_numpy(dtype=np.float64)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Bit j of every value as row j, packed into 64-bit words."""
    rows = (values >> np.arange(bits)[:, None] & 1).astype(np.uint8)
    packed = np.packbits(rows, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def gain_planes(gains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The planes of signed gains in two's complement, and what a bit in each plane is worth."""
    bits = int(np.abs(gains).max(initial=0)).bit_length() + 1
    worth = 1 << np.arange(bits, dtype=np.int64)
    worth[-1] = -worth[-1]
    return planes(gains, bits), worth


def weight(found: np.ndarray, gains: tuple[np.ndarray, np.ndarray], buckets: int) -> int:
    """The sum of the gains of all buckets in ``found``, repeats counted."""
    counts = np.bincount(found, minlength=buckets)
    bits = int(counts.max(initial=0)).bit_length()
    shared = np.bitwise_count(planes(counts, bits)[:, None] & gains[0]).sum(axis=2, dtype=np.int64)
    return int((1 << np.arange(bits, dtype=np.int64)) @ shared @ gains[1])


def weights(text: Column, gains: np.ndarray, run: int = 1) -> Column:
    """``n_words``, ``n_features`` and ``weight`` of a text; all 0 for a NULL text or one without words."""
    signed, buckets = gain_planes(gains), len(gains)

    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = Buckets(buckets, run)
        for texts in batches:
            rows = []
            for value in texts:
                n, found = known.of(value.as_py())
                rows.append((n, len(found), weight(found, signed, buckets)))
            yield pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns(rows, 3)],
                                             ["n_words", "n_features", "weight"])

    return F.arrow_udf(weigh, WEIGHED)(text)


def columns(rows: list[tuple], width: int) -> Iterable[tuple]:
    return zip(*rows) if rows else [()] * width


def noise(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, drawn from the SHA-256 of the seed and the key; a NULL key counts as empty text."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 10,
             least_words: int = 20, seed: int = 2024, buckets: int = BUCKETS, run: int = 1) -> DataFrame:
    """``key, n_features, weight, score, rank`` for every document; ``rank`` is NULL for those not drawn.

    Of the documents with at least ``least_words`` words, ``percent`` per cent are drawn, rounded down: those with the
    highest scores, ties going to the smaller key, NULL keys last. Features are all runs of 1 to ``run`` words. NULL
    and empty texts have weight 0 and are never drawn. Rows with equal keys and texts tie and are drawn one by one.
    Empty tables give no rows, or gains against an empty target. Other columns of ``docs`` are not read.
    """
    gains = bucket_gains(docs, target, text, buckets, run)
    rows = docs.select(F.col(key).alias("key"), weights(F.col(text), gains, run).alias("w"))
    # written once: sorting by range reads its input twice
    rows = saved(rows.select("key", "w.*", (F.col("w.weight") + noise(F.col("key"), seed)).alias("score")))
    enough = F.col("n_words") >= least_words
    drawn = rows.where(enough).count() * percent // 100
    ranked = number_rows(rows, [(~enough).asc(), F.col("score").desc(), F.col("key").asc_nulls_last()], name="rank")
    return ranked.select(F.col("key").alias(key), "n_features", "weight", "score",
                         F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
