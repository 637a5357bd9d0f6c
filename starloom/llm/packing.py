"""Pack documents into training sequences of a fixed number of tokens.

Documents become pieces no longer than a sequence, and the pieces are packed by best fit in decreasing order:
each goes to the open sequence with the smallest gap that still holds it. Pieces of one length are
interchangeable, and so are equally filled sequences. The order is therefore swept in bulk steps, one per length:
the pieces of the length find their successor among the gaps, conflicts are settled by rank (the first pieces take
the gap, the others the next larger one), the gaps are updated, and the step repeats until all pieces have a place.
A step handles runs of ranks, not rows, so its size depends on the sequence length alone. The executors count and
rank the pieces and look up the run that each rank falls into; no task holds more than its share of them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import saved
from starloom.llm.tokens import ID_BYTES, token_ids
from starloom.operators.keys import number_rows

SEQUENCE = 2048
SEPARATOR = 0
PIECES = "doc_id long, piece int, start long, length long, ids binary"
PIECE_TYPES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                         ("ids", pa.binary())])
PLACED = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
RUNS = "length long, first long, last long, sequence_id long, offset long"


def cuts(tokens: int, capacity: int) -> list[tuple[int, int]]:
    """Start and end of each piece: one if the document fits, else full pieces after a first shorter one."""
    ends = list(range(tokens % capacity or capacity, tokens + 1, capacity))
    return list(zip([0, *ends], ends))


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE, separator: int = SEPARATOR) -> DataFrame:
    """``doc_id, piece, start, length, ids`` for each piece of each document.

    A document is the ids of its whole text and the separator. ``ids`` holds them as little-endian 32-bit
    numbers. A NULL or empty text is the separator alone. ``vocabulary`` is read on the executors.
    """
    ending = np.array([separator], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_ids(vocabulary).encode

        def pieces() -> Iterator[tuple]:
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                    ids = encode(text.as_py() or "") + ending
                    for i, (a, b) in enumerate(cuts(len(ids) // ID_BYTES, capacity)):
                        yield doc_id, i, a, b - a, ids[a * ID_BYTES:b * ID_BYTES]

        yield from record_batches(pieces(), PIECE_TYPES)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def record_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    """The rows in batches of at most ``size``."""
    while some := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*some), schema)], schema=schema)


def best_fit_runs(counts: Mapping[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length; runs of (length, first rank, last rank, sequence, offset).

    The pieces of a run go to consecutive sequences, the first to ``sequence``, all at the same offset. Ranks
    start at 1.
    """
    gaps: defaultdict[int, list[tuple[int, int]]] = defaultdict(list)  # room: runs of (first sequence, how many)
    rooms = 0  # bit r is set while a sequence with room r is open
    opened, runs = 0, []
    for length in sorted(counts, reverse=True):
        rank, left = 1, counts[length]
        while left:
            if fitting := rooms >> length:
                room = length + (fitting & -fitting).bit_length() - 1
            else:
                room, new = capacity, max(1, left // (capacity // length))
                gaps[room].append((opened, new))
                opened += new
            sequence, many = gaps[room].pop()
            taken = min(many, left)
            if taken < many:
                gaps[room].append((sequence + taken, many - taken))
            runs.append((length, rank, rank + taken - 1, sequence, capacity - room))
            gaps[room - length].append((sequence, taken))
            rooms = rooms | 1 << room if gaps[room] else rooms & ~(1 << room)
            rooms |= 1 << (room - length)
            rank, left = rank + taken, left - taken
    return runs


def pack(pieces: DataFrame, capacity: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id, piece, length`` and any other columns.

    Sequences are filled from offset 0 without gaps between pieces. Repeated rows are packed as often as they
    occur. Lengths must lie between 1 and ``capacity``. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    ranked = number_rows(pieces, ["doc_id", "piece"], group="length", name="_rank")
    counts = {int(r[0]): int(r[1]) for r in ranked.groupBy("length").count().collect()}  # a row per length at most
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    runs = spark.createDataFrame(best_fit_runs(counts, capacity), RUNS).withColumnRenamed("length", "_length").withColumnRenamed(
        "sequence_id", "_sequence").withColumnRenamed("offset", "_offset")
    within = (F.col("length") == F.col("_length")) & F.col("_rank").between(F.col("first"), F.col("last"))
    return (
        ranked.join(F.broadcast(runs), within)
        .withColumn("sequence_id", F.col("_sequence") + F.col("_rank") - F.col("first")).withColumn("offset", F.col("_offset"))
        .drop("_rank", "_length", "_sequence", "_offset", "first", "last")
    )


def packed_documents(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE, separator: int = SEPARATOR) -> DataFrame:
    """``doc_id, piece, start, length, ids, sequence_id, offset``: training sequences with their token ids, piece by piece.

    The ids of a sequence are those of its pieces in order of ``offset``. Lengths alone decide the places, so the ids,
    several times larger than anything else, are never sorted or saved: once the places are known, they meet the texts,
    which are encoded again on the way out. ``docs`` must be a stored table, because its rows are told apart by
    where they are stored; repeated rows, ids and missing ids are fine. If a row changed in between, the job fails.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("_row"), F.col("doc_id").cast("long"), "text")
    lengths = token_pieces(rows.select(F.col("_row").alias("doc_id"), "text"), vocabulary, capacity, separator)
    placed = pack(saved(lengths.select("doc_id", "piece", "length")), capacity)
    places = placed.groupBy(F.col("doc_id").alias("_row")).agg(
        F.sort_array(F.collect_list(F.struct("piece", "length", "sequence_id", "offset"))).alias("places"))
    ending = np.array([separator], dtype="<u4").tobytes()
    schema = pa.schema([*PIECE_TYPES, ("sequence_id", pa.int64()), ("offset", pa.int64())])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_ids(vocabulary).encode

        def pieces() -> Iterator[tuple]:
            for batch in batches:
                for doc_id, text, places in zip(batch["doc_id"].to_pylist(), batch["text"], batch["places"]):
                    ids, start = encode(text.as_py() or "") + ending, 0
                    for place in places.as_py():
                        end = start + place["length"]
                        yield (doc_id, place["piece"], start, place["length"], ids[start * ID_BYTES:end * ID_BYTES],
                               place["sequence_id"], place["offset"])
                        start = end
                    if start * ID_BYTES != len(ids):
                        raise ValueError("a document changed while it was packed")

        yield from record_batches(pieces(), schema)

    return rows.join(places, "_row").select("doc_id", "text", "places").mapInArrow(fill, PLACED)
