"""Toxicity of documents from their nearest labelled examples.

Documents and examples are TF-IDF vectors over every word of the examples. A term that occurs in toxic examples far
beyond chance weighs five times as much, so that examples alike in tone come before examples alike in topic;
beginnings of words are terms too where they lean toxic, which catches inflected and compound forms.

The examples stand in an inverted index: each term has a sparse posting list, cut into blocks of examples that keep
the term's largest weight. For a document the blocks are visited in the order of the best cosine they could hold, and
the search ends when no block left can beat the neighbours found: the result is exact. Neighbours vote with their
similarity; the share of toxic votes is calibrated on the examples, each scored without itself.

The number of examples is bounded, and with it the index, so every executor can hold it at any corpus size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import saved
from starloom.llm.mixing import uniform

MAX_EXAMPLES = 4_000
MIN_TOXIC = 4
NEIGHBOURS = 15
BLOCK = 128
#: Blocks searched first; all that may still beat what they hold are then searched together.
FIRST_BLOCKS = 2
#: More than the rounding errors of a cosine.
ROUNDING = 1e-5
#: A term that at least one in so many examples holds is stored as a full row instead of a sparse list.
COMMON = 16
STEMS = (4, 5, 6, 7)
#: Marks the beginning of a word, as opposed to the whole word.
STEM = " "
#: Evidence from which a term counts as leaning toxic, and how many times such a term weighs.
EVIDENCE = 20.0
LEANING = 5.0
EDGES = ".,;:!?\"'()[]"


def stems_of(word: str) -> list[str]:
    return [word[:n] + STEM for n in STEMS if len(word) >= n]


def term_counts(examples: DataFrame) -> DataFrame:
    """``term, stem, n, n_toxic``: how many of the examples (``text, toxic``) hold each word and beginning of a word."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for stem in (False, True):
                every, toxic = Counter(), Counter()
                for text, label in zip(batch["text"], batch["toxic"]):
                    terms = {w.strip(EDGES) for w in set((text or "").lower().split())}
                    if stem:
                        terms = {s for w in terms for s in stems_of(w)}
                    every.update(terms)
                    if label:
                        toxic.update(terms)
                yield pd.DataFrame({"term": list(every), "stem": stem, "n": list(every.values()),
                                    "n_toxic": [toxic[t] for t in every]})

    parts = examples.select("text", "toxic").mapInPandas(count, "term string, stem boolean, n long, n_toxic long")
    return parts.groupBy("term", "stem").agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))


def term_weights(counts: DataFrame, n: int, n_toxic: int) -> DataFrame:
    """``term, weight``: inverse document frequency, ``LEANING`` times as much for terms that lean toxic.

    Every word of the examples is kept; beginnings of words only where they lean toxic.
    """
    others = (F.col("n") - F.col("n_toxic") + 0.5) / (n - n_toxic + 1)
    lift = F.log(F.col("n_toxic") / max(1, n_toxic) / others)
    evidence = F.col("n_toxic") * lift
    leans = (F.col("n_toxic") >= MIN_TOXIC) & (lift > 1) & (evidence > EVIDENCE)
    idf = F.log((1 + n) / (1 + F.col("n"))) + 1
    return counts.where(~F.col("stem") | leans).select("term", F.when(leans, idf * LEANING).otherwise(idf).alias("weight"))


def joined_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``start..end-1``, one range after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


@dataclass
class Terms:
    """The terms of the examples with their numbers, and the weights by number."""

    number: dict[str, int]
    weights: np.ndarray

    def __post_init__(self):
        self.heads = {t[:STEMS[0]] for t in self.number if t.endswith(STEM)}  # few words begin like a stem

    def vector(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the text's terms and their TF-IDF weights, scaled to length 1."""
        number, heads, counts = self.number, self.heads, {}
        for word, times in Counter((text or "").lower().split()).items():
            word = word.strip(EDGES)
            if word in number:
                counts[number[word]] = counts.get(number[word], 0) + times
            if word[:STEMS[0]] in heads:
                for stem in stems_of(word):
                    if stem in number:
                        counts[number[stem]] = counts.get(number[stem], 0) + times
        terms = np.fromiter(counts, np.int64, len(counts))
        values = (1 + np.log(np.fromiter(counts.values(), np.float64, len(counts)))) * self.weights[terms]
        return terms, values / max(np.sqrt(values @ values), 1e-300)


@dataclass
class Index:
    """Block-max inverted index over the examples.

    Term ``t`` owns the blocks ``term_at[t]..term_at[t+1]-1``; block entry ``b`` covers the examples of number
    ``block[b]``, has the largest weight ``best[b]`` and owns the postings ``block_at[b]..block_at[b+1]-1``. A common
    term owns no blocks but the row ``row[t]`` of ``common``, its weight in every example; ``row`` is -1 for others.
    """

    terms: Terms
    term_at: np.ndarray
    block: np.ndarray
    best: np.ndarray
    block_at: np.ndarray
    example: np.ndarray
    weight: np.ndarray
    row: np.ndarray
    common: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    votes: np.ndarray = field(default_factory=lambda: np.empty(0))
    chances: np.ndarray = field(default_factory=lambda: np.empty(0))

    @classmethod
    def of(cls, terms: Terms, vectors: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, toxic: np.ndarray) -> Index:
        """Index the vectors of examples; those that share their commonest term, and so mostly their language, stand side by side."""
        commonest = np.array([t[np.argmin(terms.weights[t])] if len(t) else -1 for t, _ in vectors], dtype=np.int64)
        order = np.lexsort((ids, commonest))
        vectors = [vectors[i] for i in order]
        term = np.concatenate([np.empty(0, np.int64), *[t for t, _ in vectors]]).astype(np.int32)
        weight = np.concatenate([np.empty(0), *[w for _, w in vectors]]).astype(np.float32)
        example = np.repeat(np.arange(len(vectors), dtype=np.int32), [len(t) for t, _ in vectors])
        often = np.bincount(term, minlength=len(terms.weights)) * COMMON > len(vectors)
        row = np.where(often, np.cumsum(often) - 1, -1)
        common = np.zeros((int(often.sum()), -(-len(vectors) // BLOCK) * BLOCK), np.float32)
        full = often[term]
        common[row[term[full]], example[full]] = weight[full]
        term, weight, example = term[~full], weight[~full], example[~full]
        by_term = np.argsort(term, kind="stable")
        term, weight, example = term[by_term], weight[by_term], example[by_term]
        block = example // BLOCK
        first = np.flatnonzero(np.diff(term, prepend=-1) | np.diff(block, prepend=-1))
        return cls(terms, np.searchsorted(term[first], np.arange(len(terms.weights) + 1)), block[first],
                   np.maximum.reduceat(weight, first) if len(first) else weight, np.append(first, len(term)), example, weight,
                   row, common, ids[order], toxic[order])

    def nearest(self, terms: np.ndarray, values: np.ndarray, k: int = NEIGHBOURS, skip: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and cosines of the ``k`` examples nearest to the vector, best first, ties by id; none with cosine zero.

        The example whose id is ``skip`` is left out.
        """
        if not len(terms) or not len(self.ids):
            return np.empty(0, np.int64), np.empty(0)
        values, rows = values.astype(np.float32), self.row[terms]
        # common terms give exact sums for every example, the others bounds for every block
        base = np.einsum("i,ij->j", values[rows >= 0], self.common[rows[rows >= 0]]).reshape(-1, BLOCK)
        starts, ends = self.term_at[terms], self.term_at[terms + 1]
        entries, value = joined_ranges(starts, ends), np.repeat(values, ends - starts)
        block = self.block[entries]
        bounds = np.bincount(block, value * self.best[entries], len(base)) + base.max(axis=1) + ROUNDING
        order = np.argsort(-bounds, kind="stable")
        found, cosines, at, width = np.empty(0, np.int64), np.empty(0), 0, FIRST_BLOCKS
        while at < len(order) and (len(found) < k or bounds[order[at]] >= cosines[-1]):
            chosen = np.zeros(len(bounds), bool)
            chosen[order[at:at + width]] = True
            if len(found) == k:
                chosen &= bounds >= cosines[-1]
            own = chosen[block]
            low, high = self.block_at[entries[own]], self.block_at[entries[own] + 1]
            postings = joined_ranges(low, high)
            sums = np.bincount(self.example[postings], np.repeat(value[own], high - low) * self.weight[postings], base.size)
            sums = (sums + (base * chosen[:, None]).ravel())[:len(self.ids)]
            if skip is not None:
                sums[self.ids == skip] = 0
            numbers = np.flatnonzero(sums)
            if len(numbers) > k:
                numbers = numbers[sums[numbers] >= np.partition(sums[numbers], -k)[-k]]
            found, cosines = np.concatenate((found, numbers)), np.concatenate((cosines, sums[numbers]))
            best = np.lexsort((self.ids[found], -cosines))[:k]
            found, cosines, at, width = found[best], cosines[best], at + width, len(order)
        return found, cosines

    def vote(self, text: str | None, skip: int | None = None) -> tuple[float, np.ndarray]:
        """Share of toxic votes, each neighbour's being its cosine, and the neighbours; 0 without neighbours."""
        found, cosines = self.nearest(*self.terms.vector(text), skip=skip)
        return float(cosines @ self.toxic[found] / max(cosines.sum(), 1e-300)), found

    def score(self, vote: float) -> float:
        return float(np.interp(vote, self.votes, self.chances)) if len(self.votes) else vote


def calibration(votes: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising chances of label 1 by vote: neighbouring examples are pooled until the shares rise."""
    pools: list[list[float]] = []  # sum of votes, toxic, examples
    for i in np.argsort(votes, kind="stable"):
        pools.append([votes[i], toxic[i], 1])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    table = np.array(pools, dtype=np.float64).reshape(-1, 3)
    return table[:, 0] / table[:, 2], table[:, 1] / table[:, 2]


def train(docs: DataFrame, labels: DataFrame, most: int = MAX_EXAMPLES, seed: int = 1) -> Index:
    """Build the index from at most about ``most`` labelled documents, drawn by a hash of their ids.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; NULL is ignored). Equal texts are one example, with the label of
    the smallest id. Without labelled documents the index is empty.
    """
    known = labels.where("toxic IS NOT NULL").select("doc_id", "toxic")
    part = min(1.0, most / max(1, known.count()))
    drawn = known.where(uniform(F.col("doc_id"), seed) < part)
    # copies of one text would pass off its chance words as telling ones
    examples = saved(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").groupBy(F.xxhash64("text")).agg(
        F.min_by(F.struct("doc_id", "text", "toxic"), F.struct("doc_id", "toxic")).alias("e")).select("e.*"))
    n, n_toxic = examples.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    chosen = term_weights(term_counts(examples), n, n_toxic).toPandas().sort_values("term")
    terms = Terms({t: i for i, t in enumerate(chosen["term"])}, chosen["weight"].to_numpy(np.float32))
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(terms)

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shared.value.vector(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"], "terms": [t for t, _ in found],
                                "weights": [w for _, w in found]})

    rows = examples.mapInPandas(vectors, "doc_id long, toxic int, terms array<int>, weights array<float>").toPandas()
    shared.unpersist()
    index = Index.of(terms, list(zip(rows["terms"], rows["weights"])), rows["doc_id"].to_numpy(np.int64), rows["toxic"].to_numpy(np.int64))
    searched = context.broadcast(index)

    def votes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"vote": [searched.value.vote(t, i)[0] for i, t in zip(batch["doc_id"], batch["text"])],
                                "toxic": batch["toxic"]})

    judged = examples.mapInPandas(votes, "vote double, toxic int").toPandas()
    searched.unpersist()
    index.votes, index.chances = calibration(judged["vote"].to_numpy(), judged["toxic"].to_numpy())
    return index


def with_toxicity(docs: DataFrame, index: Index, evidence: int = 3) -> DataFrame:
    """Add ``score`` (0 to 1) and ``evidence``, the ids of the nearest examples, to every row.

    Texts that share no word with an example, NULL and empty ones among them, have no evidence and get the score of a
    document without toxic neighbours. Equal texts get equal results, and an empty table stays empty. Columns of
    ``docs`` named ``score`` or ``evidence`` are refused with an error.
    """
    if taken := {c.lower() for c in docs.columns} & {"score", "evidence"}:
        raise ValueError(f"columns would be replaced: {sorted(taken)}")
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for texts in batches:
            rows = []
            for text in texts:
                vote, found = model.vote(text)
                rows.append((model.score(vote), model.ids[found[:evidence]].tolist()))
            yield pd.DataFrame(rows, columns=["score", "evidence"])

    judged = F.pandas_udf(judge, "score double, evidence array<long>")(F.col("text"))
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), judged.alias("judged")).select("row.*", "judged.*")
