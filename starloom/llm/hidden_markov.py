"""A hidden Markov language model over whole corpora.

A text is its lower-cased words and an end mark. Each of the ``FREQUENT`` most frequent words is a symbol of its own;
all others share a symbol per ending, and within it a word's chance follows its count plus one, with one more for
words never seen. The states' chances over symbols and of following each other are learnt from all training texts. First,
Spark counts which groups of words follow each other; these counts, of bounded number, tell the states apart. Then come
rounds of Baum-Welch, each task adding up its expected counts and Spark summing them. The likelihood of a text is
exact: the forward recursion is scaled at every step and runs over the whole text.

What executors hold is bounded by the number of symbols. The counts of rare words grow with the corpus, so they stay
a table and meet the texts in a join.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import saved

END = "\n"  # no word holds white space
FREQUENT = 60_000
ENDINGS = 2_048
STATES = 8
GROUPED_WORDS = 448  # the most frequent words, each a group of its own while the states are told apart
GROUPED_ENDINGS = 64
GROUP_ROUNDS = 200
ROUNDS = 2
SEGMENT = 256
SMOOTHING = 50.0
HASH_SEED = 42


def ending(word: bytes) -> int:
    """The shared symbol of a rare word, by its last three bytes."""
    return zlib.crc32(word[-3:]) % ENDINGS


@dataclass
class Model:
    symbols: dict[bytes, int]  # frequent words
    counts: np.ndarray  # of the frequent words, by symbol
    masses: np.ndarray  # per ending: counts plus one of its words, and one for unseen words
    total: int
    types: int
    start: np.ndarray = None
    follow: np.ndarray = None  # state x next state
    emit: np.ndarray = None  # symbol x state

    def encode(self, text: str | None) -> np.ndarray:
        """Symbols of a text, the end mark included; rare words as minus their place in ``rare`` minus one."""
        get = self.symbols.get
        words = (text or "").encode("utf-8", "replace").lower().split()
        self.rare = [w for w in words if w not in self.symbols]
        n = len(self.counts)
        found = [get(w) for w in words]
        if self.rare:
            found = [n + ending(w) if s is None else s for w, s in zip(words, found)]
        found.append(self.symbols.get(END.encode(), n + ending(END.encode())))
        return np.array(found, dtype=np.int32)


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, n`` over all texts; each task adds up its own words before they are shuffled."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update((text or "").encode("utf-8", "replace").lower().split())
            found[END.encode()] += len(batch)
            if len(found) > 500_000:
                yield pd.DataFrame({"word": list(found), "n": list(found.values())})
                found = Counter()
        yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    parts = texts.select("text").mapInPandas(count, "word binary, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int | None = None) -> pd.DataFrame:
    """At most about ``most`` words of the highest counts, the end mark among them.

    Words are first counted per level of frequency, so no more than the chosen ones ever leave the executors.
    """
    level = F.floor(F.log2("n") * 32)
    levels = counts.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("words")).toPandas()  # 2,048 rows at most
    levels = levels.sort_values("level", ascending=False)
    chosen = levels["level"][levels["words"].cumsum() <= (most or FREQUENT)]
    frequent = (level >= int(chosen.min())) if len(chosen) else F.lit(False)
    return counts.where(frequent | (F.col("word") == F.lit(END.encode()))).toPandas().sort_values(["n", "word"], ascending=[False, True])


def forward(model: Model, texts: list[np.ndarray]) -> np.ndarray:
    """Natural log likelihood of each symbol sequence, all advanced one symbol at a time."""
    lengths = np.array([len(t) for t in texts])
    order = np.argsort(-lengths, kind="stable")
    flat = np.concatenate([texts[i] for i in order]) if len(texts) else np.empty(0, np.int32)
    lengths = lengths[order]
    begins = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    totals = np.zeros(len(texts))
    belief = np.repeat(model.start[None], len(texts), axis=0)
    for t, n in enumerate(active):
        belief = (belief[:n] @ model.follow if t else belief[:n]) * model.emit[flat[begins[:n] + t]]
        scale = belief.sum(axis=1)
        totals[:n] += np.log(scale)
        belief /= scale[:, None]
    result = np.empty(len(texts))
    result[order] = totals
    return result


def expected_counts(model: Model, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, transitions and emissions: the Baum-Welch sums over texts cut into segments."""
    flat = np.concatenate(texts)
    firsts = np.concatenate([np.arange(0, len(t), SEGMENT) + b for t, b in zip(
        texts, np.concatenate(([0], np.cumsum([len(t) for t in texts])[:-1])))]).astype(np.int64)
    lengths = np.diff(np.append(firsts, len(flat)))
    order = np.argsort(-lengths, kind="stable")
    firsts, lengths = firsts[order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")
    emit, follow = model.emit.astype(np.float32), model.follow.astype(np.float32)
    alphas, seen = [], []
    for t, n in enumerate(active):
        chances = emit[flat[firsts[:n] + t]]
        alpha = (alphas[-1][:n] @ follow if t else model.start.astype(np.float32)) * chances
        alphas.append(alpha / alpha.sum(axis=1, keepdims=True))
        seen.append(chances)
    emissions = np.zeros((len(model.emit), len(model.start)))
    transitions = np.zeros_like(model.follow)
    beta = np.empty((0, len(model.start)), dtype=np.float32)
    places, states = [], []
    for t in range(len(active) - 1, -1, -1):
        n = active[t]
        beta = np.concatenate((beta, np.ones((n - len(beta), len(model.start)), dtype=np.float32)))
        gamma = alphas[t] * beta
        gamma /= gamma.sum(axis=1, keepdims=True)
        places.append(flat[firsts[:n] + t])
        states.append(gamma)
        if t:
            ahead = beta * seen[t]
            before = alphas[t - 1][:n]
            scale = np.einsum("ij,ij->i", before @ follow, ahead)[:, None]
            transitions += follow * (before.T @ (ahead / scale))
            beta = ahead @ follow.T
            beta /= beta.max(axis=1, keepdims=True)
    places, states_ = np.concatenate(places), np.concatenate(states)
    for k in range(len(model.start)):
        emissions[:, k] = np.bincount(places, weights=states_[:, k], minlength=len(emissions))
    return states[-1].sum(axis=0, dtype=np.float64), transitions, emissions


def updated(model: Model, starts: np.ndarray, transitions: np.ndarray, emissions: np.ndarray) -> Model:
    """New chances from expected counts; every state keeps some chance of every symbol."""
    overall = _overall(model)
    emit = (emissions + SMOOTHING * overall[:, None]) / (emissions.sum(axis=0) + SMOOTHING)
    follow = (transitions + 0.1) / (transitions + 0.1).sum(axis=1, keepdims=True)
    return replace(model, start=(starts + 0.1) / (starts + 0.1).sum(), follow=follow, emit=emit)


def _overall(model: Model) -> np.ndarray:
    """Share of each symbol among all words, counts plus one."""
    mass = np.concatenate((model.counts + 1.0, model.masses))
    return mass / mass.sum()


def word_groups(model: Model) -> np.ndarray:
    """The group of every symbol: frequent words and the end mark, which is last, alone, all others by ending."""
    endings = GROUPED_WORDS + np.arange(ENDINGS) % GROUPED_ENDINGS
    groups = np.concatenate((np.arange(len(model.counts)), endings))
    for word, symbol in model.symbols.items():
        if symbol >= GROUPED_WORDS:
            groups[symbol] = endings[ending(word)]
    groups[model.symbols[END.encode()]] = GROUPED_WORDS + GROUPED_ENDINGS
    return groups


def following_groups(texts: DataFrame, model: Model) -> np.ndarray:
    """How often each group of words is followed by each other one, over all texts."""
    shared = texts.sparkSession.sparkContext.broadcast((model, word_groups(model)))
    size = GROUPED_WORDS + GROUPED_ENDINGS + 1

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, groups = shared.value
        found = np.zeros(size * size, dtype=np.int64)
        for batch in batches:
            row = groups[np.concatenate([own.encode(text) for text in batch["text"]])] if len(batch) else groups[:0]
            within = row[:-1] != size - 1  # nothing follows an end mark
            found += np.bincount((row[:-1] * size + row[1:])[within], minlength=len(found))
        places = np.flatnonzero(found)
        yield pd.DataFrame({"place": places, "n": found[places]})

    parts = texts.select("text").mapInPandas(count, "place int, n long")
    summed = parts.groupBy("place").agg(F.sum("n").alias("n")).toPandas()  # at most one row per pair of groups
    table = np.zeros(size * size)
    table[summed["place"]] = summed["n"]
    return table.reshape(size, size)


def told_apart(follows: np.ndarray, states: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Chances of the states to follow each other, and of each group in each state, that explain neighbouring groups best.

    Expectation maximisation over the counts of neighbours: every pair of groups comes from a pair of states.
    """
    seen = (follows.sum(axis=0) + follows.sum(axis=1) + 1)[:, None]
    emit = seen * rng.uniform(0.5, 1.5, (len(follows), states))
    emit /= emit.sum(axis=0)
    both = rng.uniform(0.5, 1.5, (states, states))
    both /= both.sum()
    for _ in range(GROUP_ROUNDS):
        ratio = follows / (emit @ both @ emit.T)
        left, right = ratio @ emit @ both.T, ratio.T @ emit @ both
        both = both * (emit.T @ ratio @ emit) + 0.1
        both /= both.sum()
        emit = emit * (left + right) + SMOOTHING * seen / seen.sum()
        emit /= emit.sum(axis=0)
    return both / both.sum(axis=1, keepdims=True), emit


def train(texts: DataFrame, counts: DataFrame, states: int = STATES, rounds: int = ROUNDS, seed: int = 3) -> Model:
    """Fit a model to ``texts`` (``doc_id, text``) whose ``word_counts`` are given. Without texts it knows no word."""
    total, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = frequent_words(counts)
    symbols = {bytes(w): i for i, w in enumerate(top["word"])}
    frequent = np.array(top["n"], dtype=np.int64)
    last = F.substring("word", -3, 3)
    shares = counts.groupBy((F.crc32(F.when(F.length("word") < 3, F.col("word")).otherwise(last)) % ENDINGS).alias("ending")).agg(
        F.sum(F.col("n") + 1).alias("mass")).collect()  # at most one row per ending
    masses = np.ones(ENDINGS)
    for row in shares:
        masses[row["ending"]] += row["mass"]
    for word, n in zip(top["word"], frequent):
        masses[ending(bytes(word))] -= n + 1
    model = Model(symbols, frequent, masses, int(total), int(types))
    overall = _overall(model)[:, None]
    model = replace(model, start=np.full(states, 1 / states), follow=np.full((states, states), 1 / states), emit=np.repeat(overall, states, axis=1))
    if not total:
        return model
    groups = word_groups(model)
    follow, emit = told_apart(following_groups(texts, model), states, np.random.default_rng(seed))
    # within its group, a symbol's chance follows its share of all words
    emit = emit[groups] * overall / np.bincount(groups, weights=overall[:, 0], minlength=len(emit))[groups][:, None]
    model = replace(model, follow=follow, emit=emit / emit.sum(axis=0))
    for _ in range(rounds):
        model = updated(model, *_expected_everywhere(texts, model))
    return model


def _expected_everywhere(texts: DataFrame, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sums of the expected counts of all texts; one row per symbol comes back."""
    shared = texts.sparkSession.sparkContext.broadcast(model)
    states = len(model.start)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, sums, waiting = shared.value, None, []

        def add() -> None:
            nonlocal sums, waiting
            if waiting:
                found = np.concatenate([np.atleast_2d(x) for x in expected_counts(own, waiting)])
                sums, waiting = found if sums is None else sums + found, []

        size = 0
        for batch in batches:
            for text in batch["text"]:
                waiting.append(own.encode(text))
                size += len(waiting[-1])
                if size > 400_000:
                    add()
                    size = 0
        add()
        if sums is not None:
            rows = np.flatnonzero(sums.sum(axis=1))
            yield pd.DataFrame({"row": rows} | {f"s{k}": sums[rows, k] for k in range(states)})

    columns = [f"s{k}" for k in range(states)]
    parts = texts.select("text").mapInPandas(count, "row int, " + ", ".join(f"{c} double" for c in columns))
    summed = parts.groupBy("row").agg(*[F.sum(c).alias(c) for c in columns]).toPandas()
    table = np.zeros((1 + states + len(model.emit), states))
    table[summed["row"]] = summed[columns]
    return table[0], table[1:1 + states], table[1 + states:]


def with_likelihoods(texts: DataFrame, counts: DataFrame, model: Model) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` of every text, as log10 probabilities.

    ``base_score`` takes every word by its count plus one alone, ``score`` is the model's. A NULL or empty text is
    its end mark. Repeated rows are scored as often as they occur.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)
    schema = "doc_id long, n_tokens long, n_known long, base double, model double, rare array<long>"

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = shared.value
        n = len(own.counts)
        logs = np.concatenate((np.log10(own.counts + 1.0), np.zeros(ENDINGS)))
        within = np.concatenate((np.zeros(n), np.log10(own.masses)))
        for batch in batches:
            texts_, rare = [], []
            for text in batch["text"]:
                texts_.append(own.encode(text))
                rare.append(np.array([xxhash.xxh64_intdigest(w, HASH_SEED) for w in own.rare], dtype=np.uint64).view(np.int64))
            everything = -np.log10(own.total + own.types + 1.0)
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_tokens": [len(t) for t in texts_],
                "n_known": [int((t < n).sum()) for t in texts_],
                "base": [logs[t].sum() + len(t) * everything for t in texts_],
                "model": forward(own, texts_) / np.log(10) - [within[t].sum() for t in texts_], "rare": rare})

    # the table is saved, so the row numbers are the same in both of its uses
    scored = saved(texts.select(F.col("doc_id").cast("long"), "text").mapInPandas(score, schema)).withColumn(
        "row", F.monotonically_increasing_id())
    words = scored.select("row", F.explode("rare").alias("hash"))
    known = counts.select(F.xxhash64("word").alias("hash"), "n")
    rare = words.join(known, "hash").groupBy("row").agg(
        F.sum(F.log10(F.col("n") + 1)).alias("logs"), F.count(F.lit(1)).alias("found"))
    logs, found = F.coalesce("logs", F.lit(0.0)), F.coalesce("found", F.lit(0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + found).alias("n_known"), (F.col("base") + logs).alias("base_score"),
        (F.col("model") + logs).alias("score"))
