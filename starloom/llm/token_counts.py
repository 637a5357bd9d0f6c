"""Token counts that follow edits without encoding whole documents again.

A document is cut into leaves of some hundred characters, at places no token can span. Over them stands a segment
tree whose nodes hold the characters and tokens below. An edit finds its leaves by walking down the character
sums. Only those leaves and one neighbour on either side are encoded again, because an edit can join or split the
words at their border, and only the sums above them change.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.tokens import ID_BYTES, token_ids

LEAF_CHARS = 400
#: A token never spans a single space between two other characters, except to begin with it.
CUT = re.compile(r"(?<=\S) (?=\S)")
EDITS = "array<struct<start:bigint,length:bigint,insert:string>>"


def leaves_of(text: str, size: int = LEAF_CHARS) -> list[str]:
    """Cut a text into leaves of at least ``size`` characters where tokens end."""
    found, at = [], 0
    while cut := CUT.search(text, at + size):
        found.append(text[at:cut.start()])
        at = cut.start()
    return [*found, text[at:]]


class TokenTree:
    """Segment tree over a document's leaves; ``counts`` may come from an earlier run."""

    def __init__(self, leaves: list[str], count: Callable[[str], int], counts: list[int] | None = None):
        self.count, self.encoded = count, 0
        self._build(leaves, counts or [self._encode(leaf) for leaf in leaves])

    def _encode(self, text: str) -> int:
        self.encoded += len(text)
        return self.count(text)

    def _build(self, leaves: list[str], counts: list[int]) -> None:
        self.leaves, self.width = leaves, 1 << (len(leaves) - 1).bit_length()
        pad = [0] * (self.width - len(leaves))
        self.chars = [0] * self.width + [len(leaf) for leaf in leaves] + pad
        self.tokens = [0] * self.width + counts + pad
        for node in range(self.width - 1, 0, -1):
            self._sum(node)

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds a position, and the characters before that leaf."""
        node, before = 1, 0
        while node < self.width:
            node *= 2
            if position - before > self.chars[node] or position - before == self.chars[node] and self.chars[node + 1]:
                before += self.chars[node]
                node += 1
        return node - self.width, before

    def edit(self, start: int, length: int, insert: str) -> None:
        """Replace ``length`` characters at ``start``; positions beyond the text count as its end."""
        start = min(max(start, 0), self.chars[1])
        stop = min(start + max(length, 0), self.chars[1])
        first, before = self.leaf_at(start)
        last = self.leaf_at(stop)[0]
        low = max(first - 1, 0)
        high = min(last + 1, len(self.leaves) - 1)
        before -= len(self.leaves[low]) if low < first else 0
        region = "".join(self.leaves[low:high + 1])
        fresh = leaves_of(region[:start - before] + insert + region[stop - before:])
        counts = [self._encode(leaf) for leaf in fresh]
        if len(fresh) == high - low + 1:
            for i, (leaf, count) in enumerate(zip(fresh, counts), low):
                self.leaves[i], node = leaf, i + self.width
                self.chars[node], self.tokens[node] = len(leaf), count
                while node := node // 2:
                    self._sum(node)
        else:  # leaves were added or removed: new nodes over the known counts, nothing else is encoded
            known = self.tokens[self.width:self.width + len(self.leaves)]
            self._build(self.leaves[:low] + fresh + self.leaves[high + 1:], known[:low] + counts + known[high + 1:])


def with_token_trees(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with ``leaf_chars`` and ``leaf_tokens``, from which any later run can continue a document's tree.

    A NULL text has one empty leaf.
    """
    schema = "leaf_chars array<int>, leaf_tokens array<int>"

    def build(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = token_ids(vocabulary).encode
        for texts in batches:
            cut = [leaves_of(t.as_py() or "") for t in texts]
            yield pa.StructArray.from_arrays([
                pa.array([[len(leaf) for leaf in leaves] for leaves in cut], pa.list_(pa.int32())),
                pa.array([[len(encode(leaf)) // ID_BYTES for leaf in leaves] for leaves in cut], pa.list_(pa.int32()))],
                names=["leaf_chars", "leaf_tokens"])

    return docs.withColumn("tree", F.arrow_udf(build, f"struct<{schema.replace(' array', ':array')}>")(F.col("text"))) \
        .withColumns({"leaf_chars": F.col("tree.leaf_chars"), "leaf_tokens": F.col("tree.leaf_tokens")}).drop("tree")


def with_edits_applied(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Apply the column ``edits`` in order and add the new ``text``, its ``n_tokens`` and ``chars_encoded``.

    ``docs`` comes from ``with_token_trees``; each edit has ``start``, ``length`` and ``insert``, by the text as the edits
    before left it. NULL edits change nothing.
    """
    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        encode = token_ids(vocabulary).encode
        for batch in batches:
            rows = []
            for text, chars, counts, edits in zip(*batch):
                leaves, at, text = [], 0, text.as_py() or ""
                for n in chars.as_py():
                    leaves.append(text[at:at + n])
                    at += n
                tree = TokenTree(leaves, lambda t: len(encode(t)) // ID_BYTES, counts.as_py())
                for e in edits.as_py() or []:
                    if e is not None:
                        tree.edit(e["start"] or 0, e["length"] or 0, e["insert"] or "")
                rows.append(("".join(tree.leaves), tree.tokens[1], tree.encoded))
            texts, totals, encoded = zip(*rows) if rows else ((), (), ())
            yield pa.StructArray.from_arrays([pa.array(texts, pa.string()), pa.array(totals, pa.int64()),
                                              pa.array(encoded, pa.int64())], names=["text", "n_tokens", "chars_encoded"])

    edited = F.arrow_udf(apply, "struct<text:string,n_tokens:bigint,chars_encoded:bigint>")(
        "text", "leaf_chars", "leaf_tokens", F.col("edits").cast(EDITS))
    return docs.withColumn("edited", edited).withColumns({
        c: F.col("edited")[c] for c in ("text", "n_tokens", "chars_encoded")}).drop("edited", "leaf_chars", "leaf_tokens")
