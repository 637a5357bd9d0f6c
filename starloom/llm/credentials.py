"""Find secrets in documents and link the parts of multipart credentials.

Three kinds are reported wherever they stand: assignments such as ``password=...``, access identifiers and long
hexadecimal strings. Three weaker kinds mean little alone: account names, strings shaped like a secret key, and
endpoints. They are reported only when complementary parts start within ``SCOPE`` characters of them: a secret
for an account name, an identifier for a key, and both for an endpoint.

The link is an interval join on equal keys: positions are cut into bins as wide as the scope, every bin keeps
only its first and last part of each role, and a weak part looks into its own and the two adjacent bins. A
document full of parts therefore costs time in proportion to their number, and no pairs are made.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.common import joinable, saved

SCOPE = 200
ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
#: Patterns in the order in which equal starts are listed.
PATTERNS = {
    "assign": ASSIGN,
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
    "account": r"""(?i:username|user|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""",
    "key": (r"(?<![A-Za-z0-9/+=])(?=[A-Z0-9/+]*[a-z])(?=[a-z0-9/+]*[A-Z])(?=[A-Za-z/+]*[0-9])"
            r"[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])"),
    "endpoint": r"[a-z][a-z0-9+]*://[A-Za-z0-9.-]+(?::[0-9]+)?(?:/[^\s\"'<>]*)?",
}
STRONG = ("assign", "access", "hex")
ROLES = {"assign": "secret", "hex": "secret", "key": "secret", "access": "identifier", "account": "identifier",
         "endpoint": "endpoint"}
#: What must stand near a weak part for it to be reported.
NEEDS = {"account": ("secret",), "key": ("identifier",), "endpoint": ("identifier", "secret")}
KINDS = list(PATTERNS)
MIN_VALUE = 8
MASK = "[secret]"


def _matches(text: Column, kind: str) -> Column:
    """The matches of one kind as (kind, number, characters since the last match, length, value length)."""
    pattern = PATTERNS[kind]
    gaps = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(2)) if kind == "assign" else found
    rows = F.transform(F.arrays_zip(gaps.alias("g"), found.alias("m"), values.alias("v")), lambda x, i: F.struct(
        F.lit(KINDS.index(kind)).alias("rank"), i.alias("number"), F.length(x["g"]).alias("gap"),
        F.length(x["m"]).alias("length"), F.length(x["v"]).alias("value")))
    return F.when(text.rlike(pattern), F.filter(rows, lambda x: x["length"].isNotNull()))


def find_parts(docs: DataFrame) -> DataFrame:
    """``doc_id, version, rank, start, end`` of every strong or weak part, in code points, end exclusive.

    ``version`` is a hash of the text: rows with equal id and text are one document here.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = F.flatten(F.array_compact(F.array(*[_matches(text, kind) for kind in KINDS])))
    rows = docs.select("doc_id", F.xxhash64(text).alias("version"), F.explode(found).alias("m")).select(
        "doc_id", "version", "m.*").distinct()
    upto = Window.partitionBy("doc_id", "version", "rank").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("length")).over(upto)
    return rows.withColumn("end", end).withColumn("start", F.col("end") - F.col("length")).where(
        (F.col("rank") != 0) | (F.col("value") >= MIN_VALUE)).select("doc_id", "version", "rank", "start", "end")


def link_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Keep the strong parts, and the weak ones whose complementary parts start within ``scope`` characters."""
    role = F.get(F.array(*[F.lit(ROLES[k]) for k in KINDS]), F.col("rank"))
    parts = parts.withColumn("role", role)
    bins = parts.groupBy(F.col("doc_id").alias("d"), F.col("version").alias("v"), F.floor(F.col("start") / scope).alias("b"),
                         F.col("role").alias("near")).agg(F.min("start").alias("first"), F.max("start").alias("last"))
    strong = F.col("rank") < len(STRONG)
    own = F.floor(F.col("start") / scope)
    looking = parts.where(~strong).withColumn("b2", F.explode(F.array(own - 1, own, own + 1)))
    close = (F.col("first") <= F.col("start") + scope) & (F.col("last") >= F.col("start") - scope)
    seen = looking.join(bins, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("version") == F.col("v"))
                        & (F.col("b2") == F.col("b")) & close).groupBy("doc_id", "version", "rank", "start", "end").agg(
        F.collect_set("near").alias("near"))
    complete = reduce(lambda a, b: a | b, [
        (F.col("rank") == KINDS.index(kind)) & reduce(
            lambda a, b: a & b, [F.array_contains("near", need) for need in needs])
        for kind, needs in NEEDS.items()])
    return parts.where(strong).drop("role").unionByName(seen.where(complete).drop("near"))


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """``doc_id, version, spans`` of every document that holds a secret.

    ``spans`` lists ``start, rank, end`` by start, then by kind. ``docs`` has ``doc_id`` and ``text``; NULL and
    empty texts hold nothing.
    """
    parts = saved(find_parts(docs))
    return link_parts(parts, scope).groupBy("doc_id", "version").agg(
        F.sort_array(F.collect_set(F.struct("start", "rank", "end"))).alias("spans"))


def with_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Add ``spans``, an array that is empty for a document without secrets, to every row of ``docs``."""
    found = joinable(saved(find_secrets(docs, scope).select(F.col("doc_id").alias("_id"), F.col("version").alias("_v"),
                                                            F.col("spans").alias("_spans"))))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("_v"))
    none = F.array().cast("array<struct<start:bigint,rank:int,end:bigint>>")
    return docs.join(found, same, "left").withColumn("spans", F.coalesce("_spans", none)).drop("_id", "_v", "_spans")


def listed(spans: Column) -> Column:
    """The spans as text: ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by ``MASK``; overlapping and touching spans share one mask."""
    def pieces(s: Column) -> Column:
        covered = lambda i: F.coalesce(F.array_max(F.transform(F.slice(s, 1, i), lambda x: x["end"])), F.lit(0).cast("long"))
        parts = F.transform(s, lambda x, i: F.when(
            (x["start"] > covered(i)) | (i == 0),
            F.concat(F.substring(text, covered(i) + 1, x["start"] - covered(i)), F.lit(MASK))).otherwise(F.lit("")))
        return F.concat(F.array_join(parts, ""), F.substring(text, covered(F.size(s)) + 1, F.length(text)))
    return F.when(F.size(spans) == 0, text).otherwise(pieces(spans))
