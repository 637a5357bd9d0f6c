"""Ready-made runs of the operators over a folder of tables, each ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import (
    byte_bpe, credentials, divergence, hidden_markov, html_text, importance, mixing, neighbours, packing, quality, simhash,
    toxicity)
from starloom.llm.common import read_table, saved, words


def vocabulary(name: str = "byte_bpe_50k.json") -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return quality.judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                      "base_failed", "kept")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all sources, weighted 3, 1, 2 in turn, takes from every document."""
    docs = read_table(spark, root, "documents")
    sizes = docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"), F.lit(1.0).alias("weight"))
    sizes = saved(sizes)
    mixed = mixing.with_copies(sizes, mixing.plan_mix(sizes))
    return mixed.select("doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and spans of the secrets in every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    spans = F.col("spans")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["rank"] == credentials.KINDS.index(kind))).cast("long")
    strong = F.filter(spans, lambda s: s["rank"] < len(credentials.STRONG))
    return credentials.with_secrets(docs).select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in credentials.STRONG],
        F.sha2(credentials.listed(strong).cast("binary"), 256).alias("base_sha256"), credentials.listed(spans).alias("spans"))


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Every piece of the documents with its place in a sequence of 2,048 tokens, and a checksum of its ids."""
    pieces = packing.token_pieces(docs, vocabulary())
    # the places depend on lengths alone, so the ids are reduced to their checksum before rows are moved
    small = saved(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return packing.pack(small).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences."""
    return packed_pieces(read_table(spark, root, "documents"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    prints = simhash.near_duplicates(read_table(spark, root, "documents"))
    return prints.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    pages = html_text.with_main_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document, from the checksum of its id written as text; NULL ids are in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds, F.lit(0))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; labels of fold 2 of 4 are never seen."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    index = toxicity.train(docs, read_table(spark, root, "labels").where(fold("doc_id", 4) != 2))
    return toxicity.with_toxicity(docs, index).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"),
        "evidence")


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Likelihood of every document under a hidden Markov model that never saw fold 2 of 7."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    seen = docs.where(fold("doc_id", 7) != 2)
    counts = saved(hidden_markov.word_counts(seen))
    model = hidden_markov.train(seen, counts)
    return hidden_markov.with_likelihoods(docs, counts, model).select(
        "doc_id", (fold("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"),
        "base_score", "score")


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return neighbours.near_duplicate_vectors(read_table(spark, root, "embeddings"))


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Weight of every document by how much its words look like the benchmark's, and the tenth of them that is drawn."""
    return importance.resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    path = vocabulary("byte_bpe_50k.tiktoken")
    tokens = read_table(spark, root, "documents").select("doc_id", byte_bpe.encoded(F.col("text"), path).alias("ids"))
    listed = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    # handed to the decoder as they are, the ids would be computed once more for it
    ids = F.coalesce("ids", F.array().cast("array<int>"))
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed.cast("binary"), 256).alias("ids_sha256"),
                         F.sha2(byte_bpe.decoded(ids, path), 256).alias("decoded_sha256"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart."""
    return divergence.source_divergence(read_table(spark, root, "documents"))
