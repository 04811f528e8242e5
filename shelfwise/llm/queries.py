"""The operators as queries over a folder of ``{table}.parquet`` tables.

Each function takes a session and the folder, runs one operator over the whole
table that it is meant for and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (licenses, neighbours, packing, pages, passages, private_data, quality, sentence_pieces, simhash, toxicity,
                           urls)

# Verdicts on hosts with their subdomains and on paths below them.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never learns from the held-out third."""
    documents = table(spark, folder, "documents")
    model = toxicity.fit_toxicity(documents, table(spark, folder, "labels"))
    scored = documents.select("doc_id", toxicity.held_out().alias("held_out"), toxicity.toxicity(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.TOXIC_FROM).cast("int"))


def quality_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-text measures of every document and whether the quality rules keep it."""
    measured = quality.measure(table(spark, folder, "documents"))
    return measured.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                           "base_failed", "kept", "rejected_by")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id of its near-duplicate group."""
    groups = simhash.near_duplicates(table(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier document holds, and where they stood."""
    cleaned = passages.remove_repeats(table(spark, folder, "documents"))
    return cleaned.select("doc_id", "text", F.size("removed_spans").alias("n_removed"), "removed_spans")


def written_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that stand in earlier text word for word, and where they stood."""
    cleaned = passages.remove_repeats(table(spark, folder, "documents").select("doc_id", "text"), exact=True)
    return cleaned.withColumn("removed_spans", F.col("removed_spans").cast("array<struct<start:bigint,end:bigint>>"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document's tokens in sequences of 2048."""
    return packing.pack_sequences(table(spark, folder, "documents"), length=2048)


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    texts = pages.main_text(table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the licence statements in it."""
    found = table(spark, folder, "documents").select("doc_id", licenses.licenses("text").alias("statements"))
    return found.select("doc_id", F.array_distinct("statements.license").alias("licenses"), "statements")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, fitting rule and verdict.

    A page's URL names the document it shows, whose labels teach which URLs lead
    to toxic or poor text.
    """
    found, labels = table(spark, folder, "pages"), table(spark, folder, "labels")
    shown = found.select("url", F.regexp_extract(urls.path(), "/([0-9]{1,18})", 1).try_cast("long").alias("doc_id"))
    labelled = shown.join(labels, "doc_id").select("url", ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("blocked"))
    return urls.judge(found, URL_RULES, labelled)


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as SentencePiece ids, and the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = table(spark, folder, "documents").select("doc_id", sentence_pieces.encode("text", model).alias("ids"))
    return encoded.select("doc_id", F.size("ids").alias("n_ids"), "ids", sentence_pieces.decode("ids", model).alias("decoded"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data and credentials in every document: counts by kind and all spans."""
    documents = table(spark, folder, "documents")
    model = private_data.fit_segments(documents)
    found = documents.select("doc_id", private_data.private_spans("text", model).alias("found"))
    exact = F.filter("found", lambda s: ~s.learned)
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter(exact, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    counts = [count(kind) for kind in private_data.PATTERN_KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(exact), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
