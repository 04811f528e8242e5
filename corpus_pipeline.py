"""Pipeline from raw documents to packed training sequences.

Every stage takes (spark, docs, folder) and works on all rows that the stage
before it kept. All but the last return the columns of ``documents``. ``run``
writes each stage's result to the shared checkpoint folder and reads it back, so
a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import packing, passages, quality, simhash, toxicity
from shelfwise.plans.storage import stage
from shelfwise.session import work_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, learned from ``labels``, does not reject."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(toxicity.toxicity(model) < toxicity.TOXIC_FROM)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality.keep_good(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one(docs, shingle_words=3, max_bits=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages that an earlier document holds; ``n_chars`` follows the text."""
    cleaned = passages.remove_repeats(docs)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        cleaned = cleaned.withColumn("n_chars", F.when(F.size("removed_spans") > 0, F.length("text").cast(kind))
                                     .otherwise(F.col("n_chars")))
    return cleaned.select(docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place of every document's tokens in training sequences of 2048."""
    return packing.pack_sequences(docs, length=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    work = work_folder(spark, "corpus")
    for k, (_, function) in enumerate(STAGES):
        docs = stage(function(spark, docs, folder), f"{work}/{k}")
    return docs
