"""From raw documents to packed training sequences.

``run(spark, folder)`` sends the table ``documents`` of a folder through ``STAGES``.  Each
stage takes what the one before kept, written to shared storage, so a lost executor
costs no more than its part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import language, near_duplicates, packing, private_data, quality, subwords
from encore.sources import store


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules; the classifier learns from the table ``labels``."""
    model = quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.score(docs, model).where("kept").select(docs.columns)


def keep_recognised(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a known language, which replaces the declared one."""
    found = language.identify(docs, language.train(docs)).where("recognised")
    return found.withColumn("lang", F.col("language")).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest doc_id.

    Of repeated rows one stays.  A doc_id with several texts keeps them all if one of them
    stays.  Documents without a doc_id stay.
    """
    groups = store.materialize(near_duplicates.group(docs), "document-groups")
    ids = groups.where("doc_id is not null").groupBy("doc_id")
    ids = ids.agg(F.count(F.lit(1)).alias("n"), F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stays"))
    gone, repeated = (store.materialize(ids.where(c).select("doc_id"), "document-ids") for c in ("not stays", "stays and n > 1"))
    if gone.count() <= near_duplicates.BROADCAST_ROWS:
        gone = F.broadcast(gone)
    kept = docs.join(gone, "doc_id", "left_anti")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)


def hide_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data and credentials replaced by their kind."""
    found = private_data.find(docs, redact=True)
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document stands in training sequences."""
    return packing.pack_documents(docs, subwords.read_tokenizer(spark, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("language", keep_recognised),
    ("near duplicates", keep_one_of_each),
    ("private data", hide_private_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The last stage's result for the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = store.materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
