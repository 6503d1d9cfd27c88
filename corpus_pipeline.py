"""Prepare a corpus for training: drop toxic and repeated documents, remove benchmark passages and secrets, pack the rest.

Every stage takes (spark, docs, folder) and returns a DataFrame; all but the last return the columns of
``docs``. ``folder`` holds the tables ``labels`` and ``benchmark`` besides ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload.llm.decontaminate import remove_passages
from tidyload.llm.near_duplicates import near_duplicates
from tidyload.llm.packing import default_tokenizer, pack_documents
from tidyload.llm.secrets import redact_secrets
from tidyload.llm.toxicity import drop_toxic
from tidyload.session import new_run_dir


def toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose worst passage is not toxic. Null and empty texts stay."""
    return drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id. Null texts and ids stay.

    Of rows with the same id and text, one stays.
    """
    found = near_duplicates(docs)
    copies = found.where("NOT kept").select("doc_id").distinct()
    left = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    repeated = (found.where("kept AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
                .where("n > 1").select("doc_id").checkpoint())
    if repeated.isEmpty():
        return left
    texts = left.where("text IS NOT NULL")
    return (left.where("text IS NULL").unionByName(texts.join(repeated, "doc_id", "left_anti"))
            .unionByName(texts.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])))


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark; those that held nothing else go."""
    return remove_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with every secret replaced by a mark."""
    return redact_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of training sequences of at most 4096 tokens."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", toxicity),
    ("near_dedup", near_dedup),
    ("decontaminate", decontaminate),
    ("secrets", secrets),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, writing the result of each before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    place = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{place}/{name}")
        docs = spark.read.parquet(f"{place}/{name}")
    return docs
