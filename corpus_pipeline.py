"""Turn raw documents into packed training sequences.

Each stage takes what the one before kept: toxic documents go, then those without a recognisable
language, then exact copies, then near copies; the rest is packed into sequences.  A stage is a
function of (spark, docs, data_dir); its result is written as Parquet and read again for the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import language_id, queries, toxicity
from marketlake.llm.common import documents, staged, without
from marketlake.llm.exact_dedup import DigestIndex
from marketlake.llm.near_dedup import near_duplicates
from marketlake.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that are probably harmless; the model learns from the labels table."""
    model = queries.toxicity_model_of(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    graded = toxicity.grade(docs, model, name="__severity", chance_name="__toxic")
    return graded.where("__toxic < 0.4").select(*docs.columns)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in one of the languages that the labelled documents have."""
    named = language_id.identify(docs, queries.language_model_of(docs), lang_name="__lang", score_name="__score")
    return named.where((F.col("__lang") != language_id.UNKNOWN) & (F.col("__score") >= 0.5)).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the largest id of each set of equal texts."""
    name = f"digests_{uuid.uuid4().hex[:12]}"
    decided = DigestIndex(spark, name, new_work_dir(spark, name)).add(docs)
    return without(docs, decided.where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return without(docs, near_duplicates(docs).where("not kept"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces with their places in sequences of 4096 tokens."""
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order, from the documents table to packed sequences."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
