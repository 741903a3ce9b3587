"""The corpus jobs with their production settings: functions of (spark, data_dir)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import language_id, toxicity
from marketlake.llm.byte_pair import encode_documents
from marketlake.llm.centroids import cluster_vectors
from marketlake.llm.common import documents, id_bucket
from marketlake.llm.exact_dedup import DigestIndex
from marketlake.llm.html_text import extract_text
from marketlake.llm.language_model import score_texts
from marketlake.llm.license_scan import scan_licenses
from marketlake.llm.near_dedup import near_duplicates
from marketlake.llm.packing import cut_documents, pack
from marketlake.llm.quality_rules import judge_quality
from marketlake.llm.set_join import join_similar
from marketlake.llm.word_runs import find_runs
from marketlake.session import new_work_dir


def vocabulary(name: str) -> str:
    """The path of a public vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def language_model_of(labelled: DataFrame) -> language_id.PieceModel:
    """A language model fitted to documents with a language label."""
    pieces = language_id.read_pieces(vocabulary("byte_bpe_multi_50k.tiktoken"))
    return language_id.fit(language_id.word_counts(labelled), pieces)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from the fit."""
    docs = documents(spark, data_dir).select("doc_id", "text", "lang").withColumn("held_out", id_bucket("doc_id", 4) == 2)
    named = language_id.identify(docs.select("doc_id", "text", "held_out"), language_model_of(docs.where("not held_out")))
    return named.select("doc_id", "held_out", "lang_pred", "score")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-count and attention-model scores of every document; a seventh is held out from both."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    held_out = id_bucket("doc_id", 7) == 2
    scored = score_texts(docs, ~held_out, vocabulary("word_bpe_49k.json"))
    return scored.withColumn("held_out", held_out)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates(documents(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return pages.withColumn("n_chars", F.length("text").cast("bigint"))


def toxicity_model_of(docs: DataFrame, labels: DataFrame) -> toxicity.OrdinalModel:
    """A severity model fitted to a bounded sample of labelled documents."""
    sample = toxicity.labelled_sample(docs, labels)
    return toxicity.fit(sample["text"].tolist(), sample["label"].to_numpy())


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of every document and whether it is toxic."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    model = toxicity_model_of(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity.grade(docs, model).select(
        "doc_id", "severity", "toxic_chance", (F.col("toxic_chance") >= 0.4).alias("toxic"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts, probability and verdict for every document."""
    return judge_quality(documents(spark, data_dir))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices found in every document."""
    return scan_licenses(documents(spark, data_dir))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each set of equal texts, against a new digest index."""
    name = f"digests_{uuid.uuid4().hex[:12]}"
    return DigestIndex(spark, name, new_work_dir(spark, name)).add(documents(spark, data_dir))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut into token pieces and packed into sequences of 4096 tokens."""
    return pack_documents(documents(spark, data_dir))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Token pieces with a checksum of their ids and their place in a sequence."""
    pieces = cut_documents(docs, vocabulary("word_bpe_49k.json"))
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and checksums of every document's ids and of the text decoded from them."""
    coded = encode_documents(documents(spark, data_dir), vocabulary("byte_bpe_50k.json"))
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their four-word shingles."""
    return join_similar(documents(spark, data_dir))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, with a checksum of its centroid."""
    placed = cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256)
    return placed.withColumn("centroid_sha256", digest).drop("centroid")


def word_run_report(docs: DataFrame) -> DataFrame:
    """Number of word runs of every document, the one with most repetitions, and checksums of all runs and of the collapsed text."""
    run = F.col("run")
    most = F.expr("""reduce(runs, cast(null AS struct<start: bigint, length: bigint, period: bigint>), (best, r) ->
        if(best IS NULL OR r.length * best.period > best.length * r.period, r, best))""")
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    return find_runs(docs).withColumn("run", most).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), run["start"].alias("start"), run["length"].alias("length"),
        run["period"].alias("period"), F.expr("1000 * run.length div run.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
