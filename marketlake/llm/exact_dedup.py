"""Exact deduplication against a persistent index of text digests.

The index is a table of SHA-256 digests, bucketed and sorted by digest.  New documents are
reduced to one row per digest, matched with the index by a sort-merge anti-join that moves no
index rows, and the digests not seen before are appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import lower_ascii, staged


class DigestIndex:
    """A digest table at ``location``, opened if it exists and created if not."""

    def __init__(self, spark: SparkSession, table: str, location: str, buckets: int = 64):
        self.spark, self.table, self.buckets = spark, table, buckets
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS
            LOCATION '{location}'""")
        self.location = location

    def add(self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
        """Decide for each document whether it stays, and remember its text.

        Texts are equal when they are identical after lower-casing A-Z; a null text counts as
        empty.  Of equal texts in one batch the largest id stays; a text that an earlier batch
        brought stays under its earlier id.  Adding a batch again changes nothing.  Rows without
        an id are left out; other columns are ignored.  Returns ``doc_id, keep_id, group_size``
        (equal texts in this batch), ``kept, text_sha256``, one row for each row of the batch.
        """
        text = lower_ascii(F.coalesce(F.col(text_column), F.lit("")))
        digests = staged(docs.where(F.col(id_column).isNotNull()).select(
            F.col(id_column).cast("bigint").alias("doc_id"),
            F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest")), "digests")
        groups = staged(digests.groupBy("digest").agg(
            F.max("doc_id").alias("largest_id"), F.count("*").alias("group_size")), "digest-groups")

        fresh = groups.hint("merge").join(self._known(), "digest", "left_anti")
        (fresh.select("digest", F.col("largest_id").alias("keep_id"))
         .repartition(self.buckets, "digest")
         .write.format("parquet").mode("append").option("path", self.location)
         .bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.table))

        stays = staged(groups.hint("merge").join(self._known(), "digest")
                       .select("digest", "keep_id", "group_size"), "digest-decisions")
        return digests.join(stays, "digest").select(
            "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"))

    def _known(self) -> DataFrame:
        return self.spark.table(self.table)
