"""Helpers shared by the corpus operators: word splitting, staging, grouping, components."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.session import new_work_dir

#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
WORD_BREAKS = r"[\x20\x09-\x0D]+"
#: A side of a join is broadcast only when it has at most this many rows of a few bytes each.
BROADCAST_ROWS = 500_000


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def split_words(text: Column, breaks: str = WORD_BREAKS) -> Column:
    """The words of a text in order; null counts as an empty text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), breaks), "")


def id_bucket(id_column: str, buckets: int) -> Column:
    """CRC-32 of the id written as text, modulo ``buckets``: a stable split into folds."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % buckets


def in_sample(id_column: str, share: float) -> Column:
    """Whether a row belongs to a sample of about this share, by a hash of its id; any share above 0 counts."""
    return F.pmod(F.xxhash64(id_column), F.lit(2 ** 62)) < F.lit(int(min(1.0, share) * 2 ** 62))


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame once to the shared work folder and read it back, which cuts its lineage."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a side for broadcast if it has at most ``limit`` rows; otherwise both sides shuffle."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def without(docs: DataFrame, dropped: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id is not in ``dropped``."""
    return docs.join(small_side(dropped.select(id_column)), id_column, "left_anti").select(*docs.columns)


def whole_groups(batches: Iterator[pd.DataFrame], key: list[str]) -> Iterator[pd.DataFrame]:
    """Regroup batches sorted by ``key`` so that no group is split between two frames."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        last = (batch[key] == batch[key].iloc[-1]).all(axis=1).to_numpy()
        start = int(len(last) - np.argmin(last[::-1])) if not last.all() else 0
        if start:
            yield pd.concat([*held, batch.iloc[:start]], ignore_index=True)
            held = []
        elif held and (held[-1][key].iloc[-1] != batch[key].iloc[0]).any():
            yield pd.concat(held, ignore_index=True)
            held = []
        held.append(batch.iloc[start:])
    if held:
        yield pd.concat(held, ignore_index=True)


def label_links(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0..size-1 joined by links, the smallest node each one reaches."""
    label = np.arange(size)
    while len(left):
        low = np.minimum(label[left], label[right])
        before = label.copy()
        np.minimum.at(label, label[left], low)
        np.minimum.at(label, label[right], low)
        np.minimum.at(label, left, low)
        np.minimum.at(label, right, low)
        label = label[label]
        if np.array_equal(before, label):
            break
    return label


def solve_part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace the links of one part by a link from each node to the smallest one it reaches there."""
    links = pd.concat([pd.DataFrame({"a": [], "b": []}, dtype="int64"), *batches])
    nodes, places = np.unique(links.to_numpy("int64").ravel(), return_inverse=True)
    label = label_links(len(nodes), places[0::2], places[1::2])
    yield pd.DataFrame({"a": nodes, "b": nodes[label]})[label != np.arange(len(nodes))]


def connected_components(links: DataFrame, part_rows: int = 1_000_000, rounds: int = 60) -> DataFrame:
    """Map each linked node to the smallest node it reaches: columns ``node``, ``component``.

    ``links`` has integer columns ``a`` and ``b``; a component's smallest node has no row.  Each
    round deals the links at random into parts of about ``part_rows`` and solves every part in a
    task of its own.  As long as there are several parts, all neighbours of a node are then pointed
    at the smallest of them, first the larger and then the smaller ones, which brings the parts
    together.  Every round is written to the shared folder, so that a lost executor repeats one
    round only.
    """
    links = staged(links.where("a <> b").distinct(), "links")
    for _ in range(rounds):
        parts = max(1, -(-links.count() // part_rows))
        dealt = links.coalesce(1) if parts == 1 else links.repartition(parts)
        links = staged(dealt.select("a", "b").mapInPandas(solve_part, "a long, b long"), "links")
        if parts == 1:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        linked = staged(small.unionAll(low).where("a <> b").distinct(), "links")
        # Settled: every node has one link, to a node without a link of its own.
        if linked.groupBy("a").count().where("count > 1").isEmpty() and \
                linked.join(linked.select(F.col("a").alias("b")), "b", "left_semi").isEmpty():
            return linked.select(F.col("a").alias("node"), F.col("b").alias("component"))
        links = linked
    raise RuntimeError(f"components did not settle in {rounds} rounds")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table of a data folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")
