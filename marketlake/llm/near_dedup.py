"""Near-duplicate documents by b-bit MinHash.

A document is the set of its five-word shingles.  128 hash functions each keep the smallest hash of
the set; bands of four minima put similar documents into common buckets, and the lowest four bits
of each minimum, packed into 64 bytes, estimate the similarity of two documents by counting equal
bits, corrected for chance.  Documents joined by promising estimates form clusters, and inside a
cluster the links are decided on the full shingle sets.

Large buckets and clusters are cut into blocks and every pair of blocks is compared in a task of
its own, so that a task's memory is bounded and no pair is left out.  Tasks return one link per
document at most, never all similar pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import connected_components, label_links, small_side, staged, whole_groups

WORDS = 5
HASHES, BITS, BAND_ROWS = 128, 4, 4
_random = np.random.default_rng(20)
MULTIPLIERS = _random.integers(0, 2 ** 63, HASHES, dtype="uint64") * np.uint64(2) + np.uint64(1)
PLACES = _random.integers(0, 2 ** 63, WORDS, dtype="uint64") * np.uint64(2) + np.uint64(1)
SHIFT = np.uint64(32)


class WordHashes(dict):
    """64-bit hashes of words; a bounded cache."""

    def __missing__(self, word: bytes) -> int:
        code = xxhash.xxh3_64_intdigest(word)
        if len(self) < 500_000:
            self[word] = code
        return code


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes, so that similar codes look unrelated."""
    codes = (codes ^ (codes >> SHIFT)) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ (codes >> SHIFT)


def shingles(text: str, known: WordHashes) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes.

    A-Z are lower-cased.  A text of one to four words is a single shingle, one without words none.
    """
    words = text.encode().lower().split()
    if len(words) < WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=WORDS)] if words else [], "uint64")
    codes = np.fromiter(map(known.__getitem__, words), "uint64", len(words))
    runs = len(words) - WORDS + 1
    return np.unique(mix(sum(codes[k:k + runs] * PLACES[k] for k in range(WORDS))))


def minima(found: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set of shingles."""
    return np.concatenate([(MULTIPLIERS[k:k + 16, None] * found[None, :]).min(axis=1) for k in range(0, HASHES, 16)])


def pack_bits(least: np.ndarray) -> np.ndarray:
    """The low bits of each row's minima, packed into 64-bit words."""
    low = (least ^ (least >> SHIFT)) & np.uint64(2 ** BITS - 1)
    lanes = low.reshape(len(least), -1, 64 // BITS) << (np.arange(64 // BITS, dtype="uint64") * np.uint64(BITS))
    return np.bitwise_or.reduce(lanes, axis=2)


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of packed signatures, corrected for equality by chance."""
    differ = a ^ b
    differ |= differ >> np.uint64(2)
    differ |= differ >> np.uint64(1)
    unequal = np.bitwise_count(differ & np.uint64(0x1111111111111111)).sum(axis=-1, dtype="int32")
    chance = 0.5 ** BITS
    return (1 - unequal / HASHES - chance) / (1 - chance)


def sketch(texts: pd.Series) -> pd.DataFrame:
    """Set size, set key, packed signature and band keys of each text."""
    known, rows = WordHashes(), []
    least = np.zeros((len(texts), HASHES), "uint64")
    for k, text in enumerate(texts):
        found = shingles(text, known)
        if len(found):
            least[k] = minima(found)
        rows.append((len(found), xxhash.xxh3_128_digest(found.tobytes())))
    bands = least.reshape(len(texts), -1, BAND_ROWS)
    keys = mix((mix(bands) * PLACES[:BAND_ROWS]).sum(axis=2, dtype="uint64") + np.arange(bands.shape[1], dtype="uint64"))
    out = pd.DataFrame(rows, columns=["n_shingles", "set_key"])
    out["signature"] = [x.tobytes() for x in pack_bits(least)]
    out["bands"] = [k if n else k[:0] for k, n in zip(keys.view("int64"), out["n_shingles"])]
    return out


def in_blocks(members: DataFrame, group: str, blocks: Column) -> DataFrame:
    """Repeat each member once for every pair of blocks it takes part in, sorted by pair."""
    own = F.pmod(F.xxhash64("doc_id"), F.col("__blocks"))
    paired = members.withColumn("__blocks", blocks.cast("bigint")).withColumn("__own", own).withColumn(
        "__other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("__blocks") - 1)))
    keyed = paired.withColumn("low", F.least("__own", "__other")).withColumn("high", F.greatest("__own", "__other"))
    return (keyed.drop("__blocks", "__own", "__other")
            .repartition(group, "low", "high").sortWithinPartitions(group, "low", "high", "doc_id"))


def bounds(rows: pd.DataFrame, key: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Where the groups of a sorted frame start and end."""
    changed = (rows[key].to_numpy()[1:] != rows[key].to_numpy()[:-1]).any(axis=1)
    starts = np.concatenate([[0], np.flatnonzero(changed) + 1])
    return starts, np.append(starts[1:], len(rows))


def stars(rows: pd.DataFrame, pairs: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
    """One link per row from paired places: to the first row that the row is joined with."""
    left, right = (np.concatenate(x) for x in zip(*pairs)) if pairs else (np.zeros(0, int),) * 2
    label = label_links(len(rows), left, right)
    linked = np.flatnonzero(label != np.arange(len(rows)))
    ids = rows["doc_id"].to_numpy()
    return pd.DataFrame({"a": ids[linked], "b": ids[label[linked]]})


def promising(batches: Iterator[pd.DataFrame], least: float) -> Iterator[pd.DataFrame]:
    """Links between documents of a bucket whose estimated similarity is at least ``least``."""
    key = ["bucket", "low", "high"]
    for rows in whole_groups(batches, key):
        signatures = np.frombuffer(b"".join(rows["signature"]), "uint64").reshape(len(rows), -1)
        starts, ends = bounds(rows, key)
        group = np.repeat(np.arange(len(starts)), ends - starts)
        small, pairs = np.repeat(ends - starts <= 8, ends - starts), []
        for apart in range(1, 8):
            left = np.flatnonzero((group[apart:] == group[:-apart]) & small[apart:])
            pairs.append((left, left + apart))
        pairs = [(a[near], b[near]) for a, b in pairs for near in [estimate(signatures[a], signatures[b]) >= least]]
        for start, end in zip(starts, ends):
            for k in range(start, end - 1) if end - start > 8 else ():
                near = k + 1 + np.flatnonzero(estimate(signatures[k], signatures[k + 1:end]) >= least)
                pairs.append((np.full(len(near), k), near))
        yield stars(rows, pairs)


def common(sets: list[np.ndarray], columns: int = 2048) -> np.ndarray:
    """Intersection sizes of all pairs of sets, as products of membership tables."""
    shingle = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    _, number, uses = np.unique(shingle, return_inverse=True, return_counts=True)
    shared = uses[number] > 1
    _, number = np.unique(number[shared], return_inverse=True)
    owner = owner[shared]
    order = np.argsort(number, kind="stable")
    number, owner = number[order], owner[order]
    total = np.zeros((len(sets), len(sets)), "int64")
    for first in range(0, int(number[-1]) + 1 if len(number) else 0, columns):
        a, b = np.searchsorted(number, [first, first + columns])
        table = np.zeros((len(sets), min(columns, int(number[b - 1]) - first + 1)), "float32")
        table[owner[a:b], number[a:b] - first] = 1
        total += (table @ table.T).astype("int64")
    return total


def confirmed(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    """Links between documents of a cluster whose full shingle sets are similar enough."""
    key = ["cluster", "low", "high"]
    for rows in whole_groups(batches, key):
        sets, pairs = [np.frombuffer(s, "uint64") for s in rows["shingles"]], []
        size = np.array(list(map(len, sets)))
        for start, end in zip(*bounds(rows, key)):
            both = common(sets[start:end])
            either = size[start:end, None] + size[None, start:end] - both
            left, right = np.nonzero(np.triu(100 * both >= percent * either, 1))
            pairs.append((left + start, right + start))
        yield stars(rows, pairs)


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 75,
                    margin: float = 0.2, block_rows: int = 1000, block_shingles: int = 1_000_000) -> DataFrame:
    """Group documents linked by a similarity of ``percent`` or more: one row for each row of ``docs``.

    Returns ``doc_id, n_shingles, component_id`` (the smallest id reachable over links) and ``kept``
    (whether that is the document's own id).  Null and empty texts have no shingles and are linked
    with nothing; rows that repeat an id count as one document.  Pairs are examined when they share
    a bucket, which a pair at 0.75 misses once in 200,000 cases, and when their estimate is at most
    ``margin`` below the limit.  Other columns are ignored.
    """
    text = F.coalesce(text_column, F.lit(""))
    make = F.pandas_udf(sketch, "n_shingles long, set_key binary, signature binary, bands array<long>")
    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), make(text).alias("s")).select("doc_id", "s.*")
    # An empty set equals no other: its key is the document's own.
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id").cast("string").cast("binary")).otherwise(F.col("set_key"))
    sketches = staged(rows.withColumn("set_key", own), "sketches")

    # Documents with equal sets are represented by the smallest id.
    firsts = staged(sketches.groupBy("set_key").agg(F.min_by(F.struct(
        "doc_id", "n_shingles", "signature", "bands"), "doc_id").alias("first")).select("set_key", "first.*"), "distinct-sets")

    banded = firsts.select("doc_id", F.explode("bands").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = banded.join(buckets, "bucket").join(firsts.select("doc_id", "signature"), "doc_id")
    candidates = in_blocks(members, "bucket", F.ceil(F.col("n") / block_rows)).mapInPandas(
        lambda batches: promising(batches, percent / 100 - margin), "a long, b long")
    clusters = connected_components(candidates)
    clusters = staged(clusters.unionAll(clusters.select(F.col("component").alias("node"), "component")).distinct()
                      .select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")), "clusters")

    sizes = clusters.join(firsts.select("doc_id", "n_shingles"), "doc_id").groupBy("cluster").agg(
        F.greatest(F.ceil(F.count("*") / block_rows), F.ceil(F.sum("n_shingles") / block_shingles)).alias("blocks"))
    full = F.pandas_udf(lambda texts: texts.map(lambda t, known=WordHashes(): shingles(t, known).tobytes()), "binary")
    texts = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), text.alias("text"))
    members = texts.join(small_side(clusters), "doc_id").join(sizes, "cluster").select("doc_id", "cluster", "blocks", full("text").alias("shingles"))
    links = in_blocks(members, "cluster", F.col("blocks")).mapInPandas(
        lambda batches: confirmed(batches, percent), "a long, b long")
    components = connected_components(links).withColumnRenamed("node", "doc_id")

    grouped = firsts.select("set_key", "doc_id").join(components, "doc_id", "left").select(
        "set_key", F.coalesce("component", "doc_id").alias("component_id"))
    return sketches.select("doc_id", "n_shingles", "set_key").join(staged(grouped, "set-components"), "set_key").select(
        "doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
