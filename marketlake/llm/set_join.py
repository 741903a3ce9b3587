"""Join documents whose sets of word shingles are nearly equal, without missing a link.

The signatures follow PartEnum.  Two similar sets of about equal size differ in few elements.  The
domain of elements is dealt into more groups than these can spoil, so in some group the sets differ
in one element at most.  Each group has two parts, and the content of every subset of one of them is a
signature: the part without that element is equal in both sets.

Documents that share a signature are compared by fingerprints whose cells differ in no more places
than the sets do, which drops false candidates only.  What is left forms clusters, in which links are
decided on the full sets.  In a large bucket or cluster all members are compared with the first one,
and only those that are not like it with all others, block by block.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate, repeat, takewhile

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import connected_components, label_links, small_side, staged, whole_groups
from marketlake.llm.near_dedup import WordHashes, common, mix

PARTS = 2
TURN = np.uint64(0xC2B2AE3D27D4EB4F)
#: Sizes at which a new band starts, each half as large again as the one before.
BANDS = list(takewhile(lambda s: s < 2 ** 40, accumulate(repeat(1), lambda s, _: s * 3 // 2 + 1)))
#: Rows that are compared stand in the same group, part and other part.
KEY = ["group", "part", "other"]
#: Whether a row is compared with the asked rows, with the asking ones, or with all.
ASKING, ASKED, BOTH = 1, 2, 3
#: Compares the rows of two frames: one truth value for each pair.
Compare = Callable[[pd.DataFrame, pd.DataFrame], np.ndarray]


def shingle_set(text: str, words: int, known: WordHashes) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes; a text with fewer words is one shingle."""
    found = text.encode().lower().split()
    if len(found) < words:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(found), seed=words)] if found else [], "uint64")
    codes = np.fromiter(map(known.__getitem__, found), "uint64", len(found))
    runs = len(found) - words + 1
    total = np.zeros(runs, "uint64")
    for k in range(words):
        total = mix(total * TURN + codes[k:k + runs])
    return np.unique(total)


def most_apart(a: int, b: int, percent: int) -> int:
    """In how many elements sets of these sizes can differ at a Jaccard similarity of ``percent``."""
    return (a + b) * (100 - percent) // (100 + percent)


def band_signatures(elements: np.ndarray, band: int, percent: int) -> tuple[bytes, np.ndarray]:
    """Fingerprint and signatures of a set for comparisons with the sets of a size band.

    Signatures of empty parts would be shared by unlike sets.  A set leaves them out and gives
    signatures of more groups instead: as many as it takes to have one more group without empty
    signatures than differences can spoil.  Sets with too few such groups give all signatures.
    """
    size, largest = len(elements), BANDS[band + 1] - 1
    worst = most_apart(largest, largest, percent)
    groups = worst // 2 + 1 + worst // 8
    cell = ((elements >> np.uint64(32)) % np.uint64(groups * PARTS)).astype("int64")
    count = np.bincount(cell, minlength=groups * PARTS).reshape(groups, PARTS)
    content = np.zeros(groups * PARTS, "uint64")
    np.add.at(content, cell, mix(elements))
    content = content.reshape(groups, PARTS)
    filled = count.sum(axis=1, keepdims=True) > count  # without the part, something is left
    safe = np.cumsum(filled.all(axis=1))
    needed = most_apart(size, min(100 * size // percent, largest), percent) // 2 + 1
    name = np.arange(groups * PARTS, dtype="uint64").reshape(groups, PARTS) + np.uint64(band << 40)
    signatures = mix(mix(content.sum(axis=1, keepdims=True) - content) + name * TURN)
    if safe[-1] >= needed:
        upto = int(np.searchsorted(safe, needed)) + 1
        signatures = signatures[:upto][filled[:upto]]
    cells = worst * 3 // 2 + 16
    marks = np.zeros(cells, "uint8")
    np.add.at(marks, ((elements & np.uint64(0xFFFFFFFF)) % np.uint64(cells)).astype("int64"), (elements >> np.uint64(40)).astype("uint8") | np.uint8(1))
    return marks.tobytes(), signatures.ravel().view("int64")


def sketch(text: str, words: int, percent: int, known: WordHashes) -> tuple:
    """Size and key of a text's set, and its fingerprint and signatures for each band it can have partners in."""
    elements = shingle_set(text, words, known)
    size = len(elements)
    bands = []
    if most_apart(size, 100 * size // percent, percent):  # otherwise only equal sets are similar
        own = {bisect_right(BANDS, s) - 1 for s in (size, 100 * size // percent)}
        for band in sorted(own):
            marks, signatures = band_signatures(elements, band, percent)
            bands.append({"band": band, "marks": marks, "signatures": signatures})
    return size, xxhash.xxh3_128_digest(elements.tobytes()), bands


def close_marks(percent: int) -> Compare:
    """Whether fingerprints leave it open that two sets are similar."""
    def compare(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
        a, b = (np.frombuffer(b"".join(rows["marks"]), "uint8").reshape(len(rows), -1) for rows in (left, right))
        sizes = left["n_shingles"].to_numpy()[:, None] + right["n_shingles"].to_numpy()[None, :]
        differ = np.stack([(row != b).sum(axis=1) for row in a])
        return differ <= sizes * (100 - percent) // (100 + percent)
    return compare


def similar_sets(percent: int) -> Compare:
    """Whether two full sets have the similarity."""
    def compare(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
        a, b = ([np.frombuffer(s, "uint64") for s in rows["elements"]] for rows in (left, right))
        both = common(a) if left.index.equals(right.index) else common(a + b)[:len(a), len(a):]
        either = np.array(list(map(len, a)))[:, None] + np.array(list(map(len, b)))[None, :] - both
        return 100 * both >= percent * either
    return compare


def links_of(rows: pd.DataFrame, pairs: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
    """At most one link for each document, joining the same documents as the paired places do."""
    ids, place = np.unique(rows["doc_id"].to_numpy(), return_inverse=True)
    left, right = (np.concatenate(x) for x in zip(*pairs)) if pairs else (np.zeros(0, int),) * 2
    label = label_links(len(ids), place[left], place[right])
    moved = np.flatnonzero(label != np.arange(len(ids)))
    return pd.DataFrame({"a": ids[moved], "b": ids[label[moved]]})


def groups_of(rows: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The places of the asking and of the asked rows of each group in a frame sorted by ``KEY``."""
    keys, side = rows[KEY].to_numpy(), rows["side"].to_numpy()
    starts = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
    for start, end in zip(starts, np.append(starts[1:], len(rows))):
        part = side[start:end]
        yield start + np.flatnonzero(part != ASKED), start + np.flatnonzero(part != ASKING)


def link_groups(members: DataFrame, compare: Compare, weight: str, block: int) -> DataFrame:
    """Links ``a, b`` that join the members of each group just as comparing all pairs would.

    ``members`` has the columns ``group`` and ``doc_id`` and those that ``compare`` reads.  ``weight``
    is a SQL expression whose sum over a group, divided by ``block``, says how many blocks the group makes.
    """
    members = staged(members, "members")
    sizes = members.groupBy("group").agg(F.ceil(F.expr(f"sum({weight})") / block).alias("blocks"), F.count("*").alias("n"))
    members = members.join(sizes, "group")

    zero = F.lit(0).cast("bigint")

    def side(rows: DataFrame, name: int, part: Column = zero, other: Column = zero) -> DataFrame:
        return rows.withColumn("part", part).withColumn("other", other).withColumn("side", F.lit(name))

    def together(rows: DataFrame) -> DataFrame:
        return rows.repartition(*KEY).sortWithinPartitions(*KEY)

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, KEY):
            pairs = []
            for left, right in groups_of(rows):
                if len(left) and len(right):
                    a, b = np.nonzero(compare(rows.iloc[left], rows.iloc[right]))
                    pairs.append((left[a], right[b]))
            yield links_of(rows, pairs)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, KEY):
            for first, right in groups_of(rows):
                for at in range(0, len(right), 1000):
                    some = rows.iloc[right[at:at + 1000]]
                    yield some[["group", "doc_id"]].assign(
                        first=rows["doc_id"].iloc[first[0]], like=compare(rows.iloc[first[:1]], some)[0])

    found = together(side(members.where("blocks <= 1"), BOTH)).mapInPandas(link, "a long, b long")
    large = members.where("blocks > 1").withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
    if large.isEmpty():
        return found

    def each(count: str) -> Column:
        return F.explode(F.sequence(zero, F.col(count) - 1))

    # Every block of a large group gets a copy of the group's first member.
    first = large.groupBy("group").agg(F.min("doc_id").alias("doc_id"))
    firsts = side(large.join(first, ["group", "doc_id"], "left_semi"), ASKING, each("blocks"))
    judged = staged(together(firsts.unionByName(side(large, ASKED, F.col("own")))).mapInPandas(
        judge, "group long, doc_id long, first long, like boolean"), "judged")
    alike = judged.where("like AND doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))

    # Members unlike the first one meet all others.
    unlike = judged.where("NOT like").select("group", "doc_id").distinct()
    rest = large.join(unlike.groupBy("group").agg(F.count("*").alias("unlike")), "group").withColumn(
        "parts", F.ceil(F.col("unlike") * F.col("blocks") / F.col("n")))
    asking = side(rest.join(unlike, ["group", "doc_id"], "left_semi"), ASKING,
                  F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("parts")), each("blocks"))
    asked = side(rest, ASKED, each("parts"), F.col("own"))
    return found.unionAll(alike).unionAll(together(asking.unionByName(asked)).mapInPandas(link, "a long, b long"))


def sharing_documents(signed: DataFrame) -> DataFrame:
    """``group, doc_id, band``: the documents behind each signature that several have.

    Of signatures shared by just the same documents one is kept.  ``signed`` has the columns ``doc_id``,
    ``band`` and ``signature``.
    """
    shared = staged(signed.groupBy("signature").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
        F.bit_xor("doc_id").alias("mixed"), F.min("band").alias("band")).where("low < high"), "shared")
    # The smallest, the largest and the mix of the ids tell who two or three documents are.
    few = shared.where("n <= 3").groupBy("n", "low", "high", "mixed", "band").agg(F.min("signature").alias("group"))
    third = F.when(F.col("n") == 3, F.col("mixed").bitwiseXOR(F.col("low")).bitwiseXOR(F.col("high"))).otherwise(F.col("low"))
    few = few.select("group", F.explode(F.array_distinct(F.array("low", "high", third))).alias("doc_id"), "band")

    many = staged(signed.join(small_side(shared.where("n > 3").select("signature")), "signature"), "sharing")
    same = many.groupBy("signature").agg(F.count("*").alias("n"), F.min("doc_id").alias("low"), F.bit_xor(F.xxhash64("doc_id")).alias("mixed"))
    kept = same.groupBy("n", "low", "mixed").agg(F.min("signature").alias("signature")).select("signature")
    return few.unionByName(many.join(kept, "signature").select(F.col("signature").alias("group"), "doc_id", "band"))


def join_similar(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 4,
                 percent: int = 85, block_rows: int = 1000, block_elements: int = 1_000_000) -> DataFrame:
    """Group documents linked by a Jaccard similarity of ``percent`` or more: one row for each row of ``docs``.

    Returns ``doc_id, n_shingles, component_id``, the smallest id that a document reaches over links.
    A-Z are lower-cased.  A text with fewer than ``words`` words is one shingle; null and empty texts
    have none and are linked with nothing.  Rows that repeat an id count as one document.  Other columns
    are ignored.  ``percent`` must be 67 or more, so that partners are at most one size band apart.
    """
    if percent < 67:
        raise ValueError("sets less similar than 67 percent can be more than one size band apart")
    text = F.coalesce(text_column, F.lit(""))
    ids = F.col(id_column).cast("bigint").alias("doc_id")

    @F.pandas_udf("n_shingles long, set_key binary, bands array<struct<band: int, marks: binary, signatures: array<bigint>>>")
    def sketches(texts: pd.Series) -> pd.DataFrame:
        known = WordHashes()
        return pd.DataFrame([sketch(t, words, percent, known) for t in texts], columns=["n_shingles", "set_key", "bands"])

    @F.pandas_udf("binary")
    def full_set(texts: pd.Series) -> pd.Series:
        known = WordHashes()
        return pd.Series([shingle_set(t, words, known).tobytes() for t in texts], dtype=object)

    # An empty set equals no other: its key is the document's own.
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id").cast("string").cast("binary")).otherwise(F.col("set_key"))
    rows = staged(docs.select(ids, sketches(text).alias("s")).select("doc_id", "s.*").withColumn("set_key", own), "sketches")
    # Of equal sets only the one with the smallest id is compared.
    sets = staged(rows.groupBy("set_key").agg(F.min("doc_id").alias("doc_id")), "distinct-sets")
    copies = staged(rows.select("doc_id", "set_key").join(sets.withColumnRenamed("doc_id", "first"), "set_key")
                    .where("doc_id <> first").select("doc_id", "set_key"), "copies")
    banded = rows.join(small_side(copies), ["doc_id", "set_key"], "left_anti").select(
        "doc_id", "n_shingles", F.explode("bands").alias("b"))
    sharing = sharing_documents(banded.select("doc_id", "b.band", F.explode("b.signatures").alias("signature")))
    members = sharing.join(banded.select("doc_id", "n_shingles", "b.band", "b.marks"), ["doc_id", "band"]).drop("band")
    clusters = connected_components(link_groups(members, close_marks(percent), "1", block_rows))
    clusters = staged(clusters.unionAll(clusters.select(F.col("component").alias("node"), "component")).distinct()
                      .select(F.col("node").alias("doc_id"), F.col("component").alias("group")), "clusters")

    members = docs.select(ids, text.alias("text")).join(small_side(clusters), "doc_id").select(
        "group", "doc_id", full_set("text").alias("elements"))
    share = f"greatest({1 / block_rows}, octet_length(elements) / {8 * block_elements})"
    links = link_groups(members, similar_sets(percent), share, 1)
    components = connected_components(links).withColumnRenamed("node", "doc_id")

    grouped = staged(sets.join(components, "doc_id", "left").select(
        "set_key", F.coalesce("component", "doc_id").alias("component_id")), "set-components")
    return rows.select("doc_id", "n_shingles", "set_key").join(grouped, "set_key").select("doc_id", "n_shingles", "component_id")
