"""Byte-pair encoding and decoding of documents.

A word's merges are found with a segment tree over its neighbouring pairs: the root holds the
leftmost pair of lowest rank, and a merge changes three leaves, so a word of n bytes takes
n log n steps however long it is.  Words met before come from a bounded cache.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The vocabulary's own rule for cutting text: contractions, words, numbers and marks with the
#: space before them, and runs of white space.
WORDS = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


class BytePairCoder(dict):
    """Encodes and decodes text with a byte-level vocabulary file.

    As a mapping it gives the ids of one cut-out word, as the bytes of 32-bit integers.
    """

    def __init__(self, path: str, cached_words: int = 600_000):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, letters = spec["model"]["vocab"], byte_letters()
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.cached_words = cached_words
        self.rank = {(vocabulary[a], vocabulary[b]): r for r, (a, b) in enumerate(merges)}
        self.merged = [vocabulary[a + b] for a, b in merges]
        self.of_byte = [vocabulary[letters[b]] for b in range(256)]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        byte_of = {letter: b for b, letter in letters.items()}
        pieces = {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items() if token not in self.special}
        pieces |= {i: token.encode() for token, i in self.special.items()}
        self.piece = [pieces.get(i, b"") for i in range(max(pieces) + 1)]

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.merge([self.of_byte[b] for b in word.encode()]), "<i4").tobytes()
        if len(self) < self.cached_words:
            self[word] = ids
        return ids

    def merge(self, ids: list[int]) -> list[int]:
        """Merge neighbouring ids, always the leftmost pair of lowest rank, until none is left."""
        n, rank = len(ids), self.rank
        leaves = 1 << max(n - 1, 1).bit_length()
        never = len(self.merged) * n
        pairs = [rank.get(p) for p in zip(ids, ids[1:])]
        tree = [never] * leaves + [never if r is None else r * n + i for i, r in enumerate(pairs)]
        tree += [never] * (2 * leaves - len(tree))
        for k in range(leaves - 1, 0, -1):
            tree[k] = min(tree[2 * k], tree[2 * k + 1])
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))

        def put(place: int, value: int) -> None:
            k = leaves + place
            tree[k] = value
            while k > 1:
                k >>= 1
                low = min(tree[2 * k], tree[2 * k + 1])
                if tree[k] == low:
                    break
                tree[k] = low

        def value(place: int) -> int:
            r = rank.get((ids[place], ids[after[place]])) if after[place] < n else None
            return never if r is None else r * n + place

        gone = set()
        while tree[1] < never:
            r, left = divmod(tree[1], n)
            right = after[left]
            ids[left] = self.merged[r]
            gone.add(right)
            after[left] = after[right]
            if after[left] < n:
                before[after[left]] = left
            put(right, never)
            put(left, value(left))
            if before[left] >= 0:
                put(before[left], value(before[left]))
        return [x for i, x in enumerate(ids) if i not in gone]

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text; special tokens written in it get their own id."""
        if self.cut is None or not self.cut.search(text):
            return np.frombuffer(b"".join(map(self.__getitem__, WORDS.findall(text))), "<i4")
        parts = self.cut.split(text)
        return np.concatenate([np.array([self.special[p]], "<i4") if k % 2 else
                               np.frombuffer(b"".join(map(self.__getitem__, WORDS.findall(p))), "<i4")
                               for k, p in enumerate(parts)])

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.piece.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def coder(path: str) -> BytePairCoder:
    """The coder of a vocabulary file, kept for the life of a Python worker."""
    return BytePairCoder(path)


def encode_documents(docs: DataFrame, path: str, id_column: str = "doc_id", text_column: str = "text",
                     rows_at_once: int = 500) -> DataFrame:
    """Encode whole texts and decode them again: ``doc_id, ids`` (array) and ``decoded``.

    ``path`` names the vocabulary file on every executor.  Null and empty texts have no ids and
    decode to an empty text.  Repeated rows are encoded each for itself; other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(path)
        for whole in batches:
            for at in range(0, whole.num_rows, rows_at_once):
                batch = whole.slice(at, rows_at_once)
                ids = [own.encode(t) for t in batch["text"].to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype="int32")
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], lists, pa.array(map(own.decode, ids), pa.string())],
                    ["doc_id", "ids", "decoded"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(encode, f"doc_id {kind}, ids array<int>, decoded string")
