"""Cut documents into token pieces and pack these into training sequences.

Packing is best-fit with several capacities: a sequence has room for tokens, documents and
attention cost (the sum of squared piece lengths).  Pieces are placed from the longest to the
shortest, each in the open sequence that fits it best under every capacity.  The pieces are dealt
at random into groups of a bounded size, which are packed side by side; a group leaves at most a
few sequences part-filled.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import filterfalse

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlake.llm.byte_pair import byte_letters
from marketlake.llm.common import staged


#: Latin text without white space or "<", which starts the names of special tokens.  A capital I with
#: a dot is left out, as it turns into two characters when it is lower-cased.
LATIN = re.compile("[!-;=-~\u00a1-\u012f\u0131-\u024f]+")
#: The vocabulary's own rule for cutting text into words, digits and runs of marks.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


class ChunkEncoder(dict):
    """Token ids of UTF-8 text between ASCII spaces, as the bytes of 32-bit integers; a bounded cache.

    It serves vocabularies that never merge across white space: their ids for a text are those of
    its chunks in a row.  Latin chunks are cut into parts, each of which is merged once.  Other new
    chunks are encoded many at a time, with a mark between them.
    """

    MARK = b"\x02"
    #: Chunks in one call of the tokenizer; its time per chunk rises again with longer calls.
    AT_ONCE = 200

    def __init__(self, path: str, cached_chunks: int = 600_000, cached_parts: int = 300_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cached_chunks = cached_chunks
        self.size = max(self.tokenizer.get_vocab().values()) + 1
        self.mark = self._ids(self.MARK)
        if len(self.mark) != 1:
            raise ValueError(f"{path} has no single id for the mark between chunks")
        merge, letters = self.tokenizer.model.tokenize, byte_letters()
        self.part = lru_cache(cached_parts)(lambda part: array("I", [
            t.id for t in merge(part if part.isascii() else part.encode().decode("latin-1").translate(letters))]).tobytes())

    def _ids(self, text: bytes) -> np.ndarray:
        return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4")

    def __missing__(self, chunk: bytes) -> bytes:
        return self._ids(chunk).tobytes()

    def forget(self) -> None:
        """Empty the cache, as after words that came once each and will not come again soon."""
        self.clear()
        self.part.cache_clear()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        return self.encode_chunks([t.encode().split() for t in texts])

    def encode_chunks(self, chunks: list[list[bytes]]) -> list[bytes]:
        """The ids of texts that are cut into chunks already."""
        seen = set().union(*chunks)
        new = list(filterfalse(self.__contains__, seen))
        if len(self) + len(new) > self.cached_chunks:
            # Common chunks are met early, so the half met last goes.
            while len(self) > self.cached_chunks // 2:
                self.popitem()
            new = list(filterfalse(self.__contains__, seen))
        others = []
        for chunk in new:
            if chunk.isalpha():  # ASCII letters only, so a single part
                self[chunk] = self.part(chunk.lower().decode())
                continue
            text = chunk.decode()
            if LATIN.fullmatch(text):
                self[chunk] = b"".join(map(self.part, PARTS.findall(text.lower())))
            elif self.MARK not in chunk:
                others.append(chunk)
        for at in range(0, len(others), self.AT_ONCE):
            part = others[at:at + self.AT_ONCE]
            ids = self._ids(b" \x02 ".join(part))
            marks = np.flatnonzero(ids == self.mark[0]).tolist()
            data = ids.tobytes()
            self.update((c, data[4 * a:4 * b]) for c, a, b in zip(part, [0, *(m + 1 for m in marks)], [*marks, len(ids)], strict=True))
        return [b"".join(map(self.__getitem__, c)) for c in chunks]


@lru_cache(maxsize=2)
def encoder(path: str) -> ChunkEncoder:
    """The encoder of a vocabulary file, kept for the life of a Python worker."""
    return ChunkEncoder(path)


def cut_documents(docs: DataFrame, path: str, end_id: int = 1, longest: int = 4096,
                  id_column: str = "doc_id", text_column: str = "text", rows_at_once: int = 500) -> DataFrame:
    """Token pieces of whole texts: ``doc_id, piece, start, length, ids``.

    A document is its ids followed by ``end_id``; only documents longer than ``longest`` are cut,
    into pieces of that length and a last shorter one.  ``ids`` holds little-endian unsigned
    32-bit integers.  Null and empty texts are a single ``end_id``.  Other columns are ignored.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(path)
        for whole in batches:
            for at in range(0, whole.num_rows, rows_at_once):
                batch = whole.slice(at, rows_at_once)
                rows = [(k, p, ids[4 * p * longest:4 * (p + 1) * longest])
                        for k, ids in enumerate(x + end for x in own.encode(batch["text"].to_pylist()))
                        for p in range(-(-len(ids) // (4 * longest)))]
                of, piece, ids = zip(*rows)
                piece = np.array(piece, "int32")
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(of)), pa.array(piece), pa.array(piece.astype("int64") * longest),
                     pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


@dataclass(frozen=True)
class Capacity:
    """What a sequence can hold.  The defaults for documents and attention cost never bind."""

    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096 ** 2


def best_fit(lengths: np.ndarray, capacity: Capacity, by: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece.

    ``by="norm"`` takes the sequence whose remaining room is smallest after the placement;
    ``by="dot"`` the one whose room points most in the direction of the piece's demand.
    """
    full = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    demand = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], axis=1) / full
    if len(lengths) and (demand > 1).any():
        raise ValueError("a piece is larger than a sequence")
    room = np.ones((len(lengths), 3))
    used = np.zeros(len(lengths), "int64")
    sequence, offset = np.empty(len(lengths), "int64"), np.empty(len(lengths), "int64")
    least = demand.min(axis=0) if len(lengths) else full
    live = np.empty(0, "int64")  # sequences that could still take the smallest piece
    opened = 0
    for k in np.argsort(-lengths, kind="stable"):
        left = room[live] - demand[k]
        fits = (left >= -1e-12).all(axis=1)
        if fits.any():
            worth = -np.square(left).sum(axis=1) if by == "norm" else room[live] @ demand[k]
            at = live[np.argmax(np.where(fits, worth, -np.inf))]
        else:
            at, opened = opened, opened + 1
            live = np.append(live, at)
        sequence[k], offset[k] = at, used[at]
        used[at] += lengths[k]
        room[at] -= demand[k]
        if (room[at] < least - 1e-12).any():
            live = live[live != at]
    return sequence, offset


def pack(pieces: DataFrame, capacity: Capacity = Capacity(), by: str = "norm", group_rows: int = 20_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with columns ``doc_id, piece, length``.

    Sequences have no gaps.  ``group_rows`` is the expected size of a group packed in one task.
    An empty table stays empty.
    """
    pieces = staged(pieces, "pieces")
    groups = max(1, -(-pieces.count() // group_rows))

    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece"], ignore_index=True)
        sequence, offset = best_fit(rows["length"].to_numpy(), capacity, by)
        return rows.drop(columns="pack_group").assign(sequence_id=(int(key[0]) << 32) + sequence, offset=offset)

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("pack_group").applyInPandas(place, f"{kinds}, sequence_id long, offset long")
