"""Find stretches of text that repeat a few words over and over, and collapse them.

The suffix trees of a text and of its reversal tell in constant time how far two places agree to the
right and to the left: that is the depth of the lowest common ancestor of two leaves, found as a
minimum over the tree's Euler tour.  Every run holds a Lyndon word as long as its period, so the
longest Lyndon word at each place, in both orders of the alphabet, is extended both ways.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPREAD = np.uint64(0x9E3779B97F4A7C15)


class SuffixTree:
    """The suffix tree of a list of positive numbers, built from left to right."""

    def __init__(self, codes: list[int]):
        self.codes = codes = [*codes, 0]  # 0 ends the text and is smaller than all others
        size = len(codes)
        self.first, self.last = [0], [0]  # the part of the text on the edge above each node
        self.below: list[dict[int, int]] = [{}]
        first, last, below, link = self.first, self.last, self.below, [0]

        def grow(start: int, end: int) -> int:
            first.append(start)
            last.append(end)
            below.append({})
            link.append(0)
            return len(first) - 1

        node = edge = length = waiting = 0  # where the longest suffix seen before ends, and suffixes still to add
        for at, code in enumerate(codes):
            waiting += 1
            inner = 0  # a node made in this step that still lacks its link
            while waiting:
                if not length:
                    edge = at
                child = below[node].get(codes[edge])
                if child is None:
                    below[node][codes[edge]] = grow(at, size)
                    if inner:
                        link[inner] = node
                    inner = 0
                else:
                    span = min(last[child], at + 1) - first[child]
                    if length >= span:
                        node, edge, length = child, edge + span, length - span
                        continue
                    middle = first[child] + length
                    if codes[middle] == code:
                        length += 1
                        if inner:
                            link[inner] = node
                        break
                    split = grow(first[child], middle)
                    below[node][codes[edge]] = split
                    below[split][code] = grow(at, size)
                    below[split][codes[middle]] = child
                    first[child] = middle
                    if inner:
                        link[inner] = split
                    inner = split
                waiting -= 1
                if node == 0 and length:
                    length, edge = length - 1, at - waiting + 1
                else:
                    node = link[node]
        self.rank, lowest = self.tour()
        # Row k holds the minima over 2**k neighbouring turns of the tour.
        self.minima = [lowest]
        while 2 ** len(self.minima) <= len(lowest):
            row, step = self.minima[-1], 2 ** (len(self.minima) - 1)
            self.minima.append(np.minimum(row[:-step], row[step:]))

    def tour(self, falling: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Walk around the tree: the rank of each suffix, and the depth where the walk turns between two leaves.

        With ``falling`` the alphabet is reversed; the end of the text stays its smallest letter.
        """
        size = len(self.codes)
        rank, lowest = np.empty(size, "int64"), np.empty(size, "int64")
        seen, turn = 0, 0
        waiting = [(0, 0, 0)]  # node, its depth, and the depth of the node above
        while waiting:
            node, depth, above = waiting.pop()
            turn = min(turn, above)
            if self.below[node]:
                order = sorted(self.below[node], reverse=not falling)  # the last one is visited first
                if falling and order[0] == 0:
                    order = [*order[1:], 0]
                for code in order:
                    child = self.below[node][code]
                    waiting.append((child, depth + self.last[child] - self.first[child], depth))
            else:
                rank[size - depth], lowest[seen] = seen, turn
                seen, turn = seen + 1, size
        return rank, lowest[1:]

    def agree(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many letters from ``a`` on equal those from ``b`` on, for pairs of different places."""
        low, high = np.minimum(self.rank[a], self.rank[b]), np.maximum(self.rank[a], self.rank[b])
        level = np.frexp((high - low).astype(float))[1] - 1
        out = np.empty(len(a), "int64")
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.minima[k][low[at]], self.minima[k][high[at] - 2 ** int(k)])
        return out


def next_smaller(rank: np.ndarray) -> np.ndarray:
    """For each suffix the next one of lower rank; up to there reaches its longest Lyndon word."""
    out, open_ = np.empty(len(rank), "int64"), []
    for at, own in enumerate(rank.tolist()):
        while open_ and open_[-1][0] > own:
            out[open_.pop()[1]] = at
        open_.append((own, at))
    return out[:-1]  # the end of the text has the lowest rank, so that all others have met it


def runs_in(codes: list[int], least: int, times: int) -> set[tuple[int, int, int]]:
    """Start, length and smallest period of the runs of a list of positive numbers."""
    size = len(codes)
    ahead, back = SuffixTree(codes), SuffixTree(codes[::-1])
    found: set[tuple[int, int, int]] = set()
    for rank in (ahead.rank, ahead.tour(falling=True)[0]):
        end = next_smaller(rank)
        root = np.arange(size)
        start, stop, period = root - back.agree(size - root, size - end), end + ahead.agree(root, end), end - root
        long = stop - start >= np.maximum(least, times * period)
        found.update(zip(start[long].tolist(), (stop - start)[long].tolist(), period[long].tolist()))
    return found


def repeating(codes: np.ndarray, least: int, times: int) -> Iterator[tuple[int, int]]:
    """Parts of a text that can hold runs; every run lies whole in one of them.

    A run is so much longer than two periods that each window of a certain width in it stands in it twice.
    So parts are cut where a window stands only once in the part, until none does.
    """
    width = least * (times - 2) // times
    if width < 1:
        yield 0, len(codes)
        return
    mixed = (codes.astype("uint64") + np.uint64(1)) * SPREAD
    mixed ^= mixed >> np.uint64(29)
    windows = np.zeros(max(0, len(codes) - width + 1), "uint64")
    for k in range(width):
        windows = windows * SPREAD + mixed[k:k + len(windows)]
    waiting = [(0, len(codes))]
    while waiting:
        start, end = waiting.pop()
        if end - start < least:
            continue
        part = windows[start:end - width + 1]
        order = np.argsort(part, kind="stable")
        same = part[order[1:]] == part[order[:-1]]
        twice = np.zeros(len(part) + 2, bool)
        twice[order[1:][same] + 1] = twice[order[:-1][same] + 1] = True
        if twice[1:-1].all():
            yield start, end
            continue
        edges = np.flatnonzero(twice[1:] != twice[:-1]).tolist()
        waiting.extend((start + a, start + b + width - 1) for a, b in zip(edges[::2], edges[1::2]))


def word_runs(words: list[bytes], least: int = 24, times: int = 3) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of a text's runs, by start and period."""
    if len(words) < least:
        return []
    known: dict[bytes, int] = {}
    codes = np.array([known.setdefault(w, len(known) + 1) for w in words])
    return sorted((start + at, length, period) for start, end in repeating(codes, least, times)
                  for at, length, period in runs_in(codes[start:end].tolist(), least, times))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The text with one space between words and only the first period of each run."""
    if runs:
        change = np.zeros(len(words) + 1, "int64")
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [w for w, dropped in zip(words, np.cumsum(change).tolist()) if not dropped]
    return b" ".join(words)


def find_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", least: int = 24,
              times: int = 3) -> DataFrame:
    """Periodic runs of words in every text: ``doc_id, runs, collapsed``.

    A run is a stretch of consecutive words in which words one period apart are equal, that no
    neighbouring word extends, with at least ``least`` words and ``times`` periods.  ``runs`` holds
    start (from 0), length and smallest period of each, in this order; ``collapsed`` is the text
    without what runs repeat.  Null texts and texts without words have no runs and an empty
    ``collapsed``.  Repeated rows are kept; other columns are ignored.
    """
    @F.pandas_udf("runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = text.encode().split()
            runs = word_runs(words, least, times)
            rows.append(([dict(zip(("start", "length", "period"), r)) for r in runs], collapse(words, runs).decode()))
        return pd.DataFrame(rows, columns=["runs", "collapsed"])

    return docs.select(F.col(id_column).alias("doc_id"), search(F.coalesce(text_column, F.lit(""))).alias("found")).select(
        "doc_id", "found.*")
