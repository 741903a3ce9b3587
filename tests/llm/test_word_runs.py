"""Periodic runs of words against a search that tries every period, and on odd rows."""

from __future__ import annotations

import random

import numpy as np

from marketlake.llm.word_runs import SuffixTree, find_runs, word_runs


def tried_periods(words: list, least: int, times: int) -> list[tuple[int, int, int]]:
    """All runs by comparing each word with the one a period later, for every period."""
    found = []
    for period in range(1, len(words)):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            smaller = any(all(words[k] == words[k + q] for k in range(start, start + length - q)) for q in range(1, period))
            if length >= max(least, times * period) and not smaller:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found)


def test_runs_equal_those_found_by_trying_every_period():
    draw = random.Random(5)
    for _ in range(400):
        words = [b"%d" % draw.randrange(draw.choice([1, 2, 4])) for _ in range(draw.randrange(60))]
        period = draw.randrange(1, 9)
        for k in range(draw.randrange(60), len(words)):
            words[k] = words[k - period] if k >= period else words[k]
        for least, times in ((24, 3), (6, 3), (4, 2)):
            assert word_runs(words, least, times) == tried_periods(words, least, times)


def test_tree_tells_how_far_two_places_agree():
    codes = [1, 2, 1, 2, 1, 3, 1, 2, 1, 2]
    a, b = np.triu_indices(len(codes), 1)
    agreeing = [next((k for k in range(len(codes) - y) if codes[x + k] != codes[y + k]), len(codes) - y) for x, y in zip(a, b)]
    assert SuffixTree(codes).agree(a, b).tolist() == agreeing


def test_odd_rows_have_defined_results(spark):
    phrase = "buy it now "
    long_text = " ".join(f"w{k}" for k in range(30_000)) + " " + "again and " * 5_000
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, phrase * 20), (4, phrase * 20), (5, long_text), (6, "ab" * 50_000),
            (7, "é x " * 30), (8, "start " + phrase * 8 + "end")]
    docs = spark.createDataFrame([(i, t, "r", "c", 1) for i, t in rows],
                                 "doc_id long, text string, runs string, collapsed string, found int")
    found = find_runs(docs)
    assert found.columns == ["doc_id", "runs", "collapsed"]
    got = {}
    for r in found.collect():
        got.setdefault(r["doc_id"], []).append(([tuple(x) for x in r["runs"]], r["collapsed"]))
    assert got[1] == got[2] == got[3] == [([], "")]
    assert got[4] == [([(0, 60, 3)], "buy it now")] * 2
    assert got[5][0][0] == [(30_000, 10_000, 2)] and got[5][0][1].endswith("w29999 again and")
    assert got[6] == [([], "ab" * 50_000)]
    assert got[7] == [([(0, 30, 1)], "é x")]  # a no-break space doesn't part words
    assert got[8] == [([(1, 24, 3)], "start buy it now end")]
    assert find_runs(docs.limit(0)).count() == 0
