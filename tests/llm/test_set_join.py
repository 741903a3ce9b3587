"""Documents with similar shingle sets against a comparison of all pairs, and on odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from marketlake.llm.near_dedup import WordHashes
from marketlake.llm.set_join import join_similar, sketch

SCHEMA = "doc_id long, text string, n_shingles string, component_id string, signature int, band int"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "n", "c", 1, 2) for i, t in rows], SCHEMA)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[k:k + 4]) for k in range(len(words) - 3)} if len(words) > 3 else {tuple(words)} - {()}


def all_pairs(rows, percent):
    """The smallest id that each document reaches over links between all similar pairs."""
    sets, reach = [(i, shingles(t)) for i, t in rows], {i: i for i, _ in rows}
    links = [(a, b) for k, (a, s) in enumerate(sets) for b, t in sets[:k] if s and 100 * len(s & t) >= percent * len(s | t)]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(reach[a], reach[b])
            changed |= reach[a] != low or reach[b] != low
            reach[a] = reach[b] = low
    return reach


def edited(words, changes, draw):
    words = list(words)
    for _ in range(changes):
        at = draw.randrange(len(words))
        words[at:at + draw.randrange(2)] = [f"new{draw.randrange(10 ** 6)}"] * draw.randrange(2)
    return " ".join(words)


def made_up_texts(seed):
    """Families of edited texts of many lengths around the limit, with a passage that many of them share."""
    draw, rows = random.Random(seed), []
    passage = [f"common{k}" for k in range(40)]
    for family in range(40):
        words = [f"w{draw.randrange(10 ** 6)}" for _ in range(draw.choice([5, 8, 12, 30, 90, 250, 700]))] + passage * (family % 2)
        rows += [edited(words, draw.randrange(1 + len(words) // 20), draw) for _ in range(6)]
    return list(enumerate(rows))


@pytest.mark.parametrize("percent, block_rows", [(85, 1000), (75, 4)])
def test_groups_equal_those_from_all_pairs(spark, percent, block_rows):
    rows = made_up_texts(percent)
    got = {r["doc_id"]: r for r in join_similar(frame(spark, rows), percent=percent, block_rows=block_rows).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == all_pairs(rows, percent)
    assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(shingles(t)) for i, t in rows}


def test_similar_sets_always_share_a_signature():
    draw, known = random.Random(9), WordHashes()
    for _ in range(300):
        words = [f"w{draw.randrange(10 ** 6)}" for _ in range(draw.randrange(9, 200))]
        pair = [edited(words, draw.randrange(4), draw) for _ in range(2)]
        a, b = map(shingles, pair)
        if a != b and 100 * len(a & b) >= 85 * len(a | b):
            one, two = ({x for band in sketch(t, 4, 85, known)[2] for x in np.asarray(band["signatures"]).tolist()} for t in pair)
            assert one & two


def test_odd_rows_have_defined_results(spark):
    long_text = " ".join(f"w{k}" for k in range(30_000))
    rows = [(1, None), (2, ""), (3, " \n"), (4, "Two words"), (5, "two WORDS"), (6, "two words more"), (7, long_text),
            (8, long_text + " end"), (9, "É b c d e f g"), (10, "é b c d e f g"), (11, "x y z " * 40), (12, "x y z " * 41), (4, "Two words")]
    found = join_similar(frame(spark, rows))
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    got = sorted(map(tuple, found.collect()))
    assert got == [(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 1, 4), (4, 1, 4), (5, 1, 4), (6, 1, 6), (7, 29_997, 7),
                   (8, 29_998, 7), (9, 4, 9), (10, 4, 10), (11, 3, 11), (12, 3, 11)]
    assert join_similar(frame(spark, [])).collect() == []
    with pytest.raises(ValueError):
        join_similar(frame(spark, rows), percent=50)
