"""Votes of quality rules against counting by hand, and verdicts against labelled documents."""

from __future__ import annotations

import random
import re
from math import exp, log

from pyspark.sql import functions as F

from marketlake.llm.quality_rules import BAD_START, GOOD_START, RULES, Rule, judge_quality, text_counts, vote_shares

from table_folders import data_root


def test_counts_of_words_and_sentences(spark):
    texts = ["One two. Three! 12 -- x1 (four.) ...", "| a | b |", None, "", "é 日本 ½\n.", "no end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in text_counts(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]] or "")
        assert r["n_letterless"] == sum(not any(c.isalpha() for c in w) for w in words), texts[r["doc_id"]]
        assert r["n_sentences"] == sum(w.rstrip("\"')")[-1:] in (".", "!", "?") and w.rstrip("\"')") != "" for w in words)


def estimate(patterns, n_rules, rounds, trust):
    """Expectation-maximisation written out in plain loops."""
    total = sum(patterns.values())
    prior, good, bad = 0.8, [GOOD_START] * n_rules, [BAD_START] * n_rules
    for _ in range(rounds):
        sure = {p: 1 / (1 + exp(-(log(prior / (1 - prior)) + sum(log(good[k][v + 1] / bad[k][v + 1]) for k, v in enumerate(p))))) for p in patterns}
        n_good = sum(n * sure[p] for p, n in patterns.items())

        def shares(start, weight, n):
            return [[(sum(c * weight(p) for p, c in patterns.items() if p[k] == v) + trust * total * start[v + 1]) / (n + trust * total)
                     for v in (-1, 0, 1)] for k in range(n_rules)]
        good, bad = shares(GOOD_START, lambda p: sure[p], n_good), shares(BAD_START, lambda p: 1 - sure[p], total - n_good)
        prior = min(0.99, max(0.05, n_good / total))
    return prior, good, bad


def test_estimate_equals_plain_loops(spark):
    draw = random.Random(4)
    rules = tuple(Rule(n, "", "") for n in "abc")
    rows = [tuple(draw.choices((-1, 0, 1), (8, 1, 1) if k % 5 == 0 else (1, 2, 7))[0] for _ in rules) for k in range(300)]
    model = vote_shares(spark.createDataFrame(rows, "a int, b int, c int"), rules, rounds=12)
    prior, good, bad = estimate({p: rows.count(p) for p in set(rows)}, 3, 12, 0.01)
    flat = lambda table: [v for row in table for v in row]
    for got, want in zip([model["prior"], *flat(model["good"]), *flat(model["bad"])], [prior, *flat(good), *flat(bad)]):
        assert abs(got - want) < 1e-9


def test_verdicts_agree_with_labels(spark):
    """The rules never see a label; texts that the two base rules let through must still be told apart."""
    folder = data_root() / "sf0.01"
    judged = judge_quality(spark.read.parquet(str(folder / "documents.parquet"))).where("NOT base_failed")
    labelled = judged.join(spark.read.parquet(str(folder / "labels.parquet")).select("doc_id", "quality").toDF("doc_id", "label"), "doc_id")
    n = {(r["label"], r["kept"]): r["count"] for r in labelled.groupBy(F.col("label").cast("int").alias("label"), "kept").count().collect()}
    assert n[0, False] >= 0.9 * (n[0, False] + n.get((0, True), 0)) and n[1, True] >= 0.98 * (n[1, True] + n.get((1, False), 0))


def test_clean_documents_stay_where_none_is_bad(spark):
    prose = " ".join(f"Plain words{k} follow each other here{k}." for k in range(30))
    docs = spark.createDataFrame([(k, f"{prose} Text{k} ends.") for k in range(50)] + [(99, None), (99, None)], "doc_id long, text string")
    kept = judge_quality(docs).groupBy("kept").count().collect()
    assert sorted(map(tuple, kept)) == [(False, 2), (True, 50)]
    assert len({r.name for r in RULES}) == len(RULES)
