"""Exact ranks within groups against sorting, and the analyses built on them."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from marketlake.operators.ranked import middle_ranks, ranked_values
from marketlake.plans import insights
from marketlake.plans.star import build_star

from rows import customer, item, order, product, raw_tables


def test_ranked_values_equal_those_of_sorted_groups(spark):
    draw = random.Random(2)
    groups = {"wide": [draw.randrange(-2 ** 50, 2 ** 50) for _ in range(500)], "narrow": [draw.randrange(3) for _ in range(301)],
              "one": [7], "negative": [-5, -5, -9, -1]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("one", None), ("none", None)]
    df = spark.createDataFrame(rows, "name string, amount long")
    got = {}
    for r in ranked_values(df, "name", "amount", F.expr("array(1, 2, total div 3, total, total + 1, total)")).collect():
        assert r["total"] == len(groups[r["name"]])
        got.setdefault(r["name"], {})[r["rank"]] = r["value"]
    for name, values in groups.items():
        n = len(values)
        assert got[name] == {k: sorted(values)[k - 1] for k in {1, 2, n // 3, n} if 1 <= k <= n}
    assert "none" not in got
    assert ranked_values(df.limit(0), "name", "amount", middle_ranks()).count() == 0


def test_scores_compare_with_strictly_worse_people(spark):
    raw = raw_tables(
        spark, raw_customers=[customer(f"c{k}", f"person{k}", k) for k in range(10)],
        raw_orders=[order(f"o{k}", f"c{k}", "delivered", f"2023-01-{k + 1:02d} 10:00:00", k) for k in range(10)],
        raw_order_items=[item(f"o{k}", 1, float(k), 1.0, k) for k in range(1, 10)])
    people = sorted(insights.customer_rfm(build_star(raw)).collect(), key=lambda r: r["customer_unique_id"])
    assert [r["monetary_score"] for r in people] == [r["recency_score"] for r in people] == [1, 1, 2, 2, 3, 3, 4, 4, 5, 5]
    assert {r["frequency_score"] for r in people} == {1}
    assert [r["recency_days"] for r in people] == list(range(9, -1, -1)) and people[0]["revenue"] == 0
    assert insights.customer_rfm(build_star(raw_tables(spark))).count() == 0


def test_pairs_of_a_large_order_do_not_depend_on_blocks(spark):
    names = [f"p{k:02d}" for k in range(30)]
    raw = raw_tables(
        spark, raw_customers=[customer("c1", "ann", 1)], raw_products=[product(p, "cat", 1) for p in names],
        raw_orders=[order(o, "c1", s, "2023-01-01 10:00:00", k) for k, (o, s) in enumerate([("o1", "delivered"), ("o2", "shipped"), ("o3", "canceled")])],
        raw_order_items=[item("o1", k, 1.0, 1.0, k, product=p) for k, p in enumerate(names + ["p00"])]
        + [item("o2", 1, 1.0, 1.0, 90, product="p00"), item("o3", 1, 1.0, 1.0, 91, product="p01"), item("o3", 2, 1.0, 1.0, 92, product="p02")])
    whole, dealt = (sorted(map(tuple, insights.products_bought_together(build_star(raw), block).collect())) for block in (1000, 7))
    assert whole == dealt and len(whole) == 30 * 29 // 2
    assert whole[0] == ("p00", "p01", 1, 2, 1, 1.0)
