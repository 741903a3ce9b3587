"""Metric semantics on small hand-built orders, including the edge cases."""

from __future__ import annotations

from decimal import Decimal

from marketlake.plans import cleaning, metrics, views
from marketlake.plans.star import build_star

from rows import customer, item, order, payment, product, raw_tables


def _star(spark, **rows):
    return build_star(raw_tables(spark, **rows))


def test_dim_date_spans_sixty_days_either_side(spark):
    raw = raw_tables(spark, raw_orders=[order("o1", "c1", "delivered", "2023-01-01 10:00:00", 1)])
    dates = cleaning.build_dim_date(raw["raw_orders"]).orderBy("date_id").collect()
    assert len(dates) == 121
    assert dates[0]["date_id"] == 20221102 and dates[-1]["date_id"] == 20230302
    sunday = [d for d in dates if d["date_id"] == 20230101][0]
    assert (sunday["day_name"], sunday["day_of_week"], sunday["is_weekend"],
            sunday["month_name"], sunday["year_month"]) == ("Sunday", 6, True, "January", "2023-01")


def test_first_received_row_wins_in_cleaning(spark):
    raw = raw_tables(spark, raw_orders=[
        order("o1", "c1", "shipped", "2023-01-01 10:00:00", 5),
        order("o1", "c1", "delivered", "2023-01-01 10:00:00", 9, delivered="2023-01-04 00:00:00"),
        order("o1", "c1", "shipped", "2023-01-01 10:00:00", 5)])
    rows = cleaning.clean_orders(raw["raw_orders"]).collect()
    assert len(rows) == 1 and rows[0]["order_status"] == "shipped"
    assert rows[0]["order_delivered_customer_date"] is None


def test_revenue_excludes_only_exact_statuses(spark):
    star = _star(spark,
                 raw_orders=[order("o1", "c1", "delivered", "2023-01-01 10:00:00", 1),
                             order("o2", "c2", "canceled", "2023-01-02 10:00:00", 2),
                             order("o3", "c3", "CANCELED", "2023-01-03 10:00:00", 3),
                             order("o4", "c4", "canceled ", "2023-02-03 10:00:00", 4)],
                 raw_order_items=[item("o1", 1, 10.0, 1.0, 1), item("o2", 1, 5.0, 1.0, 2),
                                  item("o3", 1, 2.5, 0.5, 3), item("o4", 1, 1.25, 0.0, 4)])
    got = [tuple(r) for r in metrics.monthly_revenue(star).collect()]
    assert got == [("2023-01", 2, Decimal("12.50"), Decimal("14.00")),
                   ("2023-02", 1, Decimal("1.25"), Decimal("1.25"))]
    view = [tuple(r) for r in views.vw_monthly_revenue(star).collect()]
    assert view[0] == ("2023-01", 3, Decimal("17.50"), Decimal("20.00"))


def test_repeat_rate_counts_people_not_records(spark):
    star = _star(spark,
                 raw_orders=[order("o1", "c1", "delivered", "2023-01-01 10:00:00", 1),
                             order("o2", "c2", "delivered", "2023-01-02 10:00:00", 2),
                             order("o3", "c3", "delivered", "2023-01-03 10:00:00", 3)],
                 raw_customers=[customer("c1", "person-a", 1), customer("c2", "person-a", 2),
                                customer("c3", "person-b", 3)])
    assert tuple(metrics.repeat_customer_rate(star).first()) == (1, 2, Decimal("50.00"))


def test_repeat_rate_with_nobody_is_null(spark):
    assert tuple(metrics.repeat_customer_rate(_star(spark)).first()) == (0, 0, None)


def test_funnel_of_no_orders_is_zeros(spark):
    star = _star(spark)
    assert tuple(metrics.funnel_wide(star).first()) == (0, 0, 0, 0, 0)
    assert [tuple(r) for r in metrics.funnel_stages(star).collect()] == [
        ("approved", 0), ("shipped", 0), ("delivered", 0), ("canceled", 0)]


def test_delivery_median_interpolates_and_days_are_calendar_days(spark):
    rows = [order(f"o{i}", f"c{i}", "delivered", "2023-01-01 23:59:00", i,
                  delivered=f"2023-01-{1 + d:02d} 00:01:00", estimated="2023-01-12 00:00:00")
            for i, d in enumerate([1, 2, 4, 10])]
    star = _star(spark, raw_orders=rows)
    assert tuple(metrics.delivery_time(star).first()) == (
        Decimal("4.25"), Decimal("3.00"), Decimal("6.75"))
    assert tuple(metrics.delivery_time(_star(spark)).first()) == (None, None, None)


def test_payment_summary_total_row_averages_all_rows(spark):
    star = _star(spark, raw_order_payments=[
        payment("o1", 1, "A", 4, 10.0, 1), payment("o2", 1, "A", 4, 10.0, 2),
        payment("o3", 1, "A", 4, 10.0, 3), payment("o4", 1, "B", 1, 5.0, 4)])
    got = [tuple(r) for r in metrics.payment_summary(star).collect()]
    assert got == [("A", False, Decimal("30.00"), Decimal("4.00"), 3),
                   ("B", False, Decimal("5.00"), Decimal("1.00"), 1),
                   (None, True, Decimal("35.00"), Decimal("3.25"), 4)]
    assert metrics.payment_summary(_star(spark)).count() == 0


def test_freight_ratio_ranks_zero_price_first(spark):
    star = _star(spark,
                 raw_order_items=[item("o1", 1, 0.0, 3.0, 1, product="p1"),
                                  item("o2", 1, 10.0, 5.0, 2, product="p2"),
                                  item("o3", 1, 10.0, 1.0, 3, product="p3")],
                 raw_products=[product("p1", "free", 1), product("p2", "heavy", 2),
                               product("p3", "light", 3)],
                 raw_category_translation=[("free", "free_en", 1), ("heavy", "heavy_en", 2)])
    got = [(r[0], r[3]) for r in metrics.freight_ratio(star).collect()]
    assert got == [("free_en", None), ("heavy_en", Decimal("50.00")), ("unknown", Decimal("10.00"))]


def test_payment_reconciliation_statuses(spark):
    star = _star(spark,
                 raw_orders=[order("o1", "c1", "delivered", "2023-01-01 10:00:00", 1),
                             order("o2", "c2", "delivered", "2023-01-01 10:00:00", 2),
                             order("o3", "c3", "delivered", "2023-01-01 10:00:00", 3),
                             order("o4", "c4", "delivered", "2023-01-01 10:00:00", 4)],
                 raw_order_items=[item("o1", 1, 10.0, 1.0, 1), item("o2", 1, 10.0, 1.0, 2),
                                  item("o3", 1, 10.0, 1.0, 3)],
                 raw_order_payments=[payment("o1", 1, "A", 1, 11.01, 1),
                                     payment("o2", 1, "A", 1, 11.02, 2),
                                     payment("o4", 1, "A", 1, 3.0, 3)])
    got = {r["order_id"]: r["status"] for r in metrics.payment_reconciliation(star).collect()}
    assert got == {"o2": "mismatch", "o3": "no_payments", "o4": "no_items"}


def test_approximate_buyers_stay_near_the_exact_count(spark):
    n = 3000
    orders_ = [order(f"o{i}", f"c{i}", "delivered", f"2023-0{1 + i % 3}-05 10:00:00", i)
               for i in range(n)]
    people = [customer(f"c{i}", f"person-{i % 2000}", i) for i in range(n)]
    star = _star(spark, raw_orders=orders_, raw_customers=people)
    exact = {}
    for i in range(n):
        exact.setdefault(f"2023-0{1 + i % 3}", set()).add(i % 2000)
    for r in metrics.monthly_buyers_approx(star).collect():
        assert abs(r["approx_buyers"] - len(exact[r["order_month"]])) <= 0.06 * len(
            exact[r["order_month"]])
        assert r["n_orders"] == n // 3


def test_approximate_quantiles_are_data_values_near_their_rank(spark):
    days = [(i * 7) % 50 for i in range(500)]
    orders_ = [order(f"o{i}", f"c{i}", "delivered", "2023-01-01 10:00:00", i,
                     delivered=f"2023-{1 + (1 + d) // 28:02d}-{1 + (1 + d) % 28:02d} 10:00:00")
               for i, d in enumerate(days)]
    star = _star(spark, raw_orders=orders_,
                 raw_customers=[customer(f"c{i}", f"p{i}", i) for i in range(500)])
    exact = sorted(r["d"] for r in star.fact_orders.join(star.dim_date.withColumnRenamed(
        "date_id", "order_purchase_date_id"), "order_purchase_date_id")
        .selectExpr("datediff(cast(order_delivered_customer_date as date), date) AS d").collect())
    got = metrics.delivery_days_quantiles_approx(star).orderBy("quantile").collect()
    assert [r["quantile"] for r in got] == [0.5, 0.9, 0.99]
    for r in got:
        assert r["approx_days"] in exact and r["n_orders"] == 500
        lo = sum(1 for v in exact if v < r["approx_days"])
        hi = sum(1 for v in exact if v <= r["approx_days"])
        target = r["quantile"] * 500
        assert lo - 5 <= target <= hi + 5
    assert [r["approx_days"] for r in got] == sorted(r["approx_days"] for r in got)


def _review(review_id, order_id, score, seq):
    return (review_id, order_id, score, None, "ok", "2023-01-10 00:00:00",
            "2023-01-11 00:00:00", seq)


def test_review_counts_once_per_category_and_seller_of_its_order(spark):
    def prod(pid, cat, seq):
        return (pid, cat, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, seq)
    raw = raw_tables(
        spark,
        raw_orders=[order("o1", "c1", "delivered", "2023-01-01 10:00:00", 1),
                    order("o2", "c1", "canceled", "2023-01-02 10:00:00", 2)],
        raw_customers=[customer("c1", "person", 1)],
        raw_products=[prod("p1", "a", 1), prod("p2", "a", 2), prod("p3", "b", 3)],
        raw_category_translation=[("a", "A", 1), ("b", "B", 2)],
        raw_order_items=[item("o1", 1, 10.0, 1.0, 1, product="p1"),
                         item("o1", 2, 10.0, 1.0, 2, product="p2"),
                         item("o1", 3, 10.0, 1.0, 3, product="p3"),
                         item("o2", 1, 10.0, 1.0, 4, product="p1")],
        # A review repeated on arrival counts once; a review of an order without
        # items adds nothing.
        raw_order_reviews=[_review("r1", "o1", 5, 1), _review("r1", "o1", 5, 2),
                           _review("r2", "o2", 2, 3), _review("r3", "o9", 1, 4)])
    star = build_star(raw)
    reviews = cleaning.clean_reviews(raw["raw_order_reviews"])
    rows = {r["product_category_name_english"]: r
            for r in metrics.review_scores_by_category(star, reviews).collect()}
    assert set(rows) == {"A", "B"}
    assert (rows["A"]["n_reviews"], rows["A"]["avg_score"], rows["A"]["score_5"],
            rows["A"]["score_2"]) == (2, Decimal("3.50"), 1, 1)
    assert (rows["B"]["n_reviews"], rows["B"]["avg_score"]) == (1, Decimal("5.00"))
    by_seller = metrics.seller_review_scores(star, reviews).collect()
    assert [(r["seller_id"], r["n_reviews"], r["avg_score"]) for r in by_seller] == \
        [("s1", 2, Decimal("3.50"))]
