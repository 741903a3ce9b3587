"""Business metrics over the star schema.

Revenue is the sum of item ``price``; an item row counts as one item sold.
The revenue metrics count only *revenue orders* (status not exactly
'canceled' or 'unavailable'); the dashboard views in
:mod:`marketlake.plans.views` use the same plans with no exclusion.

Plan shape, chosen for very large fact tables:

* Items are summed per order (or per product) **before** joining, so joins see
  one row per order and per-month / per-state counts need no distinct
  aggregate.  Partial aggregation also absorbs hot sellers and products.
* Dimension joins are left to adaptive execution, which broadcasts a side only
  when its measured size is under the threshold and otherwise shuffles.
* Sums are exact decimals; every mean and ratio is rounded once with halves
  away from zero (:func:`marketlake.functions.exact_ratio`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions import (
    days_between, exact_mean, exact_percent, exact_ratio, hours_between, round_money,
)
from marketlake.operators.constraints import union_all
from marketlake.operators.median import exact_median
from marketlake.plans.star import Star
from marketlake.schemas import NON_REVENUE_STATUSES

TOP_CATEGORIES = 10
TOP_FREIGHT_CATEGORIES = 15
FUNNEL_STAGES = ("approved", "shipped", "delivered", "canceled")


def revenue_orders(fact_orders: DataFrame,
                   excluded: Sequence[str] = NON_REVENUE_STATUSES) -> DataFrame:
    """Orders that count toward revenue: status not exactly one of ``excluded``.

    Variants such as 'CANCELED' or 'canceled ' are kept, as are in-flight orders.
    """
    return fact_orders.filter(~F.coalesce(F.col("order_status").isin(*excluded), F.lit(False)))


def _orders(star: Star, exclude: bool) -> DataFrame:
    return revenue_orders(star.fact_orders) if exclude else star.fact_orders


def _items_per_order(items: DataFrame) -> DataFrame:
    return items.groupBy("order_id").agg(F.sum("price").alias("price_sum"),
                                         F.sum("freight_value").alias("freight_sum"))


def _items_per_product(items: DataFrame) -> DataFrame:
    return items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_items"),
                                           F.sum("price").alias("price_sum"),
                                           F.sum("freight_value").alias("freight_sum"))


def monthly_revenue(star: Star, exclude: bool = True) -> DataFrame:
    """Per purchase month: orders with items, product revenue and revenue plus freight.

    Months without such orders do not appear.  Columns: order_month,
    num_orders, product_revenue, total_revenue; ordered by month.
    """
    orders = _orders(star, exclude).select("order_id", "order_purchase_date_id")
    per_order = _items_per_order(star.fact_order_items).join(orders, "order_id")
    dates = star.dim_date.select(F.col("date_id").alias("order_purchase_date_id"), "year_month")
    monthly = (per_order.join(dates, "order_purchase_date_id")
               .groupBy(F.col("year_month").alias("order_month"))
               .agg(F.count(F.lit(1)).alias("num_orders"),
                    F.sum("price_sum").alias("p"),
                    F.sum(F.col("price_sum") + F.col("freight_sum")).alias("t")))
    return (monthly.select("order_month", F.col("num_orders").cast("long"),
                           round_money("p").alias("product_revenue"),
                           round_money("t").alias("total_revenue"))
            .orderBy("order_month"))


def category_revenue(star: Star, exclude: bool = True, limit: int | None = TOP_CATEGORIES) -> DataFrame:
    """Items sold, revenue and mean item price per English category.

    With ``exclude`` only items of revenue orders count (items must join an
    order); without it every item counts, orders or not.  Ordered by revenue
    descending then name; ``limit`` keeps the top rows.
    """
    items = star.fact_order_items
    if exclude:
        items = items.join(revenue_orders(star.fact_orders).select("order_id"), "order_id",
                           "left_semi")
    per_product = _items_per_product(items)
    per_cat = (per_product.join(star.dim_products.select("product_id",
                                                         "product_category_name_english"),
                                "product_id")
               .groupBy("product_category_name_english")
               .agg(F.sum("n_items").alias("items_sold"), F.sum("price_sum").alias("rev")))
    out = (per_cat.select("product_category_name_english",
                          F.col("items_sold").cast("long"),
                          round_money("rev").alias("category_revenue"),
                          exact_mean("rev", "items_sold").alias("avg_item_price"))
           .orderBy(F.col("category_revenue").desc(), "product_category_name_english"))
    return out.limit(limit) if limit else out


def top_categories(star: Star, k: int = TOP_CATEGORIES) -> DataFrame:
    """The ``k`` English categories with most revenue among revenue orders."""
    return category_revenue(star, exclude=True, limit=k)


def state_revenue(star: Star, exclude: bool = True) -> DataFrame:
    """Per customer state (as stored): orders with items, revenue, revenue per order.

    Orders without items or without a customer record drop out.  Ordered by
    revenue descending, then state.
    """
    orders = _orders(star, exclude).select("order_id", "customer_id")
    per_order = _items_per_order(star.fact_order_items).join(orders, "order_id")
    customers = star.dim_customers.select("customer_id", "state")
    per_state = (per_order.join(customers, "customer_id")
                 .groupBy("state")
                 .agg(F.count(F.lit(1)).alias("num_orders"), F.sum("price_sum").alias("rev")))
    return (per_state.select("state", F.col("num_orders").cast("long"),
                             round_money("rev").alias("state_revenue"),
                             exact_mean("rev", "num_orders").alias("revenue_per_order"))
            .orderBy(F.col("state_revenue").desc(), "state"))


def funnel_wide(star: Star) -> DataFrame:
    """One row: all orders and those approved, handed to the carrier, delivered, canceled.

    Counts are independent and may overlap; empty input gives zeros.
    """
    o = star.fact_orders
    return o.agg(
        F.count(F.lit(1)).cast("long").alias("total_orders"),
        F.count("order_approved_at").cast("long").alias("approved"),
        F.count("order_delivered_carrier_date").cast("long").alias("shipped"),
        F.count("order_delivered_customer_date").cast("long").alias("delivered"),
        F.count_if(F.col("order_status") == "canceled").cast("long").alias("canceled"))


def funnel_stages(star: Star) -> DataFrame:
    """The four funnel counts as labelled rows (stage, n), zeros included."""
    wide = funnel_wide(star)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.col(s).alias("n")) for s in FUNNEL_STAGES])))


def _delivered_with_purchase_day(star: Star) -> DataFrame:
    orders = star.fact_orders.filter(F.col("order_delivered_customer_date").isNotNull())
    dates = star.dim_date.select(F.col("date_id").alias("order_purchase_date_id"),
                                 F.col("date").alias("purchase_date"))
    return orders.join(dates, "order_purchase_date_id")


def delivery_time(star: Star) -> DataFrame:
    """Mean and median days from purchase day to delivery day, and mean days early.

    Over delivered orders of any status.  Days are whole calendar days;
    negatives are kept.  The median is interpolated; its aggregation state
    grows with the number of distinct day counts only.
    """
    d = _delivered_with_purchase_day(star).select(
        days_between("purchase_date", "order_delivered_customer_date").alias("days"),
        days_between("order_delivered_customer_date", "order_estimated_delivery_date")
        .alias("early"))
    agg = d.agg(F.sum("days").alias("sd"), F.count("days").alias("nd"),
                F.median("days").alias("md"),
                F.sum("early").alias("se"), F.count("early").alias("ne"))
    return agg.select(
        exact_mean("sd", "nd").alias("avg_delivery_days"),
        round_money(F.col("md").cast("decimal(24,4)")).alias("median_delivery_days"),
        exact_mean("se", "ne").alias("avg_days_early_or_late"))


def repeat_customer_rate(star: Star) -> DataFrame:
    """Share of people (customer_unique_id) with more than one revenue order.

    Orders join customer records on customer_id; orders without items count.
    Counts per person are partial-aggregated, so a very frequent account is
    reduced map-side.  Columns: repeat_customers, total_customers,
    repeat_customer_rate_pct (null when nobody is counted).
    """
    orders = revenue_orders(star.fact_orders).select("order_id", "customer_id")
    people = (orders.join(star.dim_customers.select("customer_id", "customer_unique_id"),
                          "customer_id")
              .groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("n_orders")))
    agg = people.agg(F.count_if(F.col("n_orders") > 1).cast("long").alias("repeat_customers"),
                     F.count(F.lit(1)).cast("long").alias("total_customers"))
    return agg.select("repeat_customers", "total_customers",
                      exact_percent("repeat_customers", "total_customers")
                      .cast("decimal(5,2)").alias("repeat_customer_rate_pct"))


def payment_mix(star: Star) -> DataFrame:
    """Per payment type as stored, every order status: count, mean value, mean
    instalments (one place) and total.  Ordered by total descending, then type."""
    g = star.fact_payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("n"), F.sum("payment_value").alias("v"),
        F.sum("payment_installments").alias("si"), F.count("payment_installments").alias("ni"))
    return (g.select("payment_type", F.col("n").cast("long").alias("num_payments"),
                     exact_mean("v", "n").alias("avg_payment_value"),
                     exact_mean("si", "ni", places=1).alias("avg_installments"),
                     round_money("v").alias("total_payment_value"))
            .orderBy(F.col("total_payment_value").desc(), "payment_type"))


def freight_ratio(star: Star, k: int = TOP_FREIGHT_CATEGORIES) -> DataFrame:
    """The ``k`` categories, any status, where freight is the largest share of price.

    freight_pct_of_price is 100 × freight ÷ price, null when the price sum is
    zero; nulls rank first, ties by name.
    """
    per_cat = (_items_per_product(star.fact_order_items)
               .join(star.dim_products.select("product_id", "product_category_name_english"),
                     "product_id")
               .groupBy("product_category_name_english")
               .agg(F.sum("price_sum").alias("p"), F.sum("freight_sum").alias("f")))
    return (per_cat.select("product_category_name_english",
                           round_money("p").alias("product_revenue"),
                           round_money("f").alias("freight_cost"),
                           exact_percent("f", "p").alias("freight_pct_of_price"))
            .orderBy(F.col("freight_pct_of_price").desc_nulls_first(),
                     "product_category_name_english")
            .limit(k))


def payment_summary(star: Star) -> DataFrame:
    """Payment mix with a grand total row (payment_type null, is_total true).

    The total row averages all payment rows, not the group means.  Empty input
    gives no rows at all.
    """
    g = (star.fact_payments.rollup("payment_type")
         .agg(F.grouping("payment_type").alias("g"), F.count(F.lit(1)).alias("n"),
              F.sum("payment_value").alias("v"), F.sum("payment_installments").alias("si"),
              F.count("payment_installments").alias("ni")))
    return (g.filter(F.col("n") > 0)
            .select("payment_type", (F.col("g") == 1).alias("is_total"),
                    round_money("v").alias("total_payment_value"),
                    exact_mean("si", "ni").alias("avg_installments"),
                    F.col("n").cast("long").alias("num_records"))
            .orderBy("is_total", F.col("total_payment_value").desc(), "payment_type"))


def delivery_time_hours(cleaned_orders: DataFrame) -> DataFrame:
    """Delivery duration to the hour from the cleaned orders (full purchase timestamp).

    Over orders with a delivery timestamp, any status: count, mean and
    interpolated median hours from purchase to delivery, and mean hours
    delivered ahead of the estimate.  No rounding.
    """
    d = cleaned_orders.filter(F.col("order_delivered_customer_date").isNotNull()).select(
        hours_between("order_purchase_timestamp", "order_delivered_customer_date").alias("h"),
        hours_between("order_delivered_customer_date", "order_estimated_delivery_date")
        .alias("early"))
    means = d.agg(F.count(F.lit(1)).cast("long").alias("n_orders"),
                  F.avg("h").alias("avg_delivery_hours"),
                  F.avg("early").alias("avg_hours_early_or_late"))
    both = means.unionByName(exact_median(d, "h", "median_delivery_hours"), allowMissingColumns=True)
    return both.agg(*(F.max(c).alias(c) for c in (
        "n_orders", "avg_delivery_hours", "median_delivery_hours", "avg_hours_early_or_late")))


def payment_reconciliation(star: Star, tolerance: float = 0.01) -> DataFrame:
    """Orders whose payments differ from item price plus freight beyond ``tolerance``,
    or that lack items or payments.

    Each side is summed per order before the three are combined, so no row is
    multiplied; the three per-order frames are all partitioned by order_id.
    status is 'no_items', else 'no_payments', else 'mismatch'.
    """
    items = star.fact_order_items.groupBy("order_id").agg(
        F.sum(F.col("price") + F.col("freight_value")).alias("items_total"))
    pays = star.fact_payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("payments_total"))
    orders = star.fact_orders.select("order_id").distinct()
    combined = (orders.join(items, "order_id", "full_outer")
                .join(pays, "order_id", "full_outer"))
    it = F.coalesce("items_total", F.lit(0))
    pt = F.coalesce("payments_total", F.lit(0))
    diff = pt - it
    status = (F.when(F.col("items_total").isNull(), F.lit("no_items"))
              .when(F.col("payments_total").isNull(), F.lit("no_payments"))
              .when(F.abs(diff) > F.lit(tolerance).cast("decimal(22,6)"), F.lit("mismatch")))
    return (combined.select("order_id", round_money(it).alias("items_total"),
                            round_money(pt).alias("payments_total"),
                            round_money(diff).alias("difference"), status.alias("status"))
            .filter(F.col("status").isNotNull()))


def monthly_buyers_approx(star: Star, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct people per purchase month among revenue orders.

    HyperLogLog++ with relative standard deviation ``rsd``: fixed-size sketches
    merge across partitions, so the cost does not grow with distinct people.
    n_orders is exact.
    """
    orders = revenue_orders(star.fact_orders).select("customer_id", "order_purchase_date_id")
    dates = star.dim_date.select(F.col("date_id").alias("order_purchase_date_id"), "year_month")
    joined = (orders.join(star.dim_customers.select("customer_id", "customer_unique_id"),
                          "customer_id")
              .join(dates, "order_purchase_date_id"))
    return (joined.groupBy(F.col("year_month").alias("order_month"))
            .agg(F.approx_count_distinct("customer_unique_id", rsd).cast("double")
                 .alias("approx_buyers"),
                 F.count(F.lit(1)).cast("long").alias("n_orders"))
            .orderBy("order_month"))


def delivery_days_quantiles_approx(star: Star, quantiles: Sequence[float] = (0.5, 0.9, 0.99),
                                   accuracy: int = 10000) -> DataFrame:
    """Approximate delivery-day quantiles per customer state, delivered orders of any status.

    ``percentile_approx`` keeps a bounded sketch per state (rank error at most
    1/accuracy of the state's count) and returns values taken from the data.
    """
    d = (_delivered_with_purchase_day(star)
         .join(star.dim_customers.select("customer_id", "state"), "customer_id")
         .select("state", days_between("purchase_date", "order_delivered_customer_date")
                 .alias("days")))
    qs = list(quantiles)
    per_state = d.groupBy("state").agg(
        F.percentile_approx("days", qs, accuracy).alias("v"),
        F.count(F.lit(1)).cast("long").alias("n_orders"))
    return per_state.select(
        "state", F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"),
                                       F.col("v").alias("approx_days"))),
        "n_orders").select("state", F.col("quantile").cast("double"),
                           F.col("approx_days").cast("long"), "n_orders")


#: The eight business questions, with the column that tells the rows of each answer apart.
BUSINESS_METRICS = {
    "monthly_revenue": "order_month", "top_categories": "product_category_name_english",
    "state_revenue": "state", "funnel_stages": "stage", "delivery_time": None,
    "repeat_customer_rate": None, "payment_mix": "payment_type",
    "freight_ratio": "product_category_name_english",
}


def business_metrics(star: Star) -> DataFrame:
    """All eight answers as one table: metric, group_value, measure, value.

    One row for every value of every answer's rows; nulls are kept.  The group is
    null for answers of a single row.
    """
    parts = []
    for name, group in BUSINESS_METRICS.items():
        answer = globals()[name](star)
        values = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("decimal(22,2)").alias("value"))
                  for c in answer.columns if c != group]
        parts.append(answer.select(
            F.lit(name).alias("metric"), (F.col(group) if group else F.lit(None)).cast("string").alias("group_value"),
            F.inline(F.array(*values))))
    return union_all(parts)


REVIEW_SCORES = (1, 2, 3, 4, 5)


def review_scores(star: Star, reviews: DataFrame) -> DataFrame:
    """Per purchase month of the reviewed order, any status: reviews, mean score and
    the count of each score.

    ``reviews`` are the cleaned reviews (one row per review and order).  Reviews
    of orders missing from the orders fact drop out; a null score counts as a
    review but not toward the mean or any score column.  avg_score is rounded
    once to two places.  Months ascending.
    """
    orders = star.fact_orders.select("order_id", "order_purchase_date_id")
    dates = star.dim_date.select(F.col("date_id").alias("order_purchase_date_id"), "year_month")
    scored = (reviews.select("order_id", "review_score").join(orders, "order_id")
              .join(dates, "order_purchase_date_id"))
    score = F.col("review_score")
    monthly = scored.groupBy(F.col("year_month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(score).alias("s"), F.count(score).alias("ns"),
        *[F.count_if(score == k).alias(f"score_{k}") for k in REVIEW_SCORES])
    return (monthly.select("order_month", F.col("n").cast("long").alias("n_reviews"),
                           exact_mean("s", "ns").alias("avg_score"),
                           *[F.col(f"score_{k}").cast("long") for k in REVIEW_SCORES])
            .orderBy("order_month"))


def seller_performance(star: Star) -> DataFrame:
    """Per seller, over revenue orders: orders, items, revenue, mean delivery days
    and the share of delivered orders that arrived after the estimate.

    Items are clustered by order once, which serves both their sum per (order,
    seller) and the join to the orders.  The final per-seller aggregate is
    partial map-side, so a seller holding a large share of the items never
    reaches one task whole.  Delivery days run
    from purchase day to delivery day over orders with a delivery date; an
    order is late when its delivery day is after its estimated day (orders
    without an estimate do not count toward the share).  Columns: seller_id,
    state, num_orders, items_sold, revenue, avg_delivery_days,
    late_delivery_pct; revenue descending, then seller.
    """
    dates = star.dim_date.select(F.col("date_id").alias("order_purchase_date_id"),
                                 F.col("date").alias("purchase_date"))
    delivered = F.col("order_delivered_customer_date")
    orders = revenue_orders(star.fact_orders).join(dates, "order_purchase_date_id").select(
        "order_id",
        days_between("purchase_date", delivered).alias("days"),
        (days_between(delivered, "order_estimated_delivery_date") < 0).alias("late"))
    items = star.fact_order_items.select("order_id", "seller_id", "price").repartition("order_id")
    per_seller_order = items.groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.sum("price").alias("rev"))
    per_seller = (per_seller_order.join(orders, "order_id")
                  .groupBy("seller_id")
                  .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("n_items").alias("items"),
                       F.sum("rev").alias("rev"), F.sum("days").alias("sd"),
                       F.count("days").alias("nd"), F.count_if("late").alias("nl"),
                       F.count("late").alias("nk")))
    sellers = star.dim_sellers.select("seller_id", "state")
    return (per_seller.join(sellers, "seller_id", "left")
            .select("seller_id", "state", F.col("n_orders").cast("long").alias("num_orders"),
                    F.col("items").cast("long").alias("items_sold"),
                    round_money("rev").alias("revenue"),
                    exact_mean("sd", "nd").alias("avg_delivery_days"),
                    exact_percent("nl", "nk").alias("late_delivery_pct"))
            .orderBy(F.col("revenue").desc_nulls_last(), "seller_id"))


def customer_cohorts(star: Star) -> DataFrame:
    """People (customer_unique_id) grouped by the month of their first revenue order,
    with how many placed a revenue order in any later month.

    Orders without items count, as in the repeat rate.  Each person is reduced
    to a first and a last month by a partial aggregate, so a very frequent
    account is cut down map-side; months are numbers there, which Spark can
    aggregate by hash.  Columns: cohort_month, customers, returning_customers,
    returning_pct; months ascending.
    """
    orders = revenue_orders(star.fact_orders).select("customer_id", "order_purchase_date_id")
    dates = star.dim_date.select(F.col("date_id").alias("order_purchase_date_id"),
                                 F.expr("date_id div 100").alias("month_id"))
    people = (orders.join(star.dim_customers.select("customer_id", "customer_unique_id"),
                          "customer_id")
              .join(dates, "order_purchase_date_id")
              .groupBy("customer_unique_id")
              .agg(F.min("month_id").alias("first_month"),
                   F.max("month_id").alias("last_month")))
    cohorts = people.groupBy("first_month").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("last_month") > F.col("first_month")).alias("r"))
    month = F.format_string("%04d-%02d", F.expr("first_month div 100"), F.col("first_month") % 100)
    return (cohorts.select(month.alias("cohort_month"), F.col("n").cast("long").alias("customers"),
                           F.col("r").cast("long").alias("returning_customers"),
                           exact_percent("r", "n").alias("returning_pct"))
            .orderBy("cohort_month"))


def _review_scores_by(reviews: DataFrame, order_groups: DataFrame, key: str) -> DataFrame:
    """Reviews, mean score and count of each score per ``key``, where
    ``order_groups`` holds distinct (order_id, key) pairs; a review counts once
    for every group its order belongs to.  The aggregate is partial map-side,
    so a group holding most of the reviews never reaches one task whole."""
    scored = reviews.select("order_id", "review_score").join(order_groups, "order_id")
    score = F.col("review_score")
    per_group = scored.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.sum(score).alias("s"), F.count(score).alias("ns"),
        *[F.count_if(score == k).alias(f"score_{k}") for k in REVIEW_SCORES])
    return (per_group.select(key, F.col("n").cast("long").alias("n_reviews"),
                             exact_mean("s", "ns").alias("avg_score"),
                             *[F.col(f"score_{k}").cast("long") for k in REVIEW_SCORES])
            .orderBy(F.col("n_reviews").desc(), F.col(key).asc_nulls_last()))


def review_scores_by_category(star: Star, reviews: DataFrame) -> DataFrame:
    """Per English product category: reviews of orders holding an item of it,
    mean score and the count of each score, whatever the order status.

    Each review counts once for every distinct category among its order's
    items, so an order of three items of one category adds its review once.
    Columns: product_category_name_english, n_reviews, avg_score, score_1 to
    score_5; most reviews first, then category.
    """
    key = "product_category_name_english"
    categories = (star.fact_order_items.select("order_id", "product_id").distinct()
                  .join(star.dim_products.select("product_id", key), "product_id")
                  .select("order_id", key).dropDuplicates(["order_id", key]))
    return _review_scores_by(reviews, categories, key)


def seller_review_scores(star: Star, reviews: DataFrame) -> DataFrame:
    """Per seller: reviews of orders holding an item the seller sold, mean score
    and the count of each score, whatever the order status.

    Each review counts once for every distinct seller of its order's items.
    Items are clustered by order once, which serves both the distinct (order,
    seller) pairs and the join to the reviews.  Columns: seller_id,
    n_reviews, avg_score, score_1 to score_5; most reviews first, then seller.
    """
    sellers = (star.fact_order_items.select("order_id", "seller_id").repartition("order_id")
               .dropDuplicates(["order_id", "seller_id"]))
    return _review_scores_by(reviews, sellers, "seller_id")


def late_delivery_review_gap(star: Star, reviews: DataFrame) -> DataFrame:
    """Per purchase month: review scores of orders delivered after their
    estimate against those delivered on time, any order status.

    Only orders with both a delivery and an estimated date take part; an
    order is late when its delivery day is after its estimated day.  A null
    score counts as a review but not toward a mean.  score_gap is the on-time
    mean minus the late mean, both already rounded to two places; null when
    either side has no scored review.  Columns: order_month, n_late_reviews,
    avg_score_late, n_on_time_reviews, avg_score_on_time, score_gap; months
    ascending.
    """
    delivered = F.col("order_delivered_customer_date")
    estimated = F.col("order_estimated_delivery_date")
    dates = star.dim_date.select(F.col("date_id").alias("order_purchase_date_id"), "year_month")
    orders = (star.fact_orders.filter(delivered.isNotNull() & estimated.isNotNull())
              .join(dates, "order_purchase_date_id")
              .select("order_id", "year_month",
                      (days_between(delivered, estimated) < 0).alias("late")))
    scored = reviews.select("order_id", "review_score").join(orders, "order_id")
    score, late = F.col("review_score"), F.col("late")
    monthly = scored.groupBy(F.col("year_month").alias("order_month")).agg(
        F.count_if(late).alias("nl"), F.sum(F.when(late, score)).alias("sl"),
        F.count(F.when(late, score)).alias("cl"),
        F.count_if(~late).alias("no"), F.sum(F.when(~late, score)).alias("so"),
        F.count(F.when(~late, score)).alias("co"))
    so, co, sl, cl = (F.col(c).cast("decimal(19,0)") for c in ("so", "co", "sl", "cl"))  # products of longs could overflow
    out = monthly.select("order_month", F.col("nl").cast("long").alias("n_late_reviews"),
                         exact_mean("sl", "cl").alias("avg_score_late"),
                         F.col("no").cast("long").alias("n_on_time_reviews"),
                         exact_mean("so", "co").alias("avg_score_on_time"),
                         exact_ratio(so * cl - sl * co, cl * co).alias("score_gap"))
    return out.orderBy("order_month")


def category_delivery_time(star: Star) -> DataFrame:
    """Per English product category: delivered orders holding an item of it, and
    their mean and median days from purchase day to delivery day, any status.

    Each delivered order counts once for every distinct category among its
    items.  The median is interpolated and rounded to two places; its
    aggregation state grows with the number of distinct day counts only, so
    a category holding most of the orders stays cheap to merge.  Columns:
    product_category_name_english, n_orders, avg_delivery_days,
    median_delivery_days; slowest mean first, then category.
    """
    key = "product_category_name_english"
    categories = (star.fact_order_items.select("order_id", "product_id").distinct()
                  .join(star.dim_products.select("product_id", key), "product_id")
                  .select("order_id", key).dropDuplicates(["order_id", key]))
    days = _delivered_with_purchase_day(star).select(
        "order_id", days_between("purchase_date", "order_delivered_customer_date").alias("days"))
    per_cat = days.join(categories, "order_id").groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.sum("days").alias("sd"), F.median("days").alias("md"))
    return (per_cat.select(key, F.col("n").cast("long").alias("n_orders"),
                           exact_mean("sd", "n").alias("avg_delivery_days"),
                           round_money(F.col("md").cast("decimal(24,4)"))
                           .alias("median_delivery_days"))
            .orderBy(F.col("avg_delivery_days").desc_nulls_last(), F.col(key).asc_nulls_last()))


def seller_state_flows(star: Star) -> DataFrame:
    """Per shipping lane (seller state, customer state), over revenue orders:
    orders, items sold, revenue and mean purchase-to-delivery days.

    An order counts once in every lane its items travel; its revenue is split
    by the seller state of each item.  Items whose seller, order or customer
    record is missing drop out; mean days are over orders with a delivery
    date.  Items are summed per (order, seller) before they meet the sellers,
    then per (order, seller state), and the per-lane aggregate is partial
    map-side, so a lane holding most orders never reaches one task whole.
    Columns: seller_state, customer_state, num_orders, items_sold, revenue,
    avg_delivery_days; revenue descending, then lane.
    """
    sellers = star.dim_sellers.select("seller_id", F.col("state").alias("seller_state"))
    per_order_state = (star.fact_order_items.groupBy("order_id", "seller_id")
                       .agg(F.count(F.lit(1)).alias("n_items"), F.sum("price").alias("rev"))
                       .join(sellers, "seller_id")
                       .groupBy("order_id", "seller_state")
                       .agg(F.sum("n_items").alias("n_items"), F.sum("rev").alias("rev")))
    dates = star.dim_date.select(F.col("date_id").alias("order_purchase_date_id"),
                                 F.col("date").alias("purchase_date"))
    customers = star.dim_customers.select("customer_id", F.col("state").alias("customer_state"))
    orders = (revenue_orders(star.fact_orders).join(dates, "order_purchase_date_id")
              .join(customers, "customer_id")
              .select("order_id", "customer_state",
                      days_between("purchase_date", "order_delivered_customer_date")
                      .alias("days")))
    lanes = (per_order_state.join(orders, "order_id")
             .groupBy("seller_state", "customer_state")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("n_items").alias("items"),
                  F.sum("rev").alias("rev"), F.sum("days").alias("sd"),
                  F.count("days").alias("nd")))
    return (lanes.select("seller_state", "customer_state",
                         F.col("n").cast("long").alias("num_orders"),
                         F.col("items").cast("long").alias("items_sold"),
                         round_money("rev").alias("revenue"),
                         exact_mean("sd", "nd").alias("avg_delivery_days"))
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("seller_state").asc_nulls_last(),
                     F.col("customer_state").asc_nulls_last()))


def installment_mix_by_month(star: Star) -> DataFrame:
    """Per purchase month and payment type, any order status: payments, total
    value, the value paid in more than one instalment and its share.

    Payments of orders missing from the orders fact drop out; a payment
    without a value counts as a payment but adds no value.  The share is
    100 × instalment value ÷ total value, rounded once; null when the total
    is zero or null.  Columns: order_month, payment_type, n_payments,
    total_value, installment_value, installment_value_pct; months ascending,
    then total value descending, then type.
    """
    dates = star.dim_date.select(F.col("date_id").alias("order_purchase_date_id"), "year_month")
    orders = star.fact_orders.select("order_id", "order_purchase_date_id").join(
        dates, "order_purchase_date_id")
    value = F.col("payment_value")
    per_month = (star.fact_payments
                 .select("order_id", "payment_type", "payment_installments", "payment_value")
                 .join(orders, "order_id")
                 .groupBy(F.col("year_month").alias("order_month"), "payment_type")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("tv"),
                      F.coalesce(F.sum(F.when(F.col("payment_installments") > 1, value)),
                                 F.lit(0)).alias("iv")))
    return (per_month.select("order_month", "payment_type",
                             F.col("n").cast("long").alias("n_payments"),
                             round_money("tv").alias("total_value"),
                             round_money("iv").alias("installment_value"),
                             exact_percent("iv", "tv").alias("installment_value_pct"))
            .orderBy("order_month", F.col("total_value").desc_nulls_last(),
                     F.col("payment_type").asc_nulls_last()))


RESPONSE_WINDOW_HOURS = 48


def review_response_time(star: Star, reviews: DataFrame,
                         window_hours: int = RESPONSE_WINDOW_HOURS) -> DataFrame:
    """Per purchase month of the reviewed order: reviews with both a creation
    and an answer time, mean hours from creation to answer, and the share
    answered within ``window_hours``.

    Durations are exact microsecond differences; the mean is rounded once to
    two places and negative durations are kept.  Reviews of orders missing
    from the orders fact drop out.  Columns: order_month, n_reviews,
    avg_response_hours, pct_answered_in_window; months ascending.
    """
    orders = star.fact_orders.select("order_id", "order_purchase_date_id")
    dates = star.dim_date.select(F.col("date_id").alias("order_purchase_date_id"), "year_month")
    micros = F.timestamp_diff("MICROSECOND", F.col("review_creation_date"),
                              F.col("review_answer_timestamp"))
    timed = (reviews.select("order_id", micros.alias("us")).filter(F.col("us").isNotNull())
             .join(orders, "order_id").join(dates, "order_purchase_date_id"))
    monthly = timed.groupBy(F.col("year_month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("us").cast("decimal(38,0)")).alias("su"),  # a long sum could overflow
        F.count_if(F.col("us") <= window_hours * 3_600_000_000).alias("nw"))
    return (monthly.select("order_month", F.col("n").cast("long").alias("n_reviews"),
                           exact_ratio("su", F.col("n").cast("decimal(19,0)") * F.lit(3_600_000_000))
                           .alias("avg_response_hours"),
                           exact_percent("nw", "n").alias("pct_answered_in_window"))
            .orderBy("order_month"))
