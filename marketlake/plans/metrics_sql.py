"""The business metrics and dashboard views stated in plain SQL (DuckDB dialect).

Each statement reads the raw tables (registered as views under their names)
through :data:`marketlake.plans.star_sql.STAR_CTES` and says what the metric
of the same name in :mod:`marketlake.plans.metrics` or
:mod:`marketlake.plans.views` returns.
"""

from __future__ import annotations

from marketlake.plans.star_sql import (
    CLEAN_ORDERS_SQL, CLEAN_REVIEWS_SQL, exact_ratio, money, over_star,
)


def _monthly(orders: str) -> str:
    return over_star(f"""
SELECT d.year_month AS order_month, CAST(count(DISTINCT o.order_id) AS BIGINT) AS num_orders,
       {money("sum(i.price)")} AS product_revenue,
       {money("sum(i.price + i.freight_value)")} AS total_revenue
FROM {orders} o
JOIN fact_order_items i ON i.order_id = o.order_id
JOIN dim_date d ON d.date_id = o.order_purchase_date_id
GROUP BY d.year_month
ORDER BY order_month
""")


def _category(revenue_only: bool, limit: str) -> str:
    join = ("JOIN revenue_orders o ON o.order_id = i.order_id" if revenue_only else "")
    return over_star(f"""
SELECT p.product_category_name_english, CAST(count(*) AS BIGINT) AS items_sold,
       {money("sum(i.price)")} AS category_revenue,
       {exact_ratio("sum(i.price)", "count(*)")} AS avg_item_price
FROM fact_order_items i
{join}
JOIN dim_products p ON p.product_id = i.product_id
GROUP BY p.product_category_name_english
ORDER BY category_revenue DESC, p.product_category_name_english
{limit}
""")


def _state(orders: str) -> str:
    return over_star(f"""
SELECT c.state, CAST(count(DISTINCT o.order_id) AS BIGINT) AS num_orders,
       {money("sum(i.price)")} AS state_revenue,
       {exact_ratio("sum(i.price)", "count(DISTINCT o.order_id)")} AS revenue_per_order
FROM {orders} o
JOIN fact_order_items i ON i.order_id = o.order_id
JOIN dim_customers c ON c.customer_id = o.customer_id
GROUP BY c.state
ORDER BY state_revenue DESC, c.state
""")


_FUNNEL_WIDE = """
SELECT CAST(count(*) AS BIGINT) AS total_orders,
       CAST(count(order_approved_at) AS BIGINT) AS approved,
       CAST(count(order_delivered_carrier_date) AS BIGINT) AS shipped,
       CAST(count(order_delivered_customer_date) AS BIGINT) AS delivered,
       CAST(count(*) FILTER (WHERE order_status = 'canceled') AS BIGINT) AS canceled
FROM fact_orders
"""

_FUNNEL_STAGES = f"""
SELECT stage, n FROM (
  SELECT 1 AS k, 'approved' AS stage, approved AS n FROM ({_FUNNEL_WIDE})
  UNION ALL SELECT 2, 'shipped', shipped FROM ({_FUNNEL_WIDE})
  UNION ALL SELECT 3, 'delivered', delivered FROM ({_FUNNEL_WIDE})
  UNION ALL SELECT 4, 'canceled', canceled FROM ({_FUNNEL_WIDE}))
ORDER BY k
"""

MONTHLY_REVENUE_SQL = _monthly("revenue_orders")
VW_MONTHLY_REVENUE_SQL = _monthly("fact_orders")
TOP_CATEGORIES_SQL = _category(True, "LIMIT 10")
VW_CATEGORY_REVENUE_SQL = _category(False, "")
STATE_REVENUE_SQL = _state("revenue_orders")
VW_STATE_REVENUE_SQL = _state("fact_orders")
FUNNEL_WIDE_SQL = over_star(_FUNNEL_WIDE)
FUNNEL_STAGES_SQL = over_star(_FUNNEL_STAGES)
VW_ORDER_FUNNEL_SQL = FUNNEL_STAGES_SQL

DELIVERY_TIME_SQL = over_star(f"""
SELECT {exact_ratio("sum(days)", "count(days)")} AS avg_delivery_days,
       {money("CAST(quantile_cont(days, 0.5) AS DECIMAL(24,4))")} AS median_delivery_days,
       {exact_ratio("sum(early)", "count(early)")} AS avg_days_early_or_late
FROM (
  SELECT datediff('day', d.date, CAST(o.order_delivered_customer_date AS DATE)) AS days,
         datediff('day', CAST(o.order_delivered_customer_date AS DATE),
                  CAST(o.order_estimated_delivery_date AS DATE)) AS early
  FROM fact_orders o JOIN dim_date d ON d.date_id = o.order_purchase_date_id
  WHERE o.order_delivered_customer_date IS NOT NULL)
""")

REPEAT_CUSTOMER_RATE_SQL = over_star(f"""
SELECT CAST(repeat_customers AS BIGINT) AS repeat_customers,
       CAST(total_customers AS BIGINT) AS total_customers,
       CAST({exact_ratio("100 * repeat_customers", "total_customers")} AS DECIMAL(5,2))
         AS repeat_customer_rate_pct
FROM (
  SELECT count(*) FILTER (WHERE n > 1) AS repeat_customers, count(*) AS total_customers
  FROM (
    SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS n
    FROM revenue_orders o JOIN dim_customers c ON c.customer_id = o.customer_id
    GROUP BY c.customer_unique_id))
""")

PAYMENT_MIX_SQL = over_star(f"""
SELECT payment_type, CAST(count(*) AS BIGINT) AS num_payments,
       {exact_ratio("sum(payment_value)", "count(*)")} AS avg_payment_value,
       {exact_ratio("sum(payment_installments)", "count(payment_installments)", 1)}
         AS avg_installments,
       {money("sum(payment_value)")} AS total_payment_value
FROM fact_payments
GROUP BY payment_type
ORDER BY total_payment_value DESC, payment_type
""")

FREIGHT_RATIO_SQL = over_star(f"""
SELECT p.product_category_name_english,
       {money("sum(i.price)")} AS product_revenue,
       {money("sum(i.freight_value)")} AS freight_cost,
       {exact_ratio("100 * sum(i.freight_value)", "sum(i.price)")} AS freight_pct_of_price
FROM fact_order_items i JOIN dim_products p ON p.product_id = i.product_id
GROUP BY p.product_category_name_english
ORDER BY freight_pct_of_price DESC NULLS FIRST, p.product_category_name_english
LIMIT 15
""")

PAYMENT_SUMMARY_SQL = over_star(f"""
SELECT payment_type, is_total, total_payment_value, avg_installments, num_records FROM (
  SELECT payment_type, false AS is_total, {money("sum(payment_value)")} AS total_payment_value,
         {exact_ratio("sum(payment_installments)", "count(payment_installments)")}
           AS avg_installments,
         CAST(count(*) AS BIGINT) AS num_records
  FROM fact_payments GROUP BY payment_type
  UNION ALL
  SELECT NULL, true, {money("sum(payment_value)")},
         {exact_ratio("sum(payment_installments)", "count(payment_installments)")},
         CAST(count(*) AS BIGINT)
  FROM fact_payments HAVING count(*) > 0)
ORDER BY is_total, total_payment_value DESC, payment_type
""")

DELIVERY_TIME_HOURS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_orders, avg(h) AS avg_delivery_hours,
       quantile_cont(h, 0.5) AS median_delivery_hours, avg(early) AS avg_hours_early_or_late
FROM (
  SELECT epoch_us(order_delivered_customer_date - order_purchase_timestamp) / 3600000000.0 AS h,
         epoch_us(order_estimated_delivery_date - order_delivered_customer_date)
           / 3600000000.0 AS early
  FROM ({CLEAN_ORDERS_SQL})
  WHERE order_delivered_customer_date IS NOT NULL)
"""

PAYMENT_RECONCILIATION_SQL = over_star(f"""
SELECT order_id, {money("it")} AS items_total, {money("pt")} AS payments_total,
       {money("pt - it")} AS difference, status
FROM (
  SELECT k.order_id, coalesce(i.t, 0) AS it, coalesce(p.t, 0) AS pt,
         CASE WHEN i.t IS NULL THEN 'no_items'
              WHEN p.t IS NULL THEN 'no_payments'
              WHEN abs(p.t - i.t) > 0.01 THEN 'mismatch' END AS status
  FROM (SELECT order_id FROM fact_orders UNION SELECT order_id FROM fact_order_items
        UNION SELECT order_id FROM fact_payments) k
  LEFT JOIN (SELECT order_id, sum(price + freight_value) AS t FROM fact_order_items
             GROUP BY order_id) i ON i.order_id = k.order_id
  LEFT JOIN (SELECT order_id, sum(payment_value) AS t FROM fact_payments
             GROUP BY order_id) p ON p.order_id = k.order_id)
WHERE status IS NOT NULL
""")

REVIEW_SCORES_SQL = over_star(f"""
SELECT d.year_month AS order_month, CAST(count(*) AS BIGINT) AS n_reviews,
       {exact_ratio("sum(r.review_score)", "count(r.review_score)")} AS avg_score,
       {", ".join(f"CAST(count(*) FILTER (WHERE r.review_score = {k}) AS BIGINT) AS score_{k}"
                  for k in range(1, 6))}
FROM ({CLEAN_REVIEWS_SQL}) r
JOIN fact_orders o ON o.order_id = r.order_id
JOIN dim_date d ON d.date_id = o.order_purchase_date_id
GROUP BY d.year_month
ORDER BY order_month
""")

SELLER_PERFORMANCE_SQL = over_star(f"""
SELECT i.seller_id, s.state, CAST(count(DISTINCT o.order_id) AS BIGINT) AS num_orders,
       CAST(count(*) AS BIGINT) AS items_sold, {money("sum(i.price)")} AS revenue,
       {exact_ratio("sum(o.days) FILTER (WHERE i.first_of_order)",
                    "count(o.days) FILTER (WHERE i.first_of_order)")} AS avg_delivery_days,
       {exact_ratio("100 * count(*) FILTER (WHERE i.first_of_order AND o.late)",
                    "count(o.late) FILTER (WHERE i.first_of_order)")} AS late_delivery_pct
FROM (SELECT *, row_number() OVER (PARTITION BY order_id, seller_id) = 1 AS first_of_order
      FROM fact_order_items) i
JOIN (SELECT r.order_id,
             datediff('day', d.date, CAST(r.order_delivered_customer_date AS DATE)) AS days,
             CAST(r.order_delivered_customer_date AS DATE)
               > CAST(r.order_estimated_delivery_date AS DATE) AS late
      FROM revenue_orders r JOIN dim_date d ON d.date_id = r.order_purchase_date_id) o
  ON o.order_id = i.order_id
LEFT JOIN dim_sellers s ON s.seller_id = i.seller_id
GROUP BY i.seller_id, s.state
ORDER BY revenue DESC NULLS LAST, i.seller_id
""")

CUSTOMER_COHORTS_SQL = over_star(f"""
SELECT cohort_month, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE later) AS BIGINT) AS returning_customers,
       {exact_ratio("100 * count(*) FILTER (WHERE later)", "count(*)")} AS returning_pct
FROM (
  SELECT c.customer_unique_id, min(d.year_month) AS cohort_month,
         max(d.year_month) > min(d.year_month) AS later
  FROM revenue_orders o
  JOIN dim_customers c ON c.customer_id = o.customer_id
  JOIN dim_date d ON d.date_id = o.order_purchase_date_id
  GROUP BY c.customer_unique_id)
GROUP BY cohort_month
ORDER BY cohort_month
""")

REVIEW_SCORES_BY_CATEGORY_SQL = over_star(f"""
SELECT c.product_category_name_english, CAST(count(*) AS BIGINT) AS n_reviews,
       {exact_ratio("sum(r.review_score)", "count(r.review_score)")} AS avg_score,
       {", ".join(f"CAST(count(*) FILTER (WHERE r.review_score = {k}) AS BIGINT) AS score_{k}"
                  for k in range(1, 6))}
FROM ({CLEAN_REVIEWS_SQL}) r
JOIN (SELECT DISTINCT i.order_id, p.product_category_name_english
      FROM fact_order_items i JOIN dim_products p ON p.product_id = i.product_id) c
  ON c.order_id = r.order_id
GROUP BY c.product_category_name_english
ORDER BY n_reviews DESC, c.product_category_name_english NULLS LAST
""")

SELLER_REVIEW_SCORES_SQL = over_star(f"""
SELECT c.seller_id, CAST(count(*) AS BIGINT) AS n_reviews,
       {exact_ratio("sum(r.review_score)", "count(r.review_score)")} AS avg_score,
       {", ".join(f"CAST(count(*) FILTER (WHERE r.review_score = {k}) AS BIGINT) AS score_{k}"
                  for k in range(1, 6))}
FROM ({CLEAN_REVIEWS_SQL}) r
JOIN (SELECT DISTINCT order_id, seller_id FROM fact_order_items) c ON c.order_id = r.order_id
GROUP BY c.seller_id
ORDER BY n_reviews DESC, c.seller_id NULLS LAST
""")

LATE_DELIVERY_REVIEW_GAP_SQL = over_star(f"""
SELECT * FROM (
  SELECT d.year_month AS order_month,
         CAST(count(*) FILTER (WHERE o.late) AS BIGINT) AS n_late_reviews,
         {exact_ratio("sum(r.review_score) FILTER (WHERE o.late)",
                      "count(r.review_score) FILTER (WHERE o.late)")} AS avg_score_late,
         CAST(count(*) FILTER (WHERE NOT o.late) AS BIGINT) AS n_on_time_reviews,
         {exact_ratio("sum(r.review_score) FILTER (WHERE NOT o.late)",
                      "count(r.review_score) FILTER (WHERE NOT o.late)")} AS avg_score_on_time,
         {exact_ratio("(sum(r.review_score) FILTER (WHERE NOT o.late) * count(r.review_score) FILTER (WHERE o.late)"
                      " - sum(r.review_score) FILTER (WHERE o.late) * count(r.review_score) FILTER (WHERE NOT o.late))",
                      "(count(r.review_score) FILTER (WHERE o.late) * count(r.review_score) FILTER (WHERE NOT o.late))")}
           AS score_gap
  FROM ({CLEAN_REVIEWS_SQL}) r
  JOIN (SELECT order_id, order_purchase_date_id,
               CAST(order_delivered_customer_date AS DATE)
                 > CAST(order_estimated_delivery_date AS DATE) AS late
        FROM fact_orders
        WHERE order_delivered_customer_date IS NOT NULL
          AND order_estimated_delivery_date IS NOT NULL) o ON o.order_id = r.order_id
  JOIN dim_date d ON d.date_id = o.order_purchase_date_id
  GROUP BY d.year_month)
ORDER BY order_month
""")

CATEGORY_DELIVERY_TIME_SQL = over_star(f"""
SELECT c.product_category_name_english, CAST(count(*) AS BIGINT) AS n_orders,
       {exact_ratio("sum(o.days)", "count(*)")} AS avg_delivery_days,
       {money("CAST(quantile_cont(o.days, 0.5) AS DECIMAL(24,4))")} AS median_delivery_days
FROM (SELECT f.order_id,
             datediff('day', d.date, CAST(f.order_delivered_customer_date AS DATE)) AS days
      FROM fact_orders f JOIN dim_date d ON d.date_id = f.order_purchase_date_id
      WHERE f.order_delivered_customer_date IS NOT NULL) o
JOIN (SELECT DISTINCT i.order_id, p.product_category_name_english
      FROM fact_order_items i JOIN dim_products p ON p.product_id = i.product_id) c
  ON c.order_id = o.order_id
GROUP BY c.product_category_name_english
ORDER BY avg_delivery_days DESC NULLS LAST, c.product_category_name_english NULLS LAST
""")

SELLER_STATE_FLOWS_SQL = over_star(f"""
SELECT seller_state, customer_state, CAST(count(DISTINCT order_id) AS BIGINT) AS num_orders,
       CAST(count(*) AS BIGINT) AS items_sold, {money("sum(price)")} AS revenue,
       {exact_ratio("sum(days) FILTER (WHERE first_of_lane)",
                    "count(days) FILTER (WHERE first_of_lane)")} AS avg_delivery_days
FROM (
  SELECT i.order_id, i.price, s.state AS seller_state, c.state AS customer_state, o.days,
         row_number() OVER (PARTITION BY i.order_id, s.state) = 1 AS first_of_lane
  FROM fact_order_items i
  JOIN dim_sellers s ON s.seller_id = i.seller_id
  JOIN (SELECT r.order_id, r.customer_id,
               datediff('day', d.date, CAST(r.order_delivered_customer_date AS DATE)) AS days
        FROM revenue_orders r JOIN dim_date d ON d.date_id = r.order_purchase_date_id) o
    ON o.order_id = i.order_id
  JOIN dim_customers c ON c.customer_id = o.customer_id)
GROUP BY seller_state, customer_state
ORDER BY revenue DESC NULLS LAST, seller_state NULLS LAST, customer_state NULLS LAST
""")

INSTALLMENT_MIX_BY_MONTH_SQL = over_star(f"""
SELECT d.year_month AS order_month, p.payment_type, CAST(count(*) AS BIGINT) AS n_payments,
       {money("sum(p.payment_value)")} AS total_value,
       {money("coalesce(sum(p.payment_value) FILTER (WHERE p.payment_installments > 1), 0)")}
         AS installment_value,
       {exact_ratio("100 * coalesce(sum(p.payment_value) "
                    "FILTER (WHERE p.payment_installments > 1), 0)",
                    "sum(p.payment_value)")} AS installment_value_pct
FROM fact_payments p
JOIN fact_orders o ON o.order_id = p.order_id
JOIN dim_date d ON d.date_id = o.order_purchase_date_id
GROUP BY d.year_month, p.payment_type
ORDER BY order_month, total_value DESC NULLS LAST, p.payment_type NULLS LAST
""")

REVIEW_RESPONSE_TIME_SQL = over_star(f"""
SELECT d.year_month AS order_month, CAST(count(*) AS BIGINT) AS n_reviews,
       {exact_ratio("sum(r.us)", "count(*) * 3600000000")} AS avg_response_hours,
       {exact_ratio("100 * count(*) FILTER (WHERE r.us <= 48 * 3600000000)", "count(*)")}
         AS pct_answered_in_window
FROM (SELECT order_id, epoch_us(review_answer_timestamp) - epoch_us(review_creation_date) AS us
      FROM ({CLEAN_REVIEWS_SQL})) r
JOIN fact_orders o ON o.order_id = r.order_id
JOIN dim_date d ON d.date_id = o.order_purchase_date_id
WHERE r.us IS NOT NULL
GROUP BY d.year_month
ORDER BY order_month
""")
