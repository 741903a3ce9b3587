"""The analyses of :mod:`marketlake.plans.insights` stated in plain SQL (DuckDB dialect) over the raw tables."""

from __future__ import annotations

from marketlake.plans.star_sql import CLEAN_REVIEWS_SQL, GEO_CENTROIDS_SQL, exact_ratio, over_star

REVIEW_RESPONSE_MEDIAN_SQL = over_star(f"""
SELECT d.year_month AS order_month, count(*) AS n_reviews, quantile_cont(CAST(r.us AS DOUBLE), 0.5) / 3600000000 AS median_hours
FROM (SELECT order_id, epoch_us(review_answer_timestamp) - epoch_us(review_creation_date) AS us
      FROM ({CLEAN_REVIEWS_SQL})) r
JOIN fact_orders o ON o.order_id = r.order_id
JOIN dim_date d ON d.date_id = o.order_purchase_date_id
WHERE r.us IS NOT NULL
GROUP BY d.year_month ORDER BY order_month
""")


def _score(value: str) -> str:
    """1 and the fifths of all people with a smaller value."""
    return f"CAST(1 + 5 * (rank() OVER (ORDER BY {value}) - 1) // count(*) OVER () AS INTEGER)"


CUSTOMER_RFM_SQL = over_star(f"""
SELECT customer_unique_id, n_orders, revenue, last_order_date,
       CAST(max(last_order_date) OVER () - last_order_date AS INTEGER) AS recency_days, {_score("last_order_date")} AS recency_score,
       {_score("n_orders")} AS frequency_score, {_score("revenue")} AS monetary_score
FROM (SELECT c.customer_unique_id, count(DISTINCT o.order_id) AS n_orders,
             CAST(coalesce(sum(i.price), 0) AS DECIMAL(22,2)) AS revenue, max(d.date) AS last_order_date
      FROM revenue_orders o JOIN dim_customers c ON c.customer_id = o.customer_id
      JOIN dim_date d ON d.date_id = o.order_purchase_date_id
      LEFT JOIN fact_order_items i ON i.order_id = o.order_id
      GROUP BY c.customer_unique_id)
""")

PRODUCTS_BOUGHT_TOGETHER_SQL = over_star("""
, baskets AS (SELECT DISTINCT i.order_id, i.product_id FROM fact_order_items i JOIN revenue_orders o ON o.order_id = i.order_id),
held AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id)
SELECT p.*, a.n AS n_orders_a, b.n AS n_orders_b,
       CAST(p.n_orders AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.n * b.n) AS lift
FROM (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_orders
      FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL) p
JOIN held a ON a.product_id = p.product_a JOIN held b ON b.product_id = p.product_b
""")

FREIGHT_BY_DISTANCE_SQL = over_star(f"""
, places AS ({GEO_CENTROIDS_SQL}),
items AS (
  SELECT i.price, i.freight_value, datediff('day', d.date, CAST(o.order_delivered_customer_date AS DATE)) AS days,
         12742 * asin(sqrt(sin(radians(t.latitude - f.latitude) / 2) ** 2 + cos(radians(f.latitude)) * cos(radians(t.latitude))
                           * sin(radians(t.longitude - f.longitude) / 2) ** 2)) AS km
  FROM fact_order_items i JOIN fact_orders o ON o.order_id = i.order_id
  JOIN dim_date d ON d.date_id = o.order_purchase_date_id
  JOIN dim_customers c ON c.customer_id = o.customer_id JOIN dim_sellers s ON s.seller_id = i.seller_id
  LEFT JOIN places f ON f.zip_code_prefix = s.zip_code_prefix LEFT JOIN places t ON t.zip_code_prefix = c.zip_code_prefix)
SELECT CAST(floor(km / 100) * 100 AS INTEGER) AS distance_from_km, count(*) AS n_items,
       {exact_ratio("sum(freight_value)", "count(*)")} AS avg_freight,
       {exact_ratio("100 * sum(freight_value)", "sum(price)")} AS freight_pct_of_price,
       {exact_ratio("sum(days)", "count(days)")} AS avg_delivery_days
FROM items GROUP BY 1 ORDER BY 1
""")

RECOMMEND_PRODUCTS_SQL = over_star("""
, baskets AS (SELECT DISTINCT i.order_id, i.product_id, o.customer_id FROM fact_order_items i JOIN revenue_orders o ON o.order_id = i.order_id),
held AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id),
partners AS (SELECT a.product_id AS owned, b.product_id, count(*) / any_value(h.n) AS score
             FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id
             JOIN held h ON h.product_id = a.product_id GROUP BY ALL),
owners AS (SELECT DISTINCT c.customer_unique_id, b.product_id FROM baskets b JOIN dim_customers c ON c.customer_id = b.customer_id
           WHERE c.customer_unique_id IS NOT NULL),
offers AS (SELECT o.customer_unique_id, p.product_id, max(p.score) AS score FROM owners o JOIN partners p ON p.owned = o.product_id
           WHERE (o.customer_unique_id, p.product_id) NOT IN (SELECT (customer_unique_id, product_id) FROM owners) GROUP BY ALL)
SELECT customer_unique_id, row_number() OVER (PARTITION BY customer_unique_id ORDER BY score DESC, product_id) AS rank, product_id, score
FROM offers QUALIFY rank <= 10
""")
