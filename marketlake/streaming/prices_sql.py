"""The price history stated in plain SQL (DuckDB dialect) over the whole feed."""

from __future__ import annotations

from marketlake.plans.star_sql import cents

PRICE_HISTORY_SQL = f"""
WITH products AS (
  SELECT fetched_at, unnest(from_json(body, '[{{"id": "BIGINT", "price": "DOUBLE"}}]')) AS p
  FROM api_product_feed WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY'),
quotes AS (
  SELECT p.id AS product_id, fetched_at, min({cents("p.price")}) AS price
  FROM products WHERE p.id IS NOT NULL AND p.price IS NOT NULL GROUP BY ALL),
marked AS (SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY fetched_at) AS begins FROM quotes),
runs AS (SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY product_id ORDER BY fetched_at) AS run FROM marked)
SELECT product_id, min(price) AS price, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY product_id ORDER BY min(fetched_at)) AS valid_to, count(*) AS n_quotes
FROM runs GROUP BY product_id, run
"""
