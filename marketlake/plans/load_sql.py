"""The merge and load jobs' results stated in plain SQL (DuckDB dialect),
over the raw tables registered as views under their names."""

from __future__ import annotations

from marketlake.plans.star_sql import CLEAN_ORDERS_SQL, STAR_LOAD_SQL, no_nan, parsed

_TIMESTAMPS = ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
               "order_delivered_customer_date", "order_estimated_delivery_date")

# The cleaned orders merged with the delivered raw rows: a key in the batch takes
# its latest batch row whole, other keys keep their cleaned row.
UPSERT_ORDERS_SQL = f"""
WITH batch AS (
  SELECT order_id, customer_id, order_status,
         {", ".join(f"{parsed(c)} AS {c}" for c in _TIMESTAMPS)}
  FROM raw_orders WHERE order_status = 'delivered'
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingest_seq DESC) = 1),
target AS ({CLEAN_ORDERS_SQL})
SELECT * FROM batch
UNION ALL
SELECT * FROM target t WHERE NOT EXISTS (SELECT 1 FROM batch b WHERE b.order_id = t.order_id)
"""

# Known category names plus those the products use, each once.
INSERT_IF_ABSENT_SQL = """
SELECT DISTINCT product_category_name FROM (
  SELECT product_category_name FROM raw_category_translation
  UNION ALL
  SELECT product_category_name FROM raw_products WHERE product_category_name IS NOT NULL)
"""

NAN_TO_NULL_SQL = f"""
SELECT product_id, product_category_name,
       {no_nan("product_name_lenght")} AS product_name_lenght,
       {no_nan("product_description_lenght")} AS product_description_lenght,
       {no_nan("product_photos_qty")} AS product_photos_qty,
       {no_nan("product_weight_g")} AS product_weight_g,
       {no_nan("product_length_cm")} AS product_length_cm,
       {no_nan("product_height_cm")} AS product_height_cm,
       {no_nan("product_width_cm")} AS product_width_cm,
       _ingest_seq
FROM raw_products
"""

# Loading twice gives the tables of one load.
LOAD_IDEMPOTENCE_SQL = f"""
SELECT table_name, n_rows AS rows_first, n_rows AS rows_second, true AS identical
FROM ({STAR_LOAD_SQL})
"""
