"""The cleaned and star tables stated in plain SQL (DuckDB dialect).

These statements say, independently of the DataFrame plans, what each
cleaning job and each star table holds, over the raw tables registered as
views under their names.  The tests run the jobs and these statements over
the same folders and compare the results; the metric, view and check
statements in the sibling ``*_sql`` modules are built on :data:`STAR_CTES`.
"""

from __future__ import annotations

# ISO date, optionally followed by a space or 'T' and a time of day.
_ISO = r"\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?"


def parsed(column: str) -> str:
    """Lenient timestamp parse: ISO text as written, anything else null."""
    return (f"CASE WHEN regexp_full_match({column}, '{_ISO}') "
            f"THEN try_cast({column} AS TIMESTAMP) END")


def no_nan(column: str) -> str:
    return f"CASE WHEN isnan({column}) THEN NULL ELSE {column} END"


def cents(column: str) -> str:
    """Double to decimal(12,2) from its shortest decimal text, halves away from zero."""
    return f"CAST(CAST({no_nan(column)} AS VARCHAR) AS DECIMAL(12,2))"


def whole(column: str, dtype: str) -> str:
    return f"CAST(round({no_nan(column)}) AS {dtype})"


def exact_ratio(num: str, den: str, places: int = 2) -> str:
    """``num / den`` rounded once to ``places``, halves away from zero, as decimal(22, places).

    Both operands are integers or decimals of at most two places; the quotient
    is found in integer arithmetic so no intermediate value is rounded.
    """
    a = f"(CAST(({num}) * 100 AS HUGEINT) * {10 ** places})"
    b = f"CAST(({den}) * 100 AS HUGEINT)"
    q = f"((2 * abs({a}) + abs({b})) // (2 * abs({b})) * sign({a}) * sign({b}))"
    unit = f"CAST({10.0 ** -places:.{places}f} AS DECIMAL({places + 1},{places}))"
    return (f"CASE WHEN {b} <> 0 THEN CAST(CAST({q} AS DECIMAL(36,0)) * {unit} "
            f"AS DECIMAL(22,{places})) END")


def money(expr: str, places: int = 2) -> str:
    return f"CAST(round({expr}, {places}) AS DECIMAL(22,{places}))"


def _first(table: str, keys: str) -> str:
    return (f"SELECT * FROM {table} "
            f"QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY _ingest_seq) = 1")


_TIMESTAMPS = ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
               "order_delivered_customer_date", "order_estimated_delivery_date")

GEO_CENTROIDS_SQL = """
SELECT geolocation_zip_code_prefix AS zip_code_prefix,
       avg(geolocation_lat) AS latitude, avg(geolocation_lng) AS longitude
FROM raw_geolocation
WHERE geolocation_zip_code_prefix IS NOT NULL
GROUP BY geolocation_zip_code_prefix
"""

CLEAN_CUSTOMERS_SQL = f"""
SELECT c.customer_id, c.customer_unique_id, c.customer_zip_code_prefix AS zip_code_prefix,
       c.customer_city AS city, c.customer_state AS state, g.latitude, g.longitude
FROM ({_first("raw_customers", "customer_id")}) c
LEFT JOIN ({GEO_CENTROIDS_SQL}) g ON g.zip_code_prefix = c.customer_zip_code_prefix
"""

CLEAN_PRODUCTS_SQL = f"""
SELECT p.product_id,
       coalesce(p.product_category_name, 'unknown') AS product_category_name,
       coalesce(t.product_category_name_english, 'unknown') AS product_category_name_english,
       {no_nan("p.product_name_lenght")} AS product_name_length,
       {no_nan("p.product_description_lenght")} AS product_description_length,
       {no_nan("p.product_photos_qty")} AS product_photos_qty,
       {no_nan("p.product_weight_g")} AS product_weight_g,
       {no_nan("p.product_length_cm")} AS product_length_cm,
       {no_nan("p.product_height_cm")} AS product_height_cm,
       {no_nan("p.product_width_cm")} AS product_width_cm
FROM ({_first("raw_products", "product_id")}) p
LEFT JOIN ({_first("raw_category_translation", "product_category_name")}) t
  ON t.product_category_name = p.product_category_name
"""

CLEAN_SELLERS_SQL = f"""
SELECT seller_id, seller_zip_code_prefix AS zip_code_prefix, seller_city AS city,
       seller_state AS state
FROM ({_first("raw_sellers", "seller_id")})
"""

CLEAN_ORDERS_SQL = f"""
SELECT order_id, customer_id, order_status,
       {", ".join(f"{parsed(c)} AS {c}" for c in _TIMESTAMPS)}
FROM ({_first("raw_orders", "order_id")})
"""

CLEAN_ORDER_ITEMS_SQL = f"""
SELECT order_id, order_item_id, product_id, seller_id,
       {parsed("shipping_limit_date")} AS shipping_limit_date, price, freight_value
FROM ({_first("raw_order_items", "order_id, order_item_id")})
"""

CLEAN_PAYMENTS_SQL = f"""
SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value
FROM ({_first("raw_order_payments", "order_id, payment_sequential")})
"""

CLEAN_REVIEWS_SQL = f"""
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
       {parsed("review_creation_date")} AS review_creation_date,
       {parsed("review_answer_timestamp")} AS review_answer_timestamp
FROM ({_first("raw_order_reviews", "review_id, order_id")})
"""

PURCHASE_RANGE_SQL = f"""
SELECT min(ts) AS start_ts, max(ts) AS end_ts
FROM (SELECT {parsed("order_purchase_timestamp")} AS ts FROM raw_orders)
"""

BUILD_DIM_DATE_SQL = f"""
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_id,
       d AS date,
       CAST(year(d) AS SMALLINT) AS year, CAST(quarter(d) AS SMALLINT) AS quarter,
       CAST(month(d) AS SMALLINT) AS month, monthname(d) AS month_name,
       CAST(day(d) AS SMALLINT) AS day, CAST(isodow(d) - 1 AS SMALLINT) AS day_of_week,
       dayname(d) AS day_name, isodow(d) >= 6 AS is_weekend,
       strftime(d, '%Y-%m') AS year_month
FROM (
  SELECT CAST(unnest(generate_series(CAST(start_ts AS DATE) - INTERVAL 60 DAY,
                                     CAST(end_ts AS DATE) + INTERVAL 60 DAY,
                                     INTERVAL 1 DAY)) AS DATE) AS d
  FROM ({PURCHASE_RANGE_SQL}) WHERE start_ts IS NOT NULL)
"""

DIM_CUSTOMERS_SQL = f"""
SELECT customer_id, customer_unique_id,
       CAST(zip_code_prefix AS INTEGER) AS zip_code_prefix, city,
       CASE WHEN length(state) < 2 THEN rpad(state, 2, ' ') ELSE state END AS state,
       {no_nan("latitude")} AS latitude, {no_nan("longitude")} AS longitude
FROM ({CLEAN_CUSTOMERS_SQL})
"""

DIM_PRODUCTS_SQL = f"""
SELECT product_id, product_category_name, product_category_name_english,
       {whole("product_name_length", "SMALLINT")} AS product_name_length,
       {whole("product_description_length", "INTEGER")} AS product_description_length,
       {whole("product_photos_qty", "SMALLINT")} AS product_photos_qty,
       {whole("product_weight_g", "INTEGER")} AS product_weight_g,
       {whole("product_length_cm", "INTEGER")} AS product_length_cm,
       {whole("product_height_cm", "INTEGER")} AS product_height_cm,
       {whole("product_width_cm", "INTEGER")} AS product_width_cm
FROM ({CLEAN_PRODUCTS_SQL})
"""

DIM_SELLERS_SQL = f"""
SELECT seller_id, CAST(zip_code_prefix AS INTEGER) AS zip_code_prefix, city,
       CASE WHEN length(state) < 2 THEN rpad(state, 2, ' ') ELSE state END AS state
FROM ({CLEAN_SELLERS_SQL})
"""

FACT_ORDERS_SQL = f"""
SELECT order_id, customer_id, order_status,
       CAST(year(order_purchase_timestamp) * 10000 + month(order_purchase_timestamp) * 100
            + day(order_purchase_timestamp) AS INTEGER) AS order_purchase_date_id,
       order_approved_at, order_delivered_carrier_date, order_delivered_customer_date,
       order_estimated_delivery_date
FROM ({CLEAN_ORDERS_SQL})
"""

FACT_ORDER_ITEMS_SQL = f"""
SELECT order_id, CAST(order_item_id AS SMALLINT) AS order_item_id, product_id, seller_id,
       shipping_limit_date, {cents("price")} AS price, {cents("freight_value")} AS freight_value
FROM ({CLEAN_ORDER_ITEMS_SQL})
"""

FACT_PAYMENTS_SQL = f"""
SELECT order_id, CAST(payment_sequential AS SMALLINT) AS payment_sequential, payment_type,
       CAST(payment_installments AS SMALLINT) AS payment_installments,
       {cents("payment_value")} AS payment_value
FROM ({CLEAN_PAYMENTS_SQL})
"""

REVENUE_ORDERS_SQL = """
SELECT * FROM fact_orders
WHERE order_status IS NULL OR order_status NOT IN ('canceled', 'unavailable')
"""

# Common table expressions naming the seven star tables and the revenue orders,
# to be followed by a SELECT over them.
STAR_CTES = f"""
WITH dim_date AS ({BUILD_DIM_DATE_SQL}),
dim_customers AS ({DIM_CUSTOMERS_SQL}),
dim_products AS ({DIM_PRODUCTS_SQL}),
dim_sellers AS ({DIM_SELLERS_SQL}),
fact_orders AS ({FACT_ORDERS_SQL}),
fact_order_items AS ({FACT_ORDER_ITEMS_SQL}),
fact_payments AS ({FACT_PAYMENTS_SQL}),
revenue_orders AS ({REVENUE_ORDERS_SQL})
"""


def over_star(select: str) -> str:
    """A statement: the star tables as common table expressions, then ``select``."""
    return STAR_CTES + select


LOAD_DIM_DATE_SQL = over_star("SELECT * FROM dim_date")
LOAD_DIM_CUSTOMERS_SQL = over_star("SELECT * FROM dim_customers")
LOAD_DIM_PRODUCTS_SQL = over_star("SELECT * FROM dim_products")
LOAD_DIM_SELLERS_SQL = over_star("SELECT * FROM dim_sellers")
LOAD_FACT_ORDERS_SQL = over_star("SELECT * FROM fact_orders")
LOAD_FACT_ORDER_ITEMS_SQL = over_star("SELECT * FROM fact_order_items")
LOAD_FACT_PAYMENTS_SQL = over_star("SELECT * FROM fact_payments")
CONFORM_TYPES_SQL = LOAD_FACT_ORDER_ITEMS_SQL
REVENUE_ORDERS_OVER_STAR_SQL = over_star("SELECT * FROM revenue_orders")

STAR_LOAD_SQL = over_star("""
SELECT 'dim_date' AS table_name, count(*) AS n_rows FROM dim_date
UNION ALL SELECT 'dim_customers', count(*) FROM dim_customers
UNION ALL SELECT 'dim_products', count(*) FROM dim_products
UNION ALL SELECT 'dim_sellers', count(*) FROM dim_sellers
UNION ALL SELECT 'fact_orders', count(*) FROM fact_orders
UNION ALL SELECT 'fact_order_items', count(*) FROM fact_order_items
UNION ALL SELECT 'fact_payments', count(*) FROM fact_payments
""")
