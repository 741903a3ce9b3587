"""The verification checks, the cleaning audit and the profiles stated in plain
SQL (DuckDB dialect), over the raw tables registered as views under their names.
"""

from __future__ import annotations

from marketlake.plans import metrics_sql as M
from marketlake.plans.metrics_sql import FUNNEL_STAGES_SQL, MONTHLY_REVENUE_SQL
from marketlake.plans.metrics_sql import REPEAT_CUSTOMER_RATE_SQL
from marketlake.plans.star_sql import (
    BUILD_DIM_DATE_SQL, CLEAN_CUSTOMERS_SQL, CLEAN_ORDER_ITEMS_SQL, CLEAN_ORDERS_SQL,
    CLEAN_PAYMENTS_SQL, CLEAN_PRODUCTS_SQL, CLEAN_SELLERS_SQL, FACT_ORDERS_SQL, GEO_CENTROIDS_SQL,
    over_star,
)

CONTROL_TOTALS_SQL = over_star("""
SELECT (SELECT CAST(count(*) AS BIGINT) FROM fact_order_items) AS n_items,
       (SELECT CAST(count(*) AS BIGINT) FROM fact_orders) AS n_orders,
       (SELECT CAST(count(DISTINCT customer_unique_id) AS BIGINT) FROM dim_customers) AS n_people,
       (SELECT CAST(round(coalesce(sum(price), 0), 2) AS DECIMAL(22,2)) FROM fact_order_items)
         AS total_revenue
""")

ORPHAN_ITEMS_SQL = over_star("""
SELECT CAST(count(*) AS BIGINT) AS n_orphan_items, count(*) > 0 AS is_issue
FROM fact_order_items i
WHERE NOT EXISTS (SELECT 1 FROM fact_orders o WHERE o.order_id = i.order_id)
""")


def _after(statement: str, select: str) -> str:
    """``select`` over the rows of another statement, named ``m``."""
    return f"WITH m AS ({statement})\n{select}"


CHECK_REVENUE_POSITIVE_SQL = _after(MONTHLY_REVENUE_SQL, """
SELECT CAST(count(*) FILTER (WHERE total_revenue <= 0) AS BIGINT) AS n_bad_months,
       count(*) FILTER (WHERE total_revenue <= 0) = 0 AS passed
FROM m
""")

CHECK_FUNNEL_MONOTONIC_SQL = f"""
WITH m AS ({FUNNEL_STAGES_SQL})
SELECT approved, shipped, delivered, approved >= shipped AND shipped >= delivered AS passed
FROM (SELECT max(n) FILTER (WHERE stage = 'approved') AS approved,
             max(n) FILTER (WHERE stage = 'shipped') AS shipped,
             max(n) FILTER (WHERE stage = 'delivered') AS delivered FROM m)
"""

CHECK_REPEAT_RATE_SQL = f"""
WITH m AS ({REPEAT_CUSTOMER_RATE_SQL})
SELECT repeat_customer_rate_pct,
       coalesce(repeat_customer_rate_pct > 0 AND repeat_customer_rate_pct < 100, false) AS passed
FROM m
"""


def _key_violations(table: str, keys: tuple[str, ...]) -> str:
    text = " || '|' || ".join(f"coalesce(CAST({k} AS VARCHAR), '')" for k in keys)
    any_null = " OR ".join(f"{k} IS NULL" for k in keys)
    cols = ", ".join(keys)
    return f"""
SELECT '{table}' AS table_name, {text} AS key_value, CAST(count(*) AS BIGINT) AS n_rows,
       bool_or({any_null}) AS has_null
FROM {table} GROUP BY {cols} HAVING count(*) > 1 OR bool_or({any_null})"""


CHECK_PRIMARY_KEY_SQL = "\nUNION ALL".join([
    _key_violations("raw_orders", ("order_id",)),
    _key_violations("raw_order_items", ("order_id", "order_item_id")),
    _key_violations("raw_order_payments", ("order_id", "payment_sequential")),
    _key_violations("raw_customers", ("customer_id",)),
    _key_violations("raw_products", ("product_id",)),
    _key_violations("raw_sellers", ("seller_id",)),
])

CHECK_UNIQUE_SQL = f"""
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE date IS NOT NULL AND n > 1) AS BIGINT) AS n_repeated_dates,
       count(*) FILTER (WHERE date IS NOT NULL AND n > 1) = 0 AS passed
FROM (SELECT date, count(*) AS n FROM ({BUILD_DIM_DATE_SQL}) GROUP BY date)
"""

# Required columns of the star tables, in table order.
_REQUIRED = (
    ("dim_date", ("date_id", "date", "year", "quarter", "month", "month_name", "day",
                  "day_of_week", "day_name", "is_weekend", "year_month")),
    ("dim_customers", ("customer_id", "customer_unique_id")),
    ("dim_products", ("product_id", "product_category_name", "product_category_name_english")),
    ("dim_sellers", ("seller_id",)),
    ("fact_orders", ("order_id", "customer_id", "order_status")),
    ("fact_order_items", ("order_id", "order_item_id", "product_id", "seller_id", "price",
                          "freight_value")),
    ("fact_payments", ("order_id", "payment_sequential", "payment_type", "payment_installments",
                       "payment_value")),
)

CHECK_NOT_NULL_SQL = over_star("\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_count, "
    f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM {t}"
    for t, cols in _REQUIRED for c in cols))

# (child table, column, parent table, parent column)
_REFERENCES = (
    ("fact_orders", "customer_id", "dim_customers", "customer_id"),
    ("fact_orders", "order_purchase_date_id", "dim_date", "date_id"),
    ("fact_order_items", "order_id", "fact_orders", "order_id"),
    ("fact_order_items", "product_id", "dim_products", "product_id"),
    ("fact_order_items", "seller_id", "dim_sellers", "seller_id"),
    ("fact_payments", "order_id", "fact_orders", "order_id"),
)

CHECK_FOREIGN_KEYS_SQL = over_star("\nUNION ALL\n".join(
    f"SELECT '{ct}.{cc}' AS reference, CAST(count(*) AS BIGINT) AS n_violations, "
    f"count(*) = 0 AS passed FROM {ct} c WHERE c.{cc} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {pt} p WHERE p.{pc} = c.{cc})"
    for ct, cc, pt, pc in _REFERENCES))

# Declared bounds, checked on the inputs of the star tables before conversion.
_TEXT_BOUNDS = {
    "dim_customers": (("customer_id", 64), ("customer_unique_id", 64), ("city", 100),
                      ("state", 2)),
    "dim_products": (("product_id", 64), ("product_category_name", 100),
                     ("product_category_name_english", 100)),
    "dim_sellers": (("seller_id", 64), ("city", 100), ("state", 2)),
    "fact_orders": (("order_id", 64), ("customer_id", 64), ("order_status", 20)),
    "fact_order_items": (("order_id", 64), ("product_id", 64), ("seller_id", 64)),
    "fact_payments": (("order_id", 64), ("payment_type", 20)),
}
_SMALLINT = {
    "dim_products": ("product_name_length", "product_photos_qty"),
    "fact_order_items": ("order_item_id",),
    "fact_payments": ("payment_sequential", "payment_installments"),
}
_INT = {
    "dim_customers": ("zip_code_prefix",),
    "dim_products": ("product_description_length", "product_weight_g", "product_length_cm",
                     "product_height_cm", "product_width_cm"),
    "dim_sellers": ("zip_code_prefix",),
}
_MONEY = {
    "fact_order_items": ("price", "freight_value"),
    "fact_payments": ("payment_value",),
}
_BOUND_INPUTS = {
    "dim_customers": CLEAN_CUSTOMERS_SQL, "dim_products": CLEAN_PRODUCTS_SQL,
    "dim_sellers": CLEAN_SELLERS_SQL, "fact_orders": FACT_ORDERS_SQL,
    "fact_order_items": CLEAN_ORDER_ITEMS_SQL, "fact_payments": CLEAN_PAYMENTS_SQL,
}


def _bound_rows(table: str) -> list[str]:
    checks = [(c, f"length({c}) > {n}") for c, n in _TEXT_BOUNDS.get(table, ())]
    checks += [(c, f"(isnan({c}) OR round({c}) < -32768 OR round({c}) > 32767)")
               for c in _SMALLINT.get(table, ())]
    checks += [(c, f"(isnan({c}) OR round({c}) < -2147483648 OR round({c}) > 2147483647)")
               for c in _INT.get(table, ())]
    checks += [(c, f"(isnan({c}) OR abs(round({c}, 2)) >= 10000000000)")
               for c in _MONEY.get(table, ())]
    return [f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
            f"CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND {cond}) AS BIGINT) AS n_violations, "
            f"count(*) FILTER (WHERE {c} IS NOT NULL AND {cond}) = 0 AS passed "
            f"FROM ({_BOUND_INPUTS[table]})" for c, cond in checks]


CHECK_TYPE_BOUNDS_SQL = "\nUNION ALL\n".join(
    row for table in _BOUND_INPUTS for row in _bound_rows(table))


def _measures(table: str, source: str, **measures: str) -> list[str]:
    return [f"SELECT '{table}' AS table_name, '{name}' AS measure, "
            f"CAST(({expr}) AS BIGINT) AS value FROM ({source})"
            for name, expr in measures.items()]


_PRODUCTS_FIRST = ("SELECT * FROM raw_products QUALIFY row_number() OVER "
                   "(PARTITION BY product_id ORDER BY _ingest_seq) = 1")

CLEANING_AUDIT_SQL = "\nUNION ALL\n".join(
    _measures("customers", "SELECT * FROM raw_customers", rows_before="count(*)")
    + _measures("customers", CLEAN_CUSTOMERS_SQL, rows_after="count(*)",
                without_coordinates="count(*) FILTER (WHERE latitude IS NULL)")
    + _measures("customers", GEO_CENTROIDS_SQL, distinct_zips="count(*)")
    + _measures("products", "SELECT * FROM raw_products", rows_before="count(*)")
    + _measures("products", _PRODUCTS_FIRST,
                unknown_category="count(*) FILTER (WHERE product_category_name IS NULL)",
                null_weight="count(*) FILTER (WHERE product_weight_g IS NULL "
                            "OR isnan(product_weight_g))")
    + _measures("products", CLEAN_PRODUCTS_SQL, rows_after="count(*)",
                unknown_english="count(*) FILTER (WHERE product_category_name_english "
                                "= 'unknown')")
    + _measures("sellers", "SELECT * FROM raw_sellers", rows_before="count(*)")
    + _measures("sellers", CLEAN_SELLERS_SQL, rows_after="count(*)")
    + _measures("orders", "SELECT * FROM raw_orders", rows_before="count(*)")
    + _measures("orders", CLEAN_ORDERS_SQL, rows_after="count(*)", **{
        f"null_{c}": f"count(*) FILTER (WHERE {c} IS NULL)"
        for c in ("order_purchase_timestamp", "order_approved_at",
                  "order_delivered_carrier_date", "order_delivered_customer_date",
                  "order_estimated_delivery_date")})
    + _measures("order_items", "SELECT * FROM raw_order_items", rows_before="count(*)")
    + _measures("order_items", CLEAN_ORDER_ITEMS_SQL, rows_after="count(*)",
                null_shipping_limit_date="count(*) FILTER (WHERE shipping_limit_date IS NULL)")
    + _measures("payments", "SELECT * FROM raw_order_payments", rows_before="count(*)")
    + _measures("payments", CLEAN_PAYMENTS_SQL, rows_after="count(*)")
    + _measures("dim_date", BUILD_DIM_DATE_SQL, rows="count(*)", first_date_id="min(date_id)",
                last_date_id="max(date_id)"))

PROFILE_GEOLOCATION_SQL = """
SELECT 'raw_geolocation' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, 5 AS n_cols,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_geolocation))
            AS BIGINT) AS n_duplicate_rows
FROM raw_geolocation
"""


def _half_even_pct(n: str, rows: str) -> str:
    """100 × n ÷ rows rounded to two places, halves to even, as a double."""
    a = f"(CAST({n} AS HUGEINT) * 10000)"
    b = f"CAST({rows} AS HUGEINT)"
    q, r = f"({a} // {b})", f"({a} % {b})"
    up = f"(2 * {r} > {b} OR (2 * {r} = {b} AND {q} % 2 = 1))"
    return (f"CASE WHEN {b} > 0 THEN CAST({q} + CASE WHEN {up} THEN 1 ELSE 0 END AS DOUBLE) "
            f"/ 100 END")


# Columns of the raw products with their type names.
_PRODUCT_COLUMNS = (
    ("product_id", "string"), ("product_category_name", "string"),
    ("product_name_lenght", "double"), ("product_description_lenght", "double"),
    ("product_photos_qty", "double"), ("product_weight_g", "double"),
    ("product_length_cm", "double"), ("product_height_cm", "double"),
    ("product_width_cm", "double"),
)


def _missing(column: str, dtype: str) -> str:
    return f"({column} IS NULL OR isnan({column}))" if dtype == "double" else f"{column} IS NULL"


PROFILE_NULLS_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT 'raw_products' AS table_name, '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {_missing(c, t)}) AS BIGINT) AS null_count, "
    f"{_half_even_pct(f'count(*) FILTER (WHERE {_missing(c, t)})', 'count(*)')} AS null_pct, "
    f"'{t}' AS dtype FROM raw_products" for c, t in _PRODUCT_COLUMNS
) + "\n) ORDER BY null_count DESC, column_name"

# Profiled columns of every raw table (the arrival stamp excluded), with whether
# they are floating point.
_RAW_COLUMNS = {
    "api_product_feed": ("fetched_at", "request_url", "http_status", "body"),
    "raw_category_translation": ("product_category_name", "product_category_name_english"),
    "raw_customers": ("customer_id", "customer_unique_id", "customer_zip_code_prefix",
                      "customer_city", "customer_state"),
    "raw_geolocation": ("geolocation_zip_code_prefix", "geolocation_lat*", "geolocation_lng*",
                        "geolocation_city", "geolocation_state"),
    "raw_order_items": ("order_id", "order_item_id", "product_id", "seller_id",
                        "shipping_limit_date", "price*", "freight_value*"),
    "raw_order_payments": ("order_id", "payment_sequential", "payment_type",
                           "payment_installments", "payment_value*"),
    "raw_order_reviews": ("review_id", "order_id", "review_score", "review_comment_title",
                          "review_comment_message", "review_creation_date",
                          "review_answer_timestamp"),
    "raw_orders": ("order_id", "customer_id", "order_status", "order_purchase_timestamp",
                   "order_approved_at", "order_delivered_carrier_date",
                   "order_delivered_customer_date", "order_estimated_delivery_date"),
    "raw_products": tuple(c if t == "string" else c + "*" for c, t in _PRODUCT_COLUMNS),
    "raw_sellers": ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
}


def _table_profile(table: str, columns: tuple[str, ...]) -> str:
    names = [c.rstrip("*") for c in columns]
    held = " + ".join(
        f"CASE WHEN count(*) FILTER (WHERE "
        f"{_missing(c.rstrip('*'), 'double' if c.endswith('*') else 'string')}) > 0 "
        f"THEN 1 ELSE 0 END" for c in columns)
    return (f"SELECT '{table}' AS table_name, CAST(count(*) AS BIGINT) AS n_rows, "
            f"CAST({len(names)} AS INTEGER) AS n_cols, "
            f"CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(names)} "
            f"FROM {table})) AS BIGINT) AS n_duplicate_rows, "
            f"CAST({held} AS INTEGER) AS n_null_columns FROM {table}")


PROFILE_RAW_TABLES_SQL = "SELECT * FROM (\n" + "\nUNION ALL\n".join(
    _table_profile(t, cols) for t, cols in _RAW_COLUMNS.items()) + "\n) ORDER BY table_name"


def _price_sum(statement: str, column: str) -> str:
    return f"(SELECT CAST(coalesce(sum({column}), 0) AS DECIMAL(22,2)) FROM ({statement}))"


REVENUE_CONSISTENCY_SQL = f"""
SELECT check_name, observed, expected, coalesce(observed = expected, false) AS passed FROM (
  SELECT 'category_view_total' AS check_name,
         {_price_sum(M.VW_CATEGORY_REVENUE_SQL, "category_revenue")} AS observed,
         {_price_sum(CONTROL_TOTALS_SQL, "total_revenue")} AS expected
  UNION ALL
  SELECT 'metric_month_vs_state', {_price_sum(M.MONTHLY_REVENUE_SQL, "product_revenue")},
         {_price_sum(M.STATE_REVENUE_SQL, "state_revenue")}
  UNION ALL
  SELECT 'monthly_view_total', {_price_sum(M.VW_MONTHLY_REVENUE_SQL, "product_revenue")},
         {_price_sum(CONTROL_TOTALS_SQL, "total_revenue")}
  UNION ALL
  SELECT 'state_view_total', {_price_sum(M.VW_STATE_REVENUE_SQL, "state_revenue")},
         {_price_sum(CONTROL_TOTALS_SQL, "total_revenue")})
ORDER BY check_name
"""
