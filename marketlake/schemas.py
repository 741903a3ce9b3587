"""Table layouts: raw landing schemas, star schema types, keys, references and bounds.

The raw schemas are what the landing produces (timestamps still text, counts
and sizes as doubles).  The star types, required columns, keys, references and
length limits describe the published star schema; validation jobs read them
from here so that loads and checks agree.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, B = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType()
SHORT, INT, DATE, TS_NTZ = T.ShortType(), T.IntegerType(), T.DateType(), T.TimestampNTZType()
MONEY = T.DecimalType(12, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw tables as landed, in source column order.  `_ingest_seq` is the arrival
# order stamped at landing: lower means earlier.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S), ("order_purchase_timestamp", S),
        ("order_approved_at", S), ("order_delivered_carrier_date", S),
        ("order_delivered_customer_date", S), ("order_estimated_delivery_date", S),
        ("_ingest_seq", L)),
    "raw_order_items": _schema(
        ("order_id", S), ("order_item_id", L), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", D), ("freight_value", D), ("_ingest_seq", L)),
    "raw_order_payments": _schema(
        ("order_id", S), ("payment_sequential", L), ("payment_type", S),
        ("payment_installments", L), ("payment_value", D), ("_ingest_seq", L)),
    "raw_customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", L),
        ("customer_city", S), ("customer_state", S), ("_ingest_seq", L)),
    "raw_products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", D),
        ("product_description_lenght", D), ("product_photos_qty", D), ("product_weight_g", D),
        ("product_length_cm", D), ("product_height_cm", D), ("product_width_cm", D),
        ("_ingest_seq", L)),
    "raw_sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", L), ("seller_city", S), ("seller_state", S),
        ("_ingest_seq", L)),
    "raw_geolocation": _schema(
        ("geolocation_zip_code_prefix", L), ("geolocation_lat", D), ("geolocation_lng", D),
        ("geolocation_city", S), ("geolocation_state", S)),
    "raw_order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", L), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", S),
        ("review_answer_timestamp", S), ("_ingest_seq", L)),
    "raw_category_translation": _schema(
        ("product_category_name", S), ("product_category_name_english", S), ("_ingest_seq", L)),
}

# The nine source files of the landing manifest and the raw table each one fills.
SOURCE_MANIFEST: dict[str, str] = {
    "olist_orders_dataset.csv": "raw_orders",
    "olist_order_items_dataset.csv": "raw_order_items",
    "olist_order_payments_dataset.csv": "raw_order_payments",
    "olist_customers_dataset.csv": "raw_customers",
    "olist_products_dataset.csv": "raw_products",
    "olist_sellers_dataset.csv": "raw_sellers",
    "olist_geolocation_dataset.csv": "raw_geolocation",
    "olist_order_reviews_dataset.csv": "raw_order_reviews",
    "product_category_name_translation.csv": "raw_category_translation",
}

# Text the landing reads as null.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A")

ORDER_TIMESTAMPS = (
    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date",
)

STAR_SCHEMAS: dict[str, T.StructType] = {
    "dim_date": _schema(
        ("date_id", INT), ("date", DATE), ("year", SHORT), ("quarter", SHORT), ("month", SHORT),
        ("month_name", S), ("day", SHORT), ("day_of_week", SHORT), ("day_name", S),
        ("is_weekend", B), ("year_month", S)),
    "dim_customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("zip_code_prefix", INT), ("city", S),
        ("state", S), ("latitude", D), ("longitude", D)),
    "dim_products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_category_name_english", S),
        ("product_name_length", SHORT), ("product_description_length", INT),
        ("product_photos_qty", SHORT), ("product_weight_g", INT), ("product_length_cm", INT),
        ("product_height_cm", INT), ("product_width_cm", INT)),
    "dim_sellers": _schema(("seller_id", S), ("zip_code_prefix", INT), ("city", S), ("state", S)),
    "fact_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S), ("order_purchase_date_id", INT),
        ("order_approved_at", TS_NTZ), ("order_delivered_carrier_date", TS_NTZ),
        ("order_delivered_customer_date", TS_NTZ), ("order_estimated_delivery_date", TS_NTZ)),
    "fact_order_items": _schema(
        ("order_id", S), ("order_item_id", SHORT), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", TS_NTZ), ("price", MONEY), ("freight_value", MONEY)),
    "fact_payments": _schema(
        ("order_id", S), ("payment_sequential", SHORT), ("payment_type", S),
        ("payment_installments", SHORT), ("payment_value", MONEY)),
}

# Load order: calendar and dimensions, then orders, then the two child facts.
STAR_TABLES = ("dim_date", "dim_customers", "dim_products", "dim_sellers",
               "fact_orders", "fact_order_items", "fact_payments")

STAR_KEYS: dict[str, tuple[str, ...]] = {
    "dim_date": ("date_id",),
    "dim_customers": ("customer_id",),
    "dim_products": ("product_id",),
    "dim_sellers": ("seller_id",),
    "fact_orders": ("order_id",),
    "fact_order_items": ("order_id", "order_item_id"),
    "fact_payments": ("order_id", "payment_sequential"),
}

# Columns that must hold a value in the published star tables.
STAR_REQUIRED: dict[str, tuple[str, ...]] = {
    "dim_date": tuple(f.name for f in STAR_SCHEMAS["dim_date"].fields),
    "dim_customers": ("customer_id", "customer_unique_id"),
    "dim_products": ("product_id", "product_category_name", "product_category_name_english"),
    "dim_sellers": ("seller_id",),
    "fact_orders": ("order_id", "customer_id", "order_status"),
    "fact_order_items": ("order_id", "order_item_id", "product_id", "seller_id", "price",
                         "freight_value"),
    "fact_payments": ("order_id", "payment_sequential", "payment_type", "payment_installments",
                      "payment_value"),
}

# (child table, child column, parent table, parent column); a null child value passes.
STAR_REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("fact_orders", "customer_id", "dim_customers", "customer_id"),
    ("fact_orders", "order_purchase_date_id", "dim_date", "date_id"),
    ("fact_order_items", "order_id", "fact_orders", "order_id"),
    ("fact_order_items", "product_id", "dim_products", "product_id"),
    ("fact_order_items", "seller_id", "dim_sellers", "seller_id"),
    ("fact_payments", "order_id", "fact_orders", "order_id"),
)

# Declared bounds of the star tables, checked on their inputs before conversion.
# Kinds: ("text", max characters), ("smallint",), ("int",), ("money",).
STAR_BOUNDS: dict[str, tuple[tuple[str, tuple], ...]] = {
    "dim_customers": (
        ("customer_id", ("text", 64)), ("customer_unique_id", ("text", 64)),
        ("zip_code_prefix", ("int",)), ("city", ("text", 100)), ("state", ("text", 2))),
    "dim_products": (
        ("product_id", ("text", 64)), ("product_category_name", ("text", 100)),
        ("product_category_name_english", ("text", 100)), ("product_name_length", ("smallint",)),
        ("product_description_length", ("int",)), ("product_photos_qty", ("smallint",)),
        ("product_weight_g", ("int",)), ("product_length_cm", ("int",)),
        ("product_height_cm", ("int",)), ("product_width_cm", ("int",))),
    "dim_sellers": (
        ("seller_id", ("text", 64)), ("zip_code_prefix", ("int",)), ("city", ("text", 100)),
        ("state", ("text", 2))),
    "fact_orders": (
        ("order_id", ("text", 64)), ("customer_id", ("text", 64)), ("order_status", ("text", 20))),
    "fact_order_items": (
        ("order_id", ("text", 64)), ("order_item_id", ("smallint",)), ("product_id", ("text", 64)),
        ("seller_id", ("text", 64)), ("price", ("money",)), ("freight_value", ("money",))),
    "fact_payments": (
        ("order_id", ("text", 64)), ("payment_sequential", ("smallint",)),
        ("payment_type", ("text", 20)), ("payment_installments", ("smallint",)),
        ("payment_value", ("money",))),
}

# Order statuses that never count toward revenue.
NON_REVENUE_STATUSES = ("canceled", "unavailable")
