"""Cleaning jobs: raw tables to cleaned dimensions and staged facts.

Rules:

* One row per key, the **first received** (lowest ``_ingest_seq``); later
  resends and corrected versions are ignored here.
* Text is kept exactly as stored: no trimming, case or accent changes.
* Lifecycle timestamps are parsed leniently: bad text becomes null, rows are
  never dropped and nulls are never filled (a null means the stage was not
  reached).
* Products without a category are bucketed as 'unknown' so their revenue
  survives; untranslated categories keep their source name.
* Customer coordinates come from the mean of all geolocation submissions of
  the zip prefix, aggregated before the join so the join sees one row per zip.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions import nan_to_null_column, parse_timestamp, unparseable
from marketlake.operators.dedupe import keep_first
from marketlake.schemas import ORDER_TIMESTAMPS

UNKNOWN = "unknown"
CALENDAR_BUFFER_DAYS = 60


def geo_centroids(raw_geolocation: DataFrame) -> DataFrame:
    """Mean latitude and longitude per non-null zip prefix over every submission.

    Repeated rows are not removed first, so each copy weighs in; outliers stay.
    A hot prefix is reduced map-side by the partial aggregate.
    """
    return (raw_geolocation
            .filter(F.col("geolocation_zip_code_prefix").isNotNull())
            .groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"))
            .agg(F.avg("geolocation_lat").alias("latitude"),
                 F.avg("geolocation_lng").alias("longitude")))


def clean_customers(raw_customers: DataFrame, centroids: DataFrame) -> DataFrame:
    """One row per customer_id (first received) with its zip prefix's centroid.

    Columns: customer_id, customer_unique_id, zip_code_prefix, city, state,
    latitude, longitude.  Unmatched or null prefixes keep null coordinates.
    """
    first = keep_first(raw_customers, ["customer_id"]).select(
        "customer_id", "customer_unique_id",
        F.col("customer_zip_code_prefix").alias("zip_code_prefix"),
        F.col("customer_city").alias("city"), F.col("customer_state").alias("state"))
    return first.join(centroids, "zip_code_prefix", "left").select(
        "customer_id", "customer_unique_id", "zip_code_prefix", "city", "state",
        "latitude", "longitude")


def clean_products(raw_products: DataFrame, raw_translation: DataFrame) -> DataFrame:
    """One row per product_id (first received), category translated to English.

    A null category becomes 'unknown' in both name columns; a category without
    a translation keeps its source name and gets 'unknown' in English.  The
    misspelt 'lenght' columns are renamed; NaN reads as null; no other null is
    filled.
    """
    translation = keep_first(raw_translation, ["product_category_name"]).select(
        "product_category_name", "product_category_name_english")
    first = keep_first(raw_products, ["product_id"])
    joined = first.join(translation, "product_category_name", "left")
    measures = {
        "product_name_length": "product_name_lenght",
        "product_description_length": "product_description_lenght",
        "product_photos_qty": "product_photos_qty",
        "product_weight_g": "product_weight_g",
        "product_length_cm": "product_length_cm",
        "product_height_cm": "product_height_cm",
        "product_width_cm": "product_width_cm",
    }
    return joined.select(
        "product_id",
        F.coalesce("product_category_name", F.lit(UNKNOWN)).alias("product_category_name"),
        F.coalesce("product_category_name_english", F.lit(UNKNOWN))
        .alias("product_category_name_english"),
        *[nan_to_null_column(src).alias(dst) for dst, src in measures.items()])


def clean_sellers(raw_sellers: DataFrame) -> DataFrame:
    """One row per seller_id (first received) with shortened column names."""
    return keep_first(raw_sellers, ["seller_id"]).select(
        "seller_id", F.col("seller_zip_code_prefix").alias("zip_code_prefix"),
        F.col("seller_city").alias("city"), F.col("seller_state").alias("state"))


def parse_order_timestamps(raw_orders: DataFrame) -> DataFrame:
    """The five lifecycle timestamps parsed leniently; other columns unchanged."""
    return raw_orders.withColumns({c: parse_timestamp(c) for c in ORDER_TIMESTAMPS})


def clean_orders(raw_orders: DataFrame) -> DataFrame:
    """One row per order_id (first received), five timestamps parsed, nulls kept."""
    first = keep_first(raw_orders, ["order_id"])
    return parse_order_timestamps(first).select(
        "order_id", "customer_id", "order_status", *ORDER_TIMESTAMPS)


def clean_order_items(raw_order_items: DataFrame) -> DataFrame:
    """One row per (order_id, order_item_id) (first received), shipping limit parsed."""
    first = keep_first(raw_order_items, ["order_id", "order_item_id"])
    return first.select("order_id", "order_item_id", "product_id", "seller_id",
                        parse_timestamp("shipping_limit_date").alias("shipping_limit_date"),
                        "price", "freight_value")


def clean_payments(raw_order_payments: DataFrame) -> DataFrame:
    """One row per (order_id, payment_sequential) (first received); values as stored."""
    first = keep_first(raw_order_payments, ["order_id", "payment_sequential"])
    return first.select("order_id", "payment_sequential", "payment_type",
                        "payment_installments", "payment_value")


def clean_reviews(raw_order_reviews: DataFrame) -> DataFrame:
    """One row per (review_id, order_id) (first received), dates parsed leniently.

    A review filed on two orders counts once for each; an order may keep two
    reviews.  Title and message are kept whole and as stored.
    """
    first = keep_first(raw_order_reviews, ["review_id", "order_id"])
    return first.select("review_id", "order_id", "review_score", "review_comment_title",
                        "review_comment_message",
                        parse_timestamp("review_creation_date").alias("review_creation_date"),
                        parse_timestamp("review_answer_timestamp")
                        .alias("review_answer_timestamp"))


def purchase_range(raw_orders: DataFrame) -> DataFrame:
    """Earliest and latest purchase time over every raw order row.

    Values are read strictly: a non-null value that is not a valid date-time
    fails the job with the number of offending rows.  Nulls are ignored; no
    values give nulls.  Columns: start_ts, end_ts.
    """
    ts = parse_timestamp("order_purchase_timestamp")
    agg = raw_orders.agg(F.min(ts).alias("start_ts"), F.max(ts).alias("end_ts"),
                         F.count_if(unparseable("order_purchase_timestamp")).alias("_bad"))
    failure = F.raise_error(F.format_string(
        "%d order_purchase_timestamp values are not valid date-times", F.col("_bad")))
    return agg.select(
        F.when(F.col("_bad") > 0, failure).otherwise(F.col("start_ts")).cast("timestamp_ntz")
        .alias("start_ts"),
        F.col("end_ts"))


def build_dim_date(raw_orders: DataFrame, buffer_days: int = CALENDAR_BUFFER_DAYS) -> DataFrame:
    """Calendar from ``buffer_days`` before the first purchase day to as many after the last.

    One row per day, both ends included; a single purchase gives 121 rows.  The
    calendar is generated from the one-row purchase range, so its size is
    bounded by the span of days, not by the order volume.
    """
    bounds = purchase_range(raw_orders).filter(F.col("start_ts").isNotNull())
    days = bounds.select(F.explode(F.sequence(
        F.date_sub(F.col("start_ts").cast("date"), buffer_days),
        F.date_add(F.col("end_ts").cast("date"), buffer_days))).alias("date"))
    dow = F.weekday("date")
    return days.select(
        (F.year("date") * 10000 + F.month("date") * 100 + F.dayofmonth("date")).cast("int")
        .alias("date_id"),
        "date",
        F.year("date").cast("smallint").alias("year"),
        F.quarter("date").cast("smallint").alias("quarter"),
        F.month("date").cast("smallint").alias("month"),
        F.date_format("date", "MMMM").alias("month_name"),
        F.dayofmonth("date").cast("smallint").alias("day"),
        dow.cast("smallint").alias("day_of_week"),
        F.date_format("date", "EEEE").alias("day_name"),
        (dow >= 5).alias("is_weekend"),
        F.date_format("date", "yyyy-MM").alias("year_month"))


def _measured(table: str, df: DataFrame, **measures: Column) -> DataFrame:
    """Aggregates of one frame as rows: table_name, measure, value."""
    wide = df.agg(*[e.cast("long").alias(n) for n, e in measures.items()])
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(n).alias("measure"), F.col(n).alias("value")) for n in measures])))


def cleaning_report(raw, table: str, cleaned: DataFrame) -> DataFrame:
    """The counts that one cleaning job reports: table_name, measure, value.

    ``raw`` maps raw table names to DataFrames and ``cleaned`` is the job's result.
    """
    n = F.count(F.lit(1))
    if table == "dim_date":
        return _measured(table, cleaned, rows=n, first_date_id=F.min("date_id"), last_date_id=F.max("date_id"))
    source = raw[{"payments": "raw_order_payments"}.get(table, f"raw_{table}")]
    after = {
        "customers": lambda: {"without_coordinates": F.count_if(F.col("latitude").isNull())},
        "products": lambda: {"unknown_english": F.count_if(F.col("product_category_name_english") == UNKNOWN)},
        "orders": lambda: {f"null_{c}": F.count_if(F.col(c).isNull()) for c in ORDER_TIMESTAMPS},
        "order_items": lambda: {"null_shipping_limit_date": F.count_if(F.col("shipping_limit_date").isNull())},
    }.get(table, dict)()
    parts = [_measured(table, source, rows_before=n), _measured(table, cleaned, rows_after=n, **after)]
    if table == "customers":
        parts.append(_measured(table, raw["raw_geolocation"].select("geolocation_zip_code_prefix").dropna().distinct(), distinct_zips=n))
    if table == "products":
        parts.append(_measured(table, keep_first(source, ["product_id"]),
                               unknown_category=F.count_if(F.col("product_category_name").isNull()),
                               null_weight=F.count_if(F.col("product_weight_g").isNull() | F.isnan("product_weight_g"))))
    return reduce(DataFrame.unionByName, parts)


def cleaning_audit(raw, cleaned: dict[str, DataFrame]) -> DataFrame:
    """The reports of all cleaning jobs, one row per (table_name, measure).

    ``cleaned`` maps the names of the cleaned tables to them.
    """
    return reduce(DataFrame.unionByName, [cleaning_report(raw, table, df) for table, df in cleaned.items()])
