"""Job entry points: each takes a SparkSession and the folder of raw tables.

These are the runnable jobs of the library.  Every one reads the raw tables of
``data_dir`` (``<table>.parquet``) and builds its result with the plans of
:mod:`marketlake.plans`; metrics and checks read the star schema as a load onto
empty targets would publish it.  Jobs that write (loads, landing, streaming)
work in a fresh folder under the session's shared checkpoint folder and
return what they published, read back.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.upsert import insert_if_absent as _insert_if_absent
from marketlake.operators.profile import profile_nulls as _profile_nulls
from marketlake.operators.profile import profile_table as _profile_table
from marketlake.functions import nan_to_null as _nan_to_null
from marketlake.plans import cleaning, insights, load, metrics, verify, views, wording
from marketlake.plans import star as S
from marketlake.plans.catalog import create_tables
from marketlake.plans.fixture import cut_fixture
from marketlake.schemas import STAR_TABLES
from marketlake.session import new_work_dir
from marketlake.sources.raw import RawTables
from marketlake.sources.tablestore import TableStore


log = logging.getLogger(__name__)


def _raw(spark: SparkSession, data_dir: str) -> RawTables:
    return RawTables(spark, data_dir)


def _star(spark: SparkSession, data_dir: str) -> S.Star:
    return S.build_star(_raw(spark, data_dir))


def _staged_star(spark: SparkSession, data_dir: str) -> S.Star:
    """The star for jobs that read its tables many times: each is built and written once."""
    return S.staged(_star(spark, data_dir), new_work_dir(spark, "star"))


# -- cleaning -------------------------------------------------------------------

def geo_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.geo_centroids(_raw(spark, data_dir)["raw_geolocation"])


def _written(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Publish one cleaned table in place of its earlier version, log its counts and read it back."""
    raw = _raw(spark, data_dir)
    store = _fresh_store(spark, "clean")
    store.publish(table, getattr(S.clean_all(raw), table))
    cleaned = store.read(table)
    counts = cleaning.cleaning_report(raw, table, cleaned).collect()
    log.info("cleaned %s: %s", table, ", ".join(f"{r['measure']} {r['value']}" for r in counts))
    return cleaned


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, data_dir, "customers")


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, data_dir, "products")


def clean_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, data_dir, "sellers")


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, data_dir, "orders")


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, data_dir, "order_items")


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, data_dir, "payments")


def purchase_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.purchase_range(_raw(spark, data_dir)["raw_orders"])


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return _written(spark, data_dir, "dim_date")


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts of every cleaning job, each table cleaned and written once."""
    raw = _raw(spark, data_dir)
    return cleaning.cleaning_audit(raw, S.staged(S.clean_all(raw), new_work_dir(spark, "cleaned")).tables())


def nan_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw products with every NaN in a floating column turned into null."""
    return _nan_to_null(_raw(spark, data_dir)["raw_products"])


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned order items converted to the items fact's declared types."""
    return S.conform_fact_order_items(cleaning.clean_order_items(_raw(spark, data_dir)["raw_order_items"]))


# -- profiling --------------------------------------------------------------------

def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and whole-row duplicates of the geolocation submissions."""
    return _profile_table(_raw(spark, data_dir)["raw_geolocation"], "raw_geolocation")


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null report of the raw products table."""
    return _profile_nulls(_raw(spark, data_dir)["raw_products"], "raw_products")


# -- metrics and views -----------------------------------------------------------

def revenue_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.revenue_orders(_star(spark, data_dir).fact_orders)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.monthly_revenue(_star(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.top_categories(_star(spark, data_dir))


def state_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.state_revenue(_star(spark, data_dir))


def funnel_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.funnel_wide(_star(spark, data_dir))


def funnel_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.funnel_stages(_star(spark, data_dir))


def delivery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.delivery_time(_star(spark, data_dir))


def repeat_customer_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.repeat_customer_rate(_star(spark, data_dir))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.payment_mix(_star(spark, data_dir))


def freight_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.freight_ratio(_star(spark, data_dir))


def payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.payment_summary(_star(spark, data_dir))


def delivery_time_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.delivery_time_hours(cleaning.clean_orders(_raw(spark, data_dir)["raw_orders"]))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.payment_reconciliation(_star(spark, data_dir))


def monthly_buyers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.monthly_buyers_approx(_star(spark, data_dir))


def delivery_days_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.delivery_days_quantiles_approx(_star(spark, data_dir))


def review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = cleaning.clean_reviews(_raw(spark, data_dir)["raw_order_reviews"])
    return metrics.review_scores(_star(spark, data_dir), reviews)


def review_scores_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = cleaning.clean_reviews(_raw(spark, data_dir)["raw_order_reviews"])
    return metrics.review_scores_by_category(_star(spark, data_dir), reviews)


def seller_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = cleaning.clean_reviews(_raw(spark, data_dir)["raw_order_reviews"])
    return metrics.seller_review_scores(_star(spark, data_dir), reviews)


def late_delivery_review_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = cleaning.clean_reviews(_raw(spark, data_dir)["raw_order_reviews"])
    return metrics.late_delivery_review_gap(_star(spark, data_dir), reviews)


def category_delivery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.category_delivery_time(_star(spark, data_dir))


def seller_state_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.seller_state_flows(_star(spark, data_dir))


def installment_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.installment_mix_by_month(_star(spark, data_dir))


def review_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = cleaning.clean_reviews(_raw(spark, data_dir)["raw_order_reviews"])
    return metrics.review_response_time(_star(spark, data_dir), reviews)


def seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.seller_performance(_star(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.customer_cohorts(_star(spark, data_dir))


def review_response_median(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = cleaning.clean_reviews(_raw(spark, data_dir)["raw_order_reviews"])
    return insights.review_response_median(_star(spark, data_dir), reviews)


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.customer_rfm(_star(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.products_bought_together(_star(spark, data_dir))


def freight_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.freight_by_distance(_star(spark, data_dir), geo_centroids(spark, data_dir))


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.recommend_products(_staged_star(spark, data_dir))


def promise_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.promise_delivery(_star(spark, data_dir))


def standardise_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return wording.standardise_cities(_raw(spark, data_dir))


def complaint_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return wording.complaint_words(_raw(spark, data_dir)["raw_order_reviews"])


def vw_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.publish_view(_star(spark, data_dir), "vw_monthly_revenue")


def vw_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.publish_view(_star(spark, data_dir), "vw_category_revenue")


def vw_state_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.publish_view(_star(spark, data_dir), "vw_state_revenue")


def vw_order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.publish_view(_star(spark, data_dir), "vw_order_funnel")


# -- verification and constraints ------------------------------------------------

def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return verify.control_totals(_star(spark, data_dir))


def orphan_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return verify.orphan_items(_star(spark, data_dir))


def check_revenue_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    return verify.check_revenue_positive(monthly_revenue(spark, data_dir))


def check_funnel_monotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    return verify.check_funnel_monotonic(funnel_stages(spark, data_dir))


def check_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return verify.check_repeat_rate(repeat_customer_rate(spark, data_dir))


def verify_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return verify.verify_metrics(spark, _staged_star(spark, data_dir))


def revenue_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return verify.revenue_consistency(_staged_star(spark, data_dir))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return verify.check_primary_key(_raw(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dates repeated in the calendar dimension as built."""
    return verify.check_unique_dates(_star(spark, data_dir).dim_date)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return verify.check_not_null(_star(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return verify.check_foreign_keys(_star(spark, data_dir))


def check_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = S.clean_all(_raw(spark, data_dir))
    return verify.check_type_bounds(cleaned, S.stage_fact_orders(cleaned.orders))


# -- loads -------------------------------------------------------------------------

def _fresh_store(spark: SparkSession, purpose: str) -> TableStore:
    return TableStore(spark, new_work_dir(spark, purpose))


def _staged_clean(spark: SparkSession, data_dir: str, store: TableStore) -> S.Cleaned:
    """Cleaned inputs of a load, staged as Parquet beside the store's tables."""
    return S.staged(S.clean_all(_raw(spark, data_dir)), f"{store.root}/_staged")


def star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the star's namespace and tables in a fresh store, load them and release them together; rows per table."""
    store = _fresh_store(spark, "star")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{load.STAR_NAMESPACE}`")
    create_tables(store)
    counts = load.star_load(spark, store, _staged_clean(spark, data_dir, store))
    store.release(STAR_TABLES, load.STAR_NAMESPACE)
    return counts


def _load_through(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load the star up to ``table`` (its parents first) and return that table."""
    store = _fresh_store(spark, table)
    c = _staged_clean(spark, data_dir, store)
    order = {
        "dim_date": lambda: load.load_dim_date(store, c.dim_date),
        "dim_customers": lambda: load.load_dim_customers(store, c.customers),
        "dim_products": lambda: load.load_dim_products(store, c.products),
        "dim_sellers": lambda: load.load_dim_sellers(store, c.sellers),
        "fact_orders": lambda: load.load_fact_orders(store, c.orders),
        "fact_order_items": lambda: load.load_fact_order_items(store, c.order_items),
        "fact_payments": lambda: load.load_fact_payments(store, c.payments),
    }
    parents = {
        "fact_orders": ("dim_date", "dim_customers"),
        "fact_order_items": ("dim_date", "dim_customers", "fact_orders", "dim_products",
                             "dim_sellers"),
        "fact_payments": ("dim_date", "dim_customers", "fact_orders"),
    }
    for p in parents.get(table, ()):
        order[p]()
    return order[table]()


def load_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_through(spark, data_dir, "dim_date")


def load_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_through(spark, data_dir, "dim_customers")


def load_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_through(spark, data_dir, "dim_products")


def load_dim_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_through(spark, data_dir, "dim_sellers")


def load_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_through(spark, data_dir, "fact_orders")


def load_fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_through(spark, data_dir, "fact_order_items")


def load_fact_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_through(spark, data_dir, "fact_payments")


def load_idempotence(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "idempotence")
    cleaned = S.staged(S.clean_all(_raw(spark, data_dir)), f"{root}/_staged")
    return load.load_idempotence(spark, root, cleaned)


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the delivered raw order rows into the cleaned orders by order_id.

    The cleaned orders are published first; the batch is every raw row whose
    status is exactly 'delivered', parsed like the cleaning job, repeats
    included, so later corrected versions replace earlier snapshots.
    """
    raw_orders = _raw(spark, data_dir)["raw_orders"]
    store = _fresh_store(spark, "orders")
    store.publish("orders", cleaning.clean_orders(raw_orders))
    batch = cleaning.parse_order_timestamps(
        raw_orders.filter(F.col("order_status") == "delivered"))
    return load.upsert_orders(store, "orders", batch)


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add product category names not yet known to the translated category names."""
    raw = _raw(spark, data_dir)
    target = raw["raw_category_translation"].select("product_category_name").dropDuplicates()
    source = raw["raw_products"].select("product_category_name").filter(
        F.col("product_category_name").isNotNull())
    return _insert_if_absent(target, source, ["product_category_name"])


def cut_test_fixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """A complete landing of one in a hundred people, written to a fresh store."""
    return cut_fixture(_raw(spark, data_dir), _fresh_store(spark, "fixture"))


# -- profiling of the raw namespace, SQL access, API feed, whole chain -------------

def profile_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every table of the raw namespace registered over ``data_dir`` and write the data-quality report.

    The report has a row per table and, in ``raw_null_report``, a row per column.
    """
    from marketlake.plans.refresh import register_raw_namespace, write_quality_report
    namespace = f"profile_{uuid.uuid4().hex[:12]}"  # its own, so that other runs don't show in it
    register_raw_namespace(spark, data_dir, namespace)
    try:
        return write_quality_report(spark, namespace, _fresh_store(spark, "quality")).orderBy("table_name")
    finally:
        spark.sql(f"DROP DATABASE `{namespace}` CASCADE")  # names only: the tables' files stay


ORDERS_BY_STATUS_SQL = """
SELECT o.order_status, sum(i.n_items) AS n_items, sum(i.revenue) AS revenue,
       coalesce(sum(r.n_reviews), 0) AS n_reviews
FROM fact_orders o
JOIN (SELECT order_id, count(*) AS n_items, sum(price) AS revenue
      FROM fact_order_items GROUP BY order_id) i ON i.order_id = o.order_id
LEFT JOIN (SELECT order_id, count(DISTINCT review_id) AS n_reviews
           FROM raw_order_reviews GROUP BY order_id) r ON r.order_id = o.order_id
GROUP BY o.order_status
ORDER BY revenue DESC, o.order_status
"""


def sql_query(spark: SparkSession, data_dir: str, sql: str = ORDERS_BY_STATUS_SQL) -> DataFrame:
    """Run SQL over the raw tables and the star tables, registered as views by name."""
    raw = _raw(spark, data_dir)
    raw.register()
    S.build_star(raw).register()
    return spark.sql(sql)


def api_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product objects of the catalogue API responses, flattened to one row each."""
    from marketlake.sources.api_feed import feed_products
    return feed_products(_raw(spark, data_dir)["api_product_feed"])


def api_feed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue API responses per outcome (ok, http_error, unparseable) with product counts."""
    from marketlake.sources.api_feed import feed_report
    return feed_report(_raw(spark, data_dir)["api_product_feed"])


def full_refresh(spark: SparkSession, data_dir: str, root: str | None = None, run_id: str | None = None) -> DataFrame:
    """Land, profile, clean, load the star, publish views and verify, in one run.

    A run that stopped goes on when it is started again with the same ``root`` and ``run_id``.
    """
    from marketlake.plans.refresh import full_refresh as run
    return run(spark, data_dir, root or new_work_dir(spark, "refresh"), run_id)
