"""Every job with a fixed answer, compared with its plain-SQL statement in DuckDB.

Both run over the same raw tables: the sf0.001 folder and the folder of odd
rows (nulls, repeated rows and repeated keys) beside it.  Rows are compared
as multisets; exact decimals, counts, text and timestamps must be equal and
doubles equal to a relative 1e-9.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb
import pytest

from marketlake import jobs
from marketlake.plans import insights_sql as I
from marketlake.plans import load_sql as L
from marketlake.plans import metrics_sql as M
from marketlake.plans import star_sql as S
from marketlake.plans import verify_sql as V
from marketlake.plans import wording_sql as W
from marketlake.sources.raw import RAW_TABLES

from table_folders import data_root

CASES = {
    "geo_centroids": (jobs.geo_centroids, S.GEO_CENTROIDS_SQL),
    "clean_customers": (jobs.clean_customers, S.CLEAN_CUSTOMERS_SQL),
    "clean_products": (jobs.clean_products, S.CLEAN_PRODUCTS_SQL),
    "clean_sellers": (jobs.clean_sellers, S.CLEAN_SELLERS_SQL),
    "clean_orders": (jobs.clean_orders, S.CLEAN_ORDERS_SQL),
    "clean_order_items": (jobs.clean_order_items, S.CLEAN_ORDER_ITEMS_SQL),
    "clean_payments": (jobs.clean_payments, S.CLEAN_PAYMENTS_SQL),
    "purchase_range": (jobs.purchase_range, S.PURCHASE_RANGE_SQL),
    "build_dim_date": (jobs.build_dim_date, S.BUILD_DIM_DATE_SQL),
    "conform_types": (jobs.conform_types, S.CONFORM_TYPES_SQL),
    "load_dim_date": (jobs.load_dim_date, S.LOAD_DIM_DATE_SQL),
    "load_dim_customers": (jobs.load_dim_customers, S.LOAD_DIM_CUSTOMERS_SQL),
    "load_dim_products": (jobs.load_dim_products, S.LOAD_DIM_PRODUCTS_SQL),
    "load_dim_sellers": (jobs.load_dim_sellers, S.LOAD_DIM_SELLERS_SQL),
    "load_fact_orders": (jobs.load_fact_orders, S.LOAD_FACT_ORDERS_SQL),
    "load_fact_order_items": (jobs.load_fact_order_items, S.LOAD_FACT_ORDER_ITEMS_SQL),
    "load_fact_payments": (jobs.load_fact_payments, S.LOAD_FACT_PAYMENTS_SQL),
    "star_load": (jobs.star_load, S.STAR_LOAD_SQL),
    "revenue_orders": (jobs.revenue_orders, S.REVENUE_ORDERS_OVER_STAR_SQL),
    "monthly_revenue": (jobs.monthly_revenue, M.MONTHLY_REVENUE_SQL),
    "vw_monthly_revenue": (jobs.vw_monthly_revenue, M.VW_MONTHLY_REVENUE_SQL),
    "top_categories": (jobs.top_categories, M.TOP_CATEGORIES_SQL),
    "vw_category_revenue": (jobs.vw_category_revenue, M.VW_CATEGORY_REVENUE_SQL),
    "state_revenue": (jobs.state_revenue, M.STATE_REVENUE_SQL),
    "vw_state_revenue": (jobs.vw_state_revenue, M.VW_STATE_REVENUE_SQL),
    "funnel_wide": (jobs.funnel_wide, M.FUNNEL_WIDE_SQL),
    "funnel_stages": (jobs.funnel_stages, M.FUNNEL_STAGES_SQL),
    "vw_order_funnel": (jobs.vw_order_funnel, M.VW_ORDER_FUNNEL_SQL),
    "delivery_time": (jobs.delivery_time, M.DELIVERY_TIME_SQL),
    "repeat_customer_rate": (jobs.repeat_customer_rate, M.REPEAT_CUSTOMER_RATE_SQL),
    "payment_mix": (jobs.payment_mix, M.PAYMENT_MIX_SQL),
    "freight_ratio": (jobs.freight_ratio, M.FREIGHT_RATIO_SQL),
    "payment_summary": (jobs.payment_summary, M.PAYMENT_SUMMARY_SQL),
    "delivery_time_hours": (jobs.delivery_time_hours, M.DELIVERY_TIME_HOURS_SQL),
    "payment_reconciliation": (jobs.payment_reconciliation, M.PAYMENT_RECONCILIATION_SQL),
    "review_scores": (jobs.review_scores, M.REVIEW_SCORES_SQL),
    "seller_performance": (jobs.seller_performance, M.SELLER_PERFORMANCE_SQL),
    "review_scores_by_category": (jobs.review_scores_by_category,
                                  M.REVIEW_SCORES_BY_CATEGORY_SQL),
    "seller_review_scores": (jobs.seller_review_scores, M.SELLER_REVIEW_SCORES_SQL),
    "late_delivery_review_gap": (jobs.late_delivery_review_gap,
                                 M.LATE_DELIVERY_REVIEW_GAP_SQL),
    "category_delivery_time": (jobs.category_delivery_time, M.CATEGORY_DELIVERY_TIME_SQL),
    "seller_state_flows": (jobs.seller_state_flows, M.SELLER_STATE_FLOWS_SQL),
    "installment_mix_by_month": (jobs.installment_mix_by_month,
                                 M.INSTALLMENT_MIX_BY_MONTH_SQL),
    "review_response_time": (jobs.review_response_time, M.REVIEW_RESPONSE_TIME_SQL),
    "customer_cohorts": (jobs.customer_cohorts, M.CUSTOMER_COHORTS_SQL),
    "review_response_median": (jobs.review_response_median, I.REVIEW_RESPONSE_MEDIAN_SQL),
    "customer_rfm": (jobs.customer_rfm, I.CUSTOMER_RFM_SQL),
    "products_bought_together": (jobs.products_bought_together, I.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "freight_by_distance": (jobs.freight_by_distance, I.FREIGHT_BY_DISTANCE_SQL),
    "recommend_products": (jobs.recommend_products, I.RECOMMEND_PRODUCTS_SQL),
    "standardise_cities": (jobs.standardise_cities, W.STANDARDISE_CITIES_SQL),
    "complaint_words": (jobs.complaint_words, W.COMPLAINT_WORDS_SQL),
    "control_totals": (jobs.control_totals, V.CONTROL_TOTALS_SQL),
    "orphan_items": (jobs.orphan_items, V.ORPHAN_ITEMS_SQL),
    "check_revenue_positive": (jobs.check_revenue_positive, V.CHECK_REVENUE_POSITIVE_SQL),
    "check_funnel_monotonic": (jobs.check_funnel_monotonic, V.CHECK_FUNNEL_MONOTONIC_SQL),
    "check_repeat_rate": (jobs.check_repeat_rate, V.CHECK_REPEAT_RATE_SQL),
    "check_primary_key": (jobs.check_primary_key, V.CHECK_PRIMARY_KEY_SQL),
    "check_unique": (jobs.check_unique, V.CHECK_UNIQUE_SQL),
    "check_not_null": (jobs.check_not_null, V.CHECK_NOT_NULL_SQL),
    "check_foreign_keys": (jobs.check_foreign_keys, V.CHECK_FOREIGN_KEYS_SQL),
    "check_type_bounds": (jobs.check_type_bounds, V.CHECK_TYPE_BOUNDS_SQL),
    "cleaning_audit": (jobs.cleaning_audit, V.CLEANING_AUDIT_SQL),
    "profile_table": (jobs.profile_table, V.PROFILE_GEOLOCATION_SQL),
    "profile_nulls": (jobs.profile_nulls, V.PROFILE_NULLS_SQL),
    "profile_raw_tables": (jobs.profile_raw_tables, V.PROFILE_RAW_TABLES_SQL),
    "revenue_consistency": (jobs.revenue_consistency, V.REVENUE_CONSISTENCY_SQL),
    "upsert_orders": (jobs.upsert_orders, L.UPSERT_ORDERS_SQL),
    "insert_if_absent": (jobs.insert_if_absent, L.INSERT_IF_ABSENT_SQL),
    "nan_to_null": (jobs.nan_to_null, L.NAN_TO_NULL_SQL),
    "load_idempotence": (jobs.load_idempotence, L.LOAD_IDEMPOTENCE_SQL),
}

FOLDERS = ("sf0.001", "odd")


def duckdb_rows(folder: Path, sql: str):
    con = duckdb.connect()
    for table in RAW_TABLES:
        path = folder / f"{table}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    result = con.execute(sql)
    cols = [d[0] for d in result.description]
    return cols, result.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("f", v)
    if isinstance(v, decimal.Decimal):
        return ("d", v)
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if v is None:
        return ("",)
    return ("v", v)


def _sort_key(row):
    return tuple((n[0], str(n[1:])) for n in map(_norm, row))


def _same(a, b) -> bool:
    na, nb = _norm(a), _norm(b)
    if na[0] == "f" and nb[0] in ("f", "d"):
        x, y = na[1], float(nb[1])
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if nb[0] == "f" and na[0] == "d":
        return _same(b, a)
    return na == nb


def assert_same_rows(got_cols, got, want_cols, want):
    assert got_cols == want_cols
    assert len(got) == len(want)
    got_s, want_s = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    for g, w in zip(got_s, want_s):
        assert all(_same(x, y) for x, y in zip(g, w)), (g, w)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, folder):
    job, sql = CASES[name]
    path = data_root() / folder
    df = job(spark, str(path))
    got = [tuple(r) for r in df.collect()]
    want_cols, want = duckdb_rows(path, sql)
    assert_same_rows(df.columns, got, want_cols, want)
