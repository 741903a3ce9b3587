"""Verification: control totals, orphan checks, plausibility checks and constraint reports.

Every check is a further aggregate, so only verdict rows reach the driver.
``verify_metrics`` evaluates each metric in its own job and records failures
instead of stopping, then gathers all issues in one small DataFrame.
"""

from __future__ import annotations

import logging
import traceback

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.operators import constraints as C
from marketlake.plans import metrics, views
from marketlake.plans.star import Cleaned, Star
from marketlake.schemas import STAR_BOUNDS, STAR_KEYS, STAR_REFERENCES, STAR_REQUIRED

log = logging.getLogger(__name__)

RAW_KEYS = {
    "raw_orders": ("order_id",),
    "raw_order_items": ("order_id", "order_item_id"),
    "raw_order_payments": ("order_id", "payment_sequential"),
    "raw_customers": ("customer_id",),
    "raw_products": ("product_id",),
    "raw_sellers": ("seller_id",),
}


def _stack_one_row(parts: list[DataFrame]) -> DataFrame:
    """Merge one-row frames that each fill some columns into one row (no cross join)."""
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p, allowMissingColumns=True)
    return merged


def control_totals(star: Star) -> DataFrame:
    """Item rows, order rows, distinct people and unfiltered revenue, computed
    from the star tables directly and independently of every metric."""
    items = star.fact_order_items.agg(F.count(F.lit(1)).alias("n_items"),
                                      F.sum("price").alias("rev"))
    orders = star.fact_orders.agg(F.count(F.lit(1)).alias("n_orders"))
    people = star.dim_customers.agg(F.count_distinct("customer_unique_id").alias("n_people"))
    merged = _stack_one_row([items, orders, people])
    return merged.agg(
        F.max("n_items").cast("long").alias("n_items"),
        F.max("n_orders").cast("long").alias("n_orders"),
        F.max("n_people").cast("long").alias("n_people"),
        F.coalesce(F.round(F.max("rev"), 2), F.lit(0)).cast(T.DecimalType(22, 2))
        .alias("total_revenue"))


def orphan_items(star: Star) -> DataFrame:
    """Item rows whose order_id matches no order; any is an issue."""
    orphans = star.fact_order_items.select("order_id").join(
        star.fact_orders.select("order_id").dropDuplicates(), "order_id", "left_anti")
    return orphans.agg(F.count(F.lit(1)).cast("long").alias("n_orphan_items")).withColumn(
        "is_issue", F.col("n_orphan_items") > 0)


def check_revenue_positive(monthly: DataFrame) -> DataFrame:
    """Months of a monthly revenue result whose total_revenue is at or below zero."""
    return monthly.agg(F.count_if(F.col("total_revenue") <= 0).cast("long").alias("n_bad_months")) \
        .withColumn("passed", F.col("n_bad_months") == 0)


def check_funnel_monotonic(stages: DataFrame) -> DataFrame:
    """approved ≥ shipped ≥ delivered over funnel stage rows; canceled is not compared."""
    def stage(name):
        return F.coalesce(F.max(F.when(F.col("stage") == name, F.col("n"))), F.lit(0)).cast("long")
    wide = stages.agg(stage("approved").alias("approved"), stage("shipped").alias("shipped"),
                      stage("delivered").alias("delivered"))
    return wide.withColumn("passed", (F.col("approved") >= F.col("shipped"))
                           & (F.col("shipped") >= F.col("delivered")))


def check_repeat_rate(rate: DataFrame) -> DataFrame:
    """The repeat customer rate lies strictly between 0 and 100; null fails."""
    r = F.col("repeat_customer_rate_pct")
    return rate.select(r, F.coalesce((r > 0) & (r < 100), F.lit(False)).alias("passed"))


def check_primary_key(raw) -> DataFrame:
    """Repeated or null keys of the raw tables that feed the star schema."""
    return C.union_all(C.primary_key_violations(raw[t], t, keys) for t, keys in RAW_KEYS.items())


def check_unique_dates(dim_date: DataFrame) -> DataFrame:
    """No calendar date appears twice.  Columns: n_rows, n_repeated_dates, passed."""
    r = C.repeated_values(dim_date, "date")
    return r.select("n_rows", F.col("n_repeated").alias("n_repeated_dates"),
                    (F.col("n_repeated") == 0).alias("passed"))


def check_not_null(star: Star) -> DataFrame:
    """Nulls in every required column of the seven star tables, zeros included."""
    return C.union_all(C.null_counts(df, name, STAR_REQUIRED[name])
                       for name, df in star.tables().items())


def check_foreign_keys(star: Star) -> DataFrame:
    """Unresolved references of the star tables, one row per reference."""
    t = star.tables()
    return C.union_all(C.reference_violations(t[child], col, t[parent], pcol, f"{child}.{col}")
                       for child, col, parent, pcol in STAR_REFERENCES)


def bounds_inputs(cleaned: Cleaned, fact_orders: DataFrame) -> dict[str, DataFrame]:
    """The star tables' inputs before type conversion, under the star table names."""
    return {
        "dim_customers": cleaned.customers,
        "dim_products": cleaned.products,
        "dim_sellers": cleaned.sellers,
        "fact_orders": fact_orders,
        "fact_order_items": cleaned.order_items,
        "fact_payments": cleaned.payments,
    }


def check_type_bounds(cleaned: Cleaned, fact_orders: DataFrame) -> DataFrame:
    """Values that would not fit the declared lengths, integer ranges or money precision."""
    inputs = bounds_inputs(cleaned, fact_orders)
    return C.union_all(C.bound_violations(inputs[name], name, STAR_BOUNDS[name])
                       for name in STAR_BOUNDS)


def revenue_consistency(star: Star) -> DataFrame:
    """Dashboard views and metrics reconciled with the independent revenue total.

    Checks: each revenue view sums to the control total; monthly and state
    revenue metrics agree.  Money is at cents, so the sums compare exactly.
    """
    total = control_totals(star).select(F.col("total_revenue").alias("v"))

    def one(name: str, observed: DataFrame | None, expected: DataFrame | None) -> list[DataFrame]:
        out = []
        if observed is not None:
            out.append(observed.select(F.lit(name).alias("check_name"), F.col("v").alias("observed")))
        if expected is not None:
            out.append(expected.select(F.lit(name).alias("check_name"), F.col("v").alias("expected")))
        return out

    def total_of(df: DataFrame, col: str) -> DataFrame:
        return df.agg(F.coalesce(F.sum(col), F.lit(0)).cast(T.DecimalType(22, 2)).alias("v"))

    state_sum = total_of(metrics.state_revenue(star), "state_revenue")
    parts = (one("monthly_view_total", total_of(views.vw_monthly_revenue(star), "product_revenue"),
                 total)
             + one("category_view_total",
                   total_of(views.vw_category_revenue(star), "category_revenue"), total)
             + one("state_view_total", total_of(views.vw_state_revenue(star), "state_revenue"),
                   total)
             + one("metric_month_vs_state",
                   total_of(metrics.monthly_revenue(star), "product_revenue"), state_sum))
    merged = _stack_one_row(parts)
    return (merged.groupBy("check_name")
            .agg(F.max("observed").cast(T.DecimalType(22, 2)).alias("observed"),
                 F.max("expected").cast(T.DecimalType(22, 2)).alias("expected"))
            .withColumn("passed", F.coalesce(F.col("observed") == F.col("expected"), F.lit(False)))
            .orderBy("check_name"))


METRICS = ("monthly_revenue", "top_categories", "state_revenue", "funnel_stages",
           "delivery_time", "repeat_customer_rate", "payment_mix", "freight_ratio")

VERDICT_SCHEMA = T.StructType([
    T.StructField("check_name", T.StringType()), T.StructField("passed", T.BooleanType()),
    T.StructField("n", T.LongType()), T.StructField("detail", T.StringType())])


def _describe(exc: BaseException) -> str:
    return "".join(traceback.format_exception_only(type(exc), exc)).strip()


def verify_metrics(spark: SparkSession, star: Star) -> DataFrame:
    """Run the control checks and the eight metrics, recording every failure.

    The control totals come first and are logged.  Each metric runs as its own job so one failure never stops the rest; the
    plausibility checks fail when their metric failed or was empty.  Only the
    verdict rows are collected.  Columns: check_name, passed, n, detail.
    """
    verdicts: list[tuple] = []
    try:
        log.info("control totals: %s", control_totals(star).first().asDict())
    except Exception as exc:  # the checks below say which table can't be read
        log.warning("no control totals: %s", _describe(exc))
    try:
        orphan = orphan_items(star).first()
        verdicts.append(("orphan_items", not orphan["is_issue"], orphan["n_orphan_items"],
                         None if not orphan["is_issue"] else
                         f"{orphan['n_orphan_items']} items reference a missing order"))
    except Exception as exc:  # a failed check is recorded, not raised
        verdicts.append(("orphan_items", False, None, _describe(exc)))

    results: dict[str, DataFrame | None] = {}
    cached: list[DataFrame] = []
    for name in METRICS:
        try:
            df = getattr(metrics, name)(star).cache()  # small result, reused by the checks
            cached.append(df)
            n = df.count()
            results[name] = df if n > 0 else None
            verdicts.append((name, n > 0, n, None if n > 0 else "returned no rows"))
        except Exception as exc:  # a failed metric is recorded, not raised
            results[name] = None
            verdicts.append((name, False, None, _describe(exc)))

    def plausibility(check_name: str, source: str, check) -> None:
        df = results.get(source)
        if df is None:
            verdicts.append((check_name, False, None, f"{source} failed or was empty"))
            return
        try:
            row = check(df).first()
            verdicts.append((check_name, bool(row["passed"]), None,
                             None if row["passed"] else f"{check_name} failed: {row.asDict()}"))
        except Exception as exc:  # a failed check is recorded, not raised
            verdicts.append((check_name, False, None, _describe(exc)))

    plausibility("revenue_positive", "monthly_revenue", check_revenue_positive)
    plausibility("funnel_monotonic", "funnel_stages", check_funnel_monotonic)
    plausibility("repeat_rate_in_range", "repeat_customer_rate", check_repeat_rate)
    for df in cached:
        df.unpersist()
    return spark.createDataFrame(verdicts, VERDICT_SCHEMA)
