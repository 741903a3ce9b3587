"""The whole chain as one resumable job, and profiling of a catalog namespace.

``full_refresh`` runs, in order: land the raw tables, profile them, clean,
load the star schema, publish the dashboard views and verify the metrics.
Every stage writes through the versioned table store and records its
completion in ``<root>/_progress``; rerunning with the same root skips the
stages already done, so a refresh that stopped part-way resumes where it
stopped.  Each stage is also safe to repeat, because landing and cleaning
replace their tables and the star load is an idempotent upsert.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.operators import constraints as C
from marketlake.operators.profile import profile_nulls, profile_summary
from marketlake.plans import load, star as S, verify, views
from marketlake.plans.catalog import create_tables
from marketlake.plans.incremental import released_star
from marketlake.schemas import STAR_TABLES
from marketlake.sources.api_feed import feed_products
from marketlake.sources.raw import RAW_TABLES, RawTables, raw_path
from marketlake.sources.tablestore import TableStore

RAW_NAMESPACE = "raw"
STAGES = ("land", "profile", "clean", "load_star", "publish_views", "verify")
CLEANED_TABLES = ("dim_date", "customers", "products", "sellers", "orders", "order_items",
                  "payments")


def register_raw_namespace(spark: SparkSession, data_dir: str,
                           namespace: str = RAW_NAMESPACE, tables=RAW_TABLES) -> None:
    """Register the raw Parquet datasets of ``data_dir`` as catalog tables of ``namespace``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    for t in tables:
        ident = f"`{namespace}`.`{t}`"
        path = raw_path(data_dir, t)
        if spark.catalog.tableExists(f"{namespace}.{t}"):
            spark.sql(f"ALTER TABLE {ident} SET LOCATION '{path}'")
            spark.sql(f"REFRESH TABLE {ident}")
        else:
            spark.sql(f"CREATE TABLE {ident} USING parquet LOCATION '{path}'")


def namespace_tables(spark: SparkSession, namespace: str) -> list[str]:
    """Catalog tables of a namespace in name order; temporary views are left out."""
    return sorted(t.name for t in spark.catalog.listTables(namespace) if not t.isTemporary)


def profile_namespace(spark: SparkSession, namespace: str = RAW_NAMESPACE) -> DataFrame:
    """One profile row per table of the namespace, ordered by table name.

    Columns: table_name, n_rows, n_cols, n_duplicate_rows, n_null_columns.  An
    empty namespace gives no rows.
    """
    names = namespace_tables(spark, namespace)
    schema = T.StructType([
        T.StructField("table_name", T.StringType()), T.StructField("n_rows", T.LongType()),
        T.StructField("n_cols", T.IntegerType()), T.StructField("n_duplicate_rows", T.LongType()),
        T.StructField("n_null_columns", T.IntegerType())])
    if not names:
        return spark.createDataFrame([], schema)
    parts = [profile_summary(spark.table(f"`{namespace}`.`{n}`"), n) for n in names]
    return C.union_all(parts).orderBy("table_name")


def null_report(spark: SparkSession, namespace: str = RAW_NAMESPACE) -> DataFrame:
    """profile_nulls of every table of the namespace, stacked."""
    names = namespace_tables(spark, namespace)
    return C.union_all(profile_nulls(spark.table(f"`{namespace}`.`{n}`"), n) for n in names)


def write_quality_report(spark: SparkSession, namespace: str, quality: TableStore) -> DataFrame:
    """Publish the profile of every table of a namespace and the null report of every column; returns the former."""
    quality.publish("raw_profile", profile_namespace(spark, namespace))
    quality.publish("raw_null_report", null_report(spark, namespace))
    return quality.read("raw_profile")


class _Progress:
    """Which stages one run has finished; another run starts from nothing."""

    def __init__(self, store: TableStore, run_id: str):
        self.store, self.run_id = store, run_id

    def done(self, stage: str) -> bool:
        return self.store.exists(f"{self.run_id}_{stage}")

    def mark(self, stage: str, n_rows: int) -> None:
        df = self.store.spark.createDataFrame([(stage, n_rows)], "stage string, n_rows long")
        self.store.publish(f"{self.run_id}_{stage}", df)

    def rows(self, stage: str) -> int | None:
        if not self.done(stage):
            return None
        return self.store.read(f"{self.run_id}_{stage}").first()["n_rows"]


def full_refresh(spark: SparkSession, data_dir: str, root: str, run_id: str | None = None,
                 raw_namespace: str = RAW_NAMESPACE, star_namespace: str = load.STAR_NAMESPACE) -> DataFrame:
    """Land, profile, clean, load the star, publish views and verify; resumable.

    ``data_dir`` holds the raw sources as ``<table>.parquet``; everything the
    run publishes lives under ``root``.  A run that stopped goes on where it was when
    it is started again with its ``run_id``; any other run does all the work.  The catalog
    names of raw tables, star tables and dashboard views follow the latest refresh of their
    namespaces, so refreshes that run side by side need namespaces of their own.  Returns one row per stage (stage,
    status, n_rows) followed by the verification verdicts as stages named
    'verify:<check>'.
    """
    raw_store = TableStore(spark, f"{root}/raw", namespace=raw_namespace)
    quality = TableStore(spark, f"{root}/quality")
    clean_store = TableStore(spark, f"{root}/clean")
    star_store = TableStore(spark, f"{root}/star")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{star_namespace}`")
    progress = _Progress(TableStore(spark, f"{root}/_progress"), run_id or uuid.uuid4().hex)
    report: list[tuple] = []

    def run(stage: str, body) -> None:
        if progress.done(stage):
            report.append((stage, "already done", progress.rows(stage)))
            return
        n = body()
        progress.mark(stage, n)
        report.append((stage, "done", n))

    def land() -> int:
        source = RawTables(spark, data_dir)
        total = 0
        for t in RAW_TABLES:
            if t == "api_product_feed":
                continue
            total += spark.read.parquet(raw_store.publish(t, source[t])).count()
        feed = source["api_product_feed"]
        raw_store.publish("api_product_feed", feed)
        total += spark.read.parquet(raw_store.publish("raw_api_products",
                                                      feed_products(feed))).count()
        return total

    def profile() -> int:
        raw_store.register_all(RAW_TABLES + ("raw_api_products",))
        return write_quality_report(spark, raw_namespace, quality).count()

    def raw_from_store() -> dict[str, DataFrame]:
        return {t: raw_store.read(t) for t in RAW_TABLES}

    def clean() -> int:
        cleaned = S.clean_all(raw_from_store())
        for name in CLEANED_TABLES:
            clean_store.publish(name, getattr(cleaned, name))
        return sum(clean_store.read(n).count() for n in CLEANED_TABLES)

    def cleaned_from_store() -> S.Cleaned:
        return S.Cleaned(**{n: clean_store.read(n) for n in CLEANED_TABLES})

    def load_star() -> int:
        create_tables(star_store)
        counts = load.star_load(spark, star_store, cleaned_from_store())
        star_store.release(STAR_TABLES, star_namespace)
        return counts.agg(F.sum("n_rows")).first()[0]

    def publish_views() -> int:
        views.publish_dashboard(spark, star_namespace)
        return len(views.VIEW_NAMES)

    verdicts: list[tuple] = []

    def verify_stage() -> int:
        result = verify.verify_metrics(spark, released_star(star_store))
        quality.publish("verification", result)
        return quality.read("verification").filter(~F.col("passed")).count()

    run("land", land)
    run("profile", profile)
    run("clean", clean)
    run("load_star", load_star)
    run("publish_views", publish_views)
    run("verify", verify_stage)
    for r in quality.read("verification").collect():
        verdicts.append((f"verify:{r['check_name']}", "passed" if r["passed"] else "failed", r["n"]))
    schema = "stage string, status string, n_rows long"
    return spark.createDataFrame(report + verdicts, schema)
