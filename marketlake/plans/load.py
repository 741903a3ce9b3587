"""Validated, repeatable upserts of the star schema.

Each table is loaded in four steps:

1. check the cleaned input against the declared bounds (lengths, integer
   ranges, money precision) and, for orders, that every purchase time exists;
2. conform it to the star types;
3. merge it into the published table by key (new keys inserted, existing keys
   overwritten by the input row, nothing deleted) and write the result as a
   new version;
4. validate the written version (keys, required values, unique dates,
   references to parents already loaded) and only then publish it.

A rejected table raises :class:`ValidationError` and its earlier version stays
readable.  Loading the same input twice publishes equal tables, so a load that
stopped part-way is simply rerun.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators import constraints as C
from marketlake.operators.upsert import upsert
from marketlake.plans import star as S
from marketlake.plans.verify import bounds_inputs
from marketlake.schemas import (
    STAR_BOUNDS, STAR_KEYS, STAR_REFERENCES, STAR_REQUIRED, STAR_SCHEMAS, STAR_TABLES,
)
from marketlake.sources.tablestore import TableStore, ValidationError

STAR_NAMESPACE = "star"


def read_star(store: TableStore) -> S.Star:
    """The published star tables of a store (empty frames for unpublished ones)."""
    return S.Star(**{name: store.read(name, STAR_SCHEMAS[name]) for name in STAR_TABLES})


def validate_table(store: TableStore, table: str, written: DataFrame) -> list[str]:
    """Key, required-value, unique-date and reference violations of a written version.

    All checks are branches of one job.
    """
    keys = list(STAR_KEYS[table])

    def check(counted: DataFrame, text: Column, n: str) -> DataFrame:
        return counted.select(text.alias("problem"), F.col(n).cast("long").alias("n"))

    repeated = C.primary_key_violations(written, table, keys).agg(F.count("*").alias("n"), F.coalesce(F.sum("n_rows"), F.lit(0)).alias("rows"))
    checks = [
        check(repeated, F.format_string(f"repeated or null keys {keys} (%d rows)", "rows"), "n"),
        check(C.null_counts(written, table, STAR_REQUIRED[table]),
              F.concat(F.lit("nulls in required column "), "column_name"), "null_count")]
    if table == "dim_date":
        checks.append(check(C.repeated_values(written, "date"), F.lit("calendar dates appear more than once"), "n_repeated"))
    for child, col, parent, pcol in STAR_REFERENCES:
        if child == table:
            parent_df = store.read(parent, STAR_SCHEMAS[parent])
            checks.append(check(C.reference_violations(written, col, parent_df, pcol, f"{child}.{col}"),
                                F.lit(f"values of {child}.{col} match no {parent}.{pcol}"), "n_violations"))
    return [f"{r['n']} {r['problem']}" for r in C.union_all(checks).where("n > 0").collect()]


def check_input_bounds(table: str, cleaned_input: DataFrame) -> None:
    """Reject an input holding values that would not fit the star types."""
    if table not in STAR_BOUNDS:
        return
    bad = (C.bound_violations(cleaned_input, table, STAR_BOUNDS[table])
           .filter("n_violations > 0").collect())
    if bad:
        raise ValidationError(table, [f"{r['n_violations']} values of {r['column_name']} "
                                      f"exceed the declared bounds" for r in bad])


def check_purchase_times(orders: DataFrame) -> None:
    """Fail, with the count, when any cleaned order lacks a purchase time."""
    missing = orders.filter(F.col("order_purchase_timestamp").isNull()).count()
    if missing:
        raise ValidationError("fact_orders", [f"{missing} orders lack a purchase time"])


def load_table(store: TableStore, table: str, conformed: DataFrame) -> DataFrame:
    """Merge conformed rows into a star table, validate, publish; returns the published table."""
    target = store.read(table, STAR_SCHEMAS[table])
    merged = upsert(target, conformed.select(*STAR_SCHEMAS[table].fieldNames()), STAR_KEYS[table])
    store.publish(table, merged, validate=lambda w: validate_table(store, table, w))
    return store.read(table, STAR_SCHEMAS[table])


def load_dim_date(store: TableStore, dim_date: DataFrame) -> DataFrame:
    return load_table(store, "dim_date", S.conform_dim_date(dim_date))


def load_dim_customers(store: TableStore, customers: DataFrame) -> DataFrame:
    check_input_bounds("dim_customers", customers)
    return load_table(store, "dim_customers", S.conform_dim_customers(customers))


def load_dim_products(store: TableStore, products: DataFrame) -> DataFrame:
    check_input_bounds("dim_products", products)
    return load_table(store, "dim_products", S.conform_dim_products(products))


def load_dim_sellers(store: TableStore, sellers: DataFrame) -> DataFrame:
    check_input_bounds("dim_sellers", sellers)
    return load_table(store, "dim_sellers", S.conform_dim_sellers(sellers))


def load_fact_orders(store: TableStore, orders: DataFrame) -> DataFrame:
    check_purchase_times(orders)
    staged = S.stage_fact_orders(orders)
    check_input_bounds("fact_orders", staged)
    return load_table(store, "fact_orders", staged)


def load_fact_order_items(store: TableStore, items: DataFrame) -> DataFrame:
    check_input_bounds("fact_order_items", items)
    return load_table(store, "fact_order_items", S.conform_fact_order_items(items))


def load_fact_payments(store: TableStore, payments: DataFrame) -> DataFrame:
    check_input_bounds("fact_payments", payments)
    return load_table(store, "fact_payments", S.conform_fact_payments(payments))


def star_load(spark: SparkSession, store: TableStore, cleaned: S.Cleaned) -> DataFrame:
    """Load the seven star tables in dependency order; one row per table with its rows.

    Calendar and dimensions first, then orders, then items and payments, each
    validated against the parents already loaded.  A rejected table stops the
    load with its violations; tables published before it stay published.
    """
    steps = [
        ("dim_date", lambda: load_dim_date(store, cleaned.dim_date)),
        ("dim_customers", lambda: load_dim_customers(store, cleaned.customers)),
        ("dim_products", lambda: load_dim_products(store, cleaned.products)),
        ("dim_sellers", lambda: load_dim_sellers(store, cleaned.sellers)),
        ("fact_orders", lambda: load_fact_orders(store, cleaned.orders)),
        ("fact_order_items", lambda: load_fact_order_items(store, cleaned.order_items)),
        ("fact_payments", lambda: load_fact_payments(store, cleaned.payments)),
    ]
    for _, step in steps:
        step()
    return table_counts(spark, store)


def table_counts(spark: SparkSession, store: TableStore) -> DataFrame:
    """Rows of each published star table, as one small DataFrame."""
    parts = [store.read(t, STAR_SCHEMAS[t]).agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
             .select(F.lit(t).alias("table_name"), "n_rows") for t in STAR_TABLES]
    return C.union_all(parts)


def load_idempotence(spark: SparkSession, root: str, cleaned: S.Cleaned) -> DataFrame:
    """Load onto empty targets, load again from the same inputs, compare each table.

    ``identical`` compares the two versions as multisets of rows with a
    symmetric ``exceptAll``, distributed like any other set operation.
    """
    store = TableStore(spark, root)
    star_load(spark, store, cleaned)
    first = {t: store.current_path(t) for t in STAR_TABLES}
    star_load(spark, store, cleaned)
    second = {t: store.current_path(t) for t in STAR_TABLES}
    parts = []
    for t in STAR_TABLES:
        a = spark.read.schema(STAR_SCHEMAS[t]).parquet(first[t])
        b = spark.read.schema(STAR_SCHEMAS[t]).parquet(second[t])
        diff = a.exceptAll(b).unionByName(b.exceptAll(a))
        counts = (a.agg(F.count(F.lit(1)).alias("rows_first"))
                  .unionByName(b.agg(F.count(F.lit(1)).alias("rows_second")),
                               allowMissingColumns=True)
                  .unionByName(diff.agg(F.count(F.lit(1)).alias("n_diff")),
                               allowMissingColumns=True))
        parts.append(counts.agg(F.max("rows_first").cast("long").alias("rows_first"),
                                F.max("rows_second").cast("long").alias("rows_second"),
                                F.max("n_diff").alias("n_diff"))
                     .select(F.lit(t).alias("table_name"), "rows_first", "rows_second",
                             ((F.col("n_diff") == 0) & (F.col("rows_first") == F.col("rows_second")))
                             .alias("identical")))
    return C.union_all(parts)


def upsert_orders(store: TableStore, table: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of parsed order rows into an orders table by order_id.

    The batch's row with the highest ``_ingest_seq`` wins per key, incoming
    nulls included; keys only in the table keep their row.  The merged rows
    are written as a new version and published after a key check.
    """
    target = store.read(table)
    merged = upsert(target, batch, ["order_id"], order_col="_ingest_seq")

    def validate(written: DataFrame) -> list[str]:
        n = C.primary_key_violations(written, table, ["order_id"]).count()
        return [f"{n} repeated or null order_id values"] if n else []

    store.publish(table, merged, validate=validate)
    return store.read(table)


__all__ = [
    "ValidationError", "bounds_inputs", "load_dim_customers", "load_dim_date", "load_dim_products",
    "load_dim_sellers", "load_fact_order_items", "load_fact_orders", "load_fact_payments",
    "load_idempotence", "read_star", "star_load", "table_counts", "upsert_orders",
]
