"""Star schema: conformed dimension and fact frames.

Each ``conform_*`` converts a cleaned table to the declared star types the way
a database insert would: NaN to null, whole numbers rounded halves away from
zero, money rounded to cents from the double's shortest decimal form, states
right-padded to two characters.  A value that does not fit its type fails the
job rather than being truncated or nulled; the loader checks bounds first so
that a bad table is rejected with a report instead.

:func:`build_star` gives the seven star tables as lazy frames from the raw
tables: exactly what a load onto empty targets publishes.  Metrics take a
:class:`Star`, so they run unchanged on published tables
(:func:`marketlake.plans.load.read_star`) or on this lazy build.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions import date_key, nan_to_null_column, strict_cents, strict_whole
from marketlake.plans import cleaning
from marketlake.schemas import STAR_SCHEMAS


class _Tables:
    """A fixed set of named tables, each given as a frame or as a function making
    it; a function runs on first use only, so a job builds just what it reads."""

    NAMES: tuple[str, ...] = ()

    def __init__(self, **tables: DataFrame | Callable[[], DataFrame]):
        missing = set(self.NAMES) - set(tables)
        if missing:
            raise TypeError(f"missing tables: {sorted(missing)}")
        self._sources = tables
        self._frames: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in self.NAMES:
            raise AttributeError(name)
        if name not in self._frames:
            source = self._sources[name]
            self._frames[name] = source if isinstance(source, DataFrame) else source()
        return self._frames[name]

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in self.NAMES}


Tables = TypeVar("Tables", bound=_Tables)


class Star(_Tables):
    """The seven star tables: dim_date, dim_customers, dim_products, dim_sellers,
    fact_orders, fact_order_items and fact_payments."""

    NAMES = tuple(STAR_SCHEMAS)

    def register(self) -> None:
        """Expose the seven tables to SQL as temporary views under their names."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)


def _pad_state(c: str) -> F.Column:
    s = F.col(c)
    return F.when(F.char_length(s) < 2, F.rpad(s, 2, " ")).otherwise(s)


def conform_dim_date(dim_date: DataFrame) -> DataFrame:
    return dim_date.select(*[F.col(f.name).cast(f.dataType) for f in STAR_SCHEMAS["dim_date"]])


def conform_dim_customers(customers: DataFrame) -> DataFrame:
    """Cleaned customers to star types: int zip, padded state, NaN coordinates as null."""
    return customers.select(
        "customer_id", "customer_unique_id",
        strict_whole("zip_code_prefix", "int", "zip_code_prefix").alias("zip_code_prefix"),
        "city", _pad_state("state").alias("state"),
        nan_to_null_column("latitude").alias("latitude"),
        nan_to_null_column("longitude").alias("longitude"))


def conform_dim_products(products: DataFrame) -> DataFrame:
    """Cleaned products to star types: measures rounded to smallint or int."""
    small = ("product_name_length", "product_photos_qty")
    cols = [F.col("product_id"), F.col("product_category_name"),
            F.col("product_category_name_english")]
    for f in STAR_SCHEMAS["dim_products"].fields[3:]:
        dtype = "smallint" if f.name in small else "int"
        cols.append(strict_whole(nan_to_null_column(f.name), dtype, f.name).alias(f.name))
    return products.select(*cols)


def conform_dim_sellers(sellers: DataFrame) -> DataFrame:
    return sellers.select(
        "seller_id", strict_whole("zip_code_prefix", "int", "zip_code_prefix").alias("zip_code_prefix"),
        "city", _pad_state("state").alias("state"))


def stage_fact_orders(orders: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Key each cleaned order to its purchase day and drop the purchase time.

    A null purchase time fails the job; loaders count such rows first and report
    them.  Columns named in ``keep`` are carried after the fact columns.
    """
    ts = F.col("order_purchase_timestamp")
    day = F.when(ts.isNull(), F.raise_error(F.concat(
        F.lit("order lacks a purchase time: "), F.col("order_id")))).otherwise(date_key(ts))
    return orders.select(
        "order_id", "customer_id", "order_status", day.cast("int").alias("order_purchase_date_id"),
        "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date",
        "order_estimated_delivery_date", *keep)


def conform_fact_order_items(items: DataFrame) -> DataFrame:
    """Staged items to star types: money at cents, item number as smallint."""
    return items.select(
        "order_id", strict_whole("order_item_id", "smallint", "order_item_id").alias("order_item_id"),
        "product_id", "seller_id", "shipping_limit_date",
        strict_cents(nan_to_null_column("price"), "price").alias("price"),
        strict_cents(nan_to_null_column("freight_value"), "freight_value").alias("freight_value"))


def conform_fact_payments(payments: DataFrame) -> DataFrame:
    """Staged payments to star types: smallint counters, money at cents."""
    return payments.select(
        "order_id",
        strict_whole("payment_sequential", "smallint", "payment_sequential")
        .alias("payment_sequential"),
        "payment_type",
        strict_whole("payment_installments", "smallint", "payment_installments")
        .alias("payment_installments"),
        strict_cents(nan_to_null_column("payment_value"), "payment_value").alias("payment_value"))


class Cleaned(_Tables):
    """The cleaned tables that feed the star load: dim_date, customers, products,
    sellers, orders, order_items and payments."""

    NAMES = ("dim_date", "customers", "products", "sellers", "orders", "order_items", "payments")


def clean_all(raw) -> Cleaned:
    """Every cleaning job as lazy frames; ``raw`` maps raw table names to DataFrames."""
    centroids: list[DataFrame] = []

    def geo() -> DataFrame:
        if not centroids:
            centroids.append(cleaning.geo_centroids(raw["raw_geolocation"]))
        return centroids[0]

    return Cleaned(
        dim_date=lambda: cleaning.build_dim_date(raw["raw_orders"]),
        customers=lambda: cleaning.clean_customers(raw["raw_customers"], geo()),
        products=lambda: cleaning.clean_products(raw["raw_products"],
                                                 raw["raw_category_translation"]),
        sellers=lambda: cleaning.clean_sellers(raw["raw_sellers"]),
        orders=lambda: cleaning.clean_orders(raw["raw_orders"]),
        order_items=lambda: cleaning.clean_order_items(raw["raw_order_items"]),
        payments=lambda: cleaning.clean_payments(raw["raw_order_payments"]),
    )


def staged(cleaned: Tables, folder: str) -> Tables:
    """Cleaned or star tables written once as Parquet under ``folder`` and read back.

    Each table is written on first use.  A load checks its input's bounds and
    then merges it; both passes read the staged files instead of repeating
    the cleaning shuffles, and the write cuts the lineage back to the raw
    tables, so a lost executor recomputes from the staged files.
    """
    root = folder.rstrip("/")

    def stage(name: str) -> Callable[[], DataFrame]:
        def make() -> DataFrame:
            df = getattr(cleaned, name)
            path = f"{root}/{name}"
            df.write.mode("errorifexists").parquet(path)
            return df.sparkSession.read.parquet(path)
        return make

    return type(cleaned)(**{name: stage(name) for name in cleaned.NAMES})


def conform_all(cleaned: Cleaned) -> Star:
    """The seven conformed star tables from the cleaned ones, each built on first use."""
    return Star(
        dim_date=lambda: conform_dim_date(cleaned.dim_date),
        dim_customers=lambda: conform_dim_customers(cleaned.customers),
        dim_products=lambda: conform_dim_products(cleaned.products),
        dim_sellers=lambda: conform_dim_sellers(cleaned.sellers),
        fact_orders=lambda: stage_fact_orders(cleaned.orders),
        fact_order_items=lambda: conform_fact_order_items(cleaned.order_items),
        fact_payments=lambda: conform_fact_payments(cleaned.payments),
    )


def build_star(raw) -> Star:
    """The star tables a load onto empty targets publishes, as lazy frames."""
    return conform_all(clean_all(raw))
