"""Reading the landed raw tables.

Raw tables are Parquet datasets named after the table under one folder.
Reads are lazy; filters and projections in later plans reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "api_product_feed", "raw_category_translation", "raw_customers", "raw_geolocation",
    "raw_order_items", "raw_order_payments", "raw_order_reviews", "raw_orders", "raw_products",
    "raw_sellers",
)


def raw_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One raw table from a folder of ``<table>.parquet`` datasets."""
    return spark.read.parquet(raw_path(data_dir, table))


class RawTables:
    """Lazy accessor for the raw tables of one folder: ``raw["raw_orders"]``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._cache:
            self._cache[table] = read_raw(self.spark, self.data_dir, table)
        return self._cache[table]

    def register(self, tables=RAW_TABLES) -> None:
        """Expose the raw tables to SQL as temporary views under their names."""
        for t in tables:
            self[t].createOrReplaceTempView(t)
