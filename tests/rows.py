"""Small raw tables built in the tests, with the landing's schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlake.schemas import RAW_SCHEMAS


def raw_tables(spark: SparkSession, **rows: list[tuple]) -> dict[str, DataFrame]:
    """Every raw table, empty unless rows are given as ``raw_orders=[(...), ...]``."""
    return {name: spark.createDataFrame(rows.get(name, []), schema)
            for name, schema in RAW_SCHEMAS.items()}


def order(order_id, customer_id, status, purchase, seq, approved=None, carrier=None,
          delivered=None, estimated="2023-01-20 00:00:00"):
    return (order_id, customer_id, status, purchase, approved, carrier, delivered, estimated, seq)


def item(order_id, n, price, freight, seq, product="p1", seller="s1",
         limit="2023-01-05 00:00:00"):
    return (order_id, n, product, seller, limit, price, freight, seq)


def customer(customer_id, person, seq, zip_code=1000, city="city", state="SP"):
    return (customer_id, person, zip_code, city, state, seq)


def product(product_id, category, seq, weight=100.0):
    return (product_id, category, 10.0, 100.0, 1.0, weight, 10.0, 10.0, 10.0, seq)


def payment(order_id, n, kind, installments, value, seq):
    return (order_id, n, kind, installments, value, seq)
