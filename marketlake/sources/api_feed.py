"""Product catalogue API responses to a flat raw table.

The feed holds one row per fetched response (``fetched_at``, ``request_url``,
``http_status``, ``body``).  Successful bodies are JSON arrays of product
objects; they are parsed on the executors with ``from_json`` against a fixed
schema, exploded to one row per product, and nested objects are flattened
into dotted column names (``rating.rate``, ``rating.count``) while lists stay
whole.  Error responses and bodies that do not parse are counted, never
silently dropped, and every landed batch is stamped with one UTC
``_ingested_at``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRODUCT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("description", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("image", T.StringType()),
    T.StructField("rating", T.StructType([
        T.StructField("rate", T.DoubleType()), T.StructField("count", T.LongType())])),
    T.StructField("tags", T.ArrayType(T.StringType())),
])


def flatten(df: DataFrame, sep: str = ".") -> DataFrame:
    """Struct leaves become top-level columns named by their dotted path; arrays stay whole."""
    def leaves(prefix: str, col: Column, dtype: T.DataType) -> list[Column]:
        if isinstance(dtype, T.StructType):
            out = []
            for f in dtype.fields:
                out += leaves(f"{prefix}{sep}{f.name}", col.getField(f.name), f.dataType)
            return out
        return [col.alias(prefix)]

    cols = []
    for f in df.schema.fields:
        cols += leaves(f.name, F.col(f"`{f.name}`"), f.dataType)
    return df.select(*cols)


def parse_responses(feed: DataFrame, schema: T.StructType | str = PRODUCT_SCHEMA) -> DataFrame:
    """Per response: the parsed product array, or null for an error or an unparseable body."""
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    parsed = F.from_json("body", T.ArrayType(schema), {"mode": "PERMISSIVE"})
    ok = F.col("http_status") == 200
    return feed.select("fetched_at", "request_url", "http_status",
                       F.when(ok, parsed).alias("products"),
                       (ok & parsed.isNull()).alias("unparseable"))


def feed_products(feed: DataFrame, ingested_at: Column | None = None,
                  schema: T.StructType = PRODUCT_SCHEMA) -> DataFrame:
    """One flat row per product object of every successful response, stamped ``_ingested_at``."""
    stamp = ingested_at if ingested_at is not None else F.current_timestamp()
    products = (parse_responses(feed, schema)
                .select("request_url", "fetched_at", F.explode("products").alias("p"))
                .select("p.*", "request_url", "fetched_at"))
    return flatten(products).withColumn("_ingested_at", stamp)


def feed_report(feed: DataFrame) -> DataFrame:
    """Responses per outcome: ok, http_error or unparseable, with product counts."""
    r = parse_responses(feed)
    outcome = (F.when(F.col("http_status") != 200, F.lit("http_error"))
               .when(F.col("unparseable"), F.lit("unparseable")).otherwise(F.lit("ok")))
    return (r.groupBy(outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("n_responses"),
                 F.coalesce(F.sum(F.size("products")), F.lit(0)).alias("n_products"))
            .orderBy("outcome"))
