"""Price history of catalogue products from API responses as they arrive.

The stream appends every price quote to a Parquet folder whose log names the files
of each finished batch, so a restart neither loses nor repeats a response.  The
history is worked out from the quotes when it is read: a late response then
splits or extends a price's run just as if it had come in time, whatever the
batches were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlake.functions import strict_cents
from marketlake.sources.api_feed import parse_responses
from marketlake.sources.csv import path_exists

FEED_SCHEMA = "fetched_at timestamp, request_url string, http_status bigint, body string"
QUOTE_SCHEMA = "product_id bigint, fetched_at timestamp, price decimal(12,2)"


def price_quotes(feed: DataFrame) -> DataFrame:
    """``product_id, fetched_at, price``: every priced product of the responses that are whole JSON arrays."""
    body = F.trim(F.regexp_replace("body", r"^[\t\r\n ]+|[\t\r\n ]+$", ""))
    arrays = feed.where((F.col("http_status") == 200) & body.startswith("[") & body.endswith("]"))
    quotes = parse_responses(arrays, "id bigint, price double").select("fetched_at", F.explode("products").alias("p"))
    return quotes.where("p.id IS NOT NULL AND p.price IS NOT NULL").select(
        F.col("p.id").alias("product_id"), "fetched_at", strict_cents("p.price", "price").alias("price"))


def start_price_stream(spark: SparkSession, source_path: str, quotes_path: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append the quotes of all responses that have arrived under ``source_path``, then stop.

    Started again with the same ``checkpoint``, it goes on with what has arrived since.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return (price_quotes(reader.parquet(source_path)).writeStream.format("parquet").option("path", quotes_path)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_quotes(spark: SparkSession, quotes_path: str) -> DataFrame:
    """The quotes appended so far; none before the first batch."""
    if not path_exists(spark, quotes_path):
        return spark.createDataFrame([], QUOTE_SCHEMA)
    return spark.read.schema(QUOTE_SCHEMA).parquet(quotes_path)


def _runs(rows: DataFrame, *within: str) -> DataFrame:
    """Number the runs of equal prices in order of time within each group, as ``run``."""
    order = Window.partitionBy(*within).orderBy("valid_from")
    begins: Column = ~F.col("price").eqNullSafe(F.lag("price").over(order))
    return rows.withColumn("_begins", begins.cast("bigint")).withColumn("run", F.sum("_begins").over(order)).drop("_begins")


def price_history(quotes: DataFrame) -> DataFrame:
    """One row per product and unbroken run of equal prices: product_id, price, valid_from, valid_to, n_quotes.

    Of several prices at one instant the lowest counts, once.  ``valid_to`` is the start of the product's
    next run, null for its last.  Runs are found within each month first and joined across months
    afterwards, so the quotes of a product that is in every response are shared out between tasks.
    """
    instants = quotes.groupBy("product_id", F.col("fetched_at").alias("valid_from")).agg(F.min("price").alias("price"))
    in_month = _runs(instants.withColumn("month", F.trunc("valid_from", "month")), "product_id", "month").groupBy(
        "product_id", "month", "run").agg(F.min("valid_from").alias("valid_from"), F.min("price").alias("price"), F.count("*").alias("n"))
    whole = _runs(in_month.drop("month", "run"), "product_id").groupBy("product_id", "run").agg(
        F.min("price").alias("price"), F.min("valid_from").alias("valid_from"), F.sum("n").alias("n_quotes"))
    following = F.lead("valid_from").over(Window.partitionBy("product_id").orderBy("valid_from"))
    return whole.select("product_id", "price", "valid_from", following.alias("valid_to"), "n_quotes")
