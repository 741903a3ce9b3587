"""The whole star kept current from raw rows of every table as they arrive.

Each raw table is read as its own file stream, and a micro-batch only writes down the rows it brings.
:func:`settle` then takes the latest row of each key, decides which rows have everything they refer to,
and publishes those as a new release of the star.  The others wait: they are kept with the arrived rows
and looked at again at the next settling.  As only the highest ``_ingest_seq`` of a key counts, batches
may come in any size and order, and one that is replayed after a stop changes nothing.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions import parse_timestamp
from marketlake.operators.constraints import union_all
from marketlake.operators.dedupe import keep_last
from marketlake.plans.incremental import SOURCES
from marketlake.plans.star import clean_all
from marketlake.schemas import RAW_SCHEMAS, STAR_KEYS, STAR_TABLES
from marketlake.sources.tablestore import TableStore
from marketlake.streaming.orders import changes_folder

#: The raw table behind each star table and the star tables that its rows refer to, parents first.
STREAMED = {
    "dim_customers": ("raw_customers", {}),
    "dim_products": ("raw_products", {}),
    "dim_sellers": ("raw_sellers", {}),
    "fact_orders": ("raw_orders", {"customer_id": "dim_customers"}),
    "fact_order_items": ("raw_order_items", {"order_id": "fact_orders", "product_id": "dim_products", "seller_id": "dim_sellers"}),
    "fact_payments": ("raw_order_payments", {"order_id": "fact_orders"}),
}


def _arrived(table: str) -> str:
    return f"arrived/{table}"


def write_down(store: TableStore, table: str, batch: DataFrame, batch_id: int) -> None:
    """Keep the rows of one micro-batch, the latest of each key."""
    store.publish(f"{changes_folder(store, _arrived(table))}/batch-{batch_id:012d}", keep_last(batch, STAR_KEYS[table]))


def latest_rows(store: TableStore, table: str) -> DataFrame:
    """The raw row that counts for each key of a star table, among all that arrived."""
    schema, folder = RAW_SCHEMAS[STREAMED[table][0]], changes_folder(store, _arrived(table))
    parts = [store.read(f"{folder}/{batch}", schema) for batch in store.tables(folder)]
    return keep_last(union_all([store.read(_arrived(table), schema), *parts]), STAR_KEYS[table])


def settle(store: TableStore, geolocation: DataFrame, translation: DataFrame) -> None:
    """Publish every arrived row whose references are published, and release the star.

    Orders without a readable purchase time wait for a correction, and so do rows that lack part of their
    key.  The arrived rows are folded into one table each, with ``ready`` for the published ones.
    """
    ready: dict[str, DataFrame] = {}
    for table, (raw_table, parents) in STREAMED.items():
        rows = latest_rows(store, table)
        complete = [F.col(k).isNotNull() for k in STAR_KEYS[table]]
        if table == "fact_orders":
            complete.append(parse_timestamp("order_purchase_timestamp").isNotNull())
        for column, parent in parents.items():
            found = F.lit(True).alias(f"_{column}")
            rows = rows.join(ready[parent].select(column, found), column, "left")
            complete.append(F.col(f"_{column}").isNotNull())
        all_there = complete[0]
        for condition in complete[1:]:
            all_there = all_there & condition
        columns = RAW_SCHEMAS[raw_table].fieldNames()
        store.publish(_arrived(table), rows.select(*columns, all_there.alias("ready")))
        ready[table] = store.read(_arrived(table)).where("ready").select(*columns)
    cleaned = clean_all({"raw_geolocation": geolocation, "raw_category_translation": translation,
                         **{STREAMED[t][0]: rows for t, rows in ready.items()}})
    for table in STAR_TABLES:
        source, conform = SOURCES[table]
        store.publish(table, conform(getattr(cleaned, source)))
    store.release(STAR_TABLES)


def run_star_stream(spark: SparkSession, source: str, store: TableStore, checkpoint: str, geolocation: DataFrame,
                    translation: DataFrame, max_files_per_trigger: int = 1000) -> None:
    """Take in the raw files that arrived under ``source`` since the last run, and settle.

    ``source`` holds a folder per raw table with a folder per arrival in it; all six must exist.  A run
    that stopped goes on when started again with the same ``store`` and ``checkpoint``.
    """
    queries = []
    for table, (raw_table, _) in STREAMED.items():
        rows = spark.readStream.schema(RAW_SCHEMAS[raw_table]).option("maxFilesPerTrigger", str(max_files_per_trigger)).parquet(
            f"{source}/{raw_table}/*")
        queries.append(rows.writeStream.foreachBatch(partial(write_down, store, table)).option(
            "checkpointLocation", f"{checkpoint}/{raw_table}").trigger(availableNow=True).start())
    for query in queries:
        query.awaitTermination()
    settle(store, geolocation, translation)


def arrivals_report(store: TableStore) -> DataFrame:
    """One row per key that arrived: table_name, key_value (parts joined by '|'), ingest_seq and status,
    which is 'published' or 'waiting' as of the last settling."""
    schema = T.StructType([T.StructField("_ingest_seq", T.LongType()), T.StructField("ready", T.BooleanType())])
    parts = []
    for table, (raw_table, _) in STREAMED.items():
        keys = [RAW_SCHEMAS[raw_table][k] for k in STAR_KEYS[table]]
        rows = store.read(_arrived(table), T.StructType([*keys, *schema]))
        parts.append(rows.select(
            F.lit(table).alias("table_name"), F.concat_ws("|", *[F.col(k.name).cast("string") for k in keys]).alias("key_value"),
            F.col("_ingest_seq").alias("ingest_seq"), F.when(F.col("ready"), "published").otherwise("waiting").alias("status")))
    return union_all(parts)
