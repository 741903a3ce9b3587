"""Continuous upsert of arriving raw order rows into the orders fact.

Raw order files arriving in a folder are read as a file stream.  Each
micro-batch is parsed like the cleaning job, keyed to its purchase day like
the orders load, and written as a small table of changes, so a batch costs what
it holds and not what the orders fact holds.  Readers merge the changes into the
table: per ``order_id`` the row with the highest ``_ingest_seq`` counts.  That
makes the result independent of batches and order, and a batch replayed after a
restart or an older snapshot that comes late changes nothing.  Once in a while
the changes are folded into the table.

Progress lives in the stream checkpoint.  A batch with an order that lacks a
purchase time raises before anything is published and is retried on restart.

The table keeps ``_ingest_seq`` to compare arrivals; :func:`read_orders_fact`
returns the published columns only.  Rows that a batch load wrote without it
give way to streamed ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketlake.operators.constraints import union_all
from marketlake.operators.dedupe import keep_last
from marketlake.plans.cleaning import parse_order_timestamps
from marketlake.plans.star import stage_fact_orders
from marketlake.schemas import RAW_SCHEMAS, STAR_SCHEMAS
from marketlake.sources.tablestore import TableStore, ValidationError

#: Batches whose changes are read one by one before they are folded into the table.
FOLD_AFTER = 50
APPLIED_SCHEMA = T.StructType(STAR_SCHEMAS["fact_orders"].fields
                              + [T.StructField("_ingest_seq", T.LongType())])


def stage_order_rows(rows: DataFrame) -> DataFrame:
    """Raw order rows parsed and keyed to their purchase day, arrival order kept."""
    return stage_fact_orders(parse_order_timestamps(rows), keep=("_ingest_seq",))


def changes_folder(store: TableStore, table: str) -> str:
    """The folder of changes made since the table's published version."""
    base = store.current_path(table)
    return f"{table}-changes/after-{base.rsplit('/', 1)[-1] if base else 'nothing'}"


def merged_orders(store: TableStore, table: str) -> DataFrame:
    """The orders table with all changes applied."""
    folder = changes_folder(store, table)
    parts = [store.read(f"{folder}/{batch}", APPLIED_SCHEMA) for batch in store.tables(folder)]
    return keep_last(union_all([store.read(table, APPLIED_SCHEMA), *parts]), ["order_id"])


def apply_order_batch(store: TableStore, table: str, batch: DataFrame, batch_id: int, fold_after: int = FOLD_AFTER) -> None:
    """Publish one micro-batch as changes to the orders table, and fold changes in when there are many."""
    parsed = parse_order_timestamps(batch)
    bad = parsed.agg(F.count_if(F.col("order_purchase_timestamp").isNull()).alias("purchase"),
                     F.count_if(F.col("order_id").isNull()).alias("key")).first()
    if bad["purchase"] or bad["key"]:
        raise ValidationError(table, [f"{bad['purchase']} order rows lack a purchase time and {bad['key']} an order_id; "
                                      "the micro-batch was not applied"])
    folder = changes_folder(store, table)
    store.publish(f"{folder}/batch-{batch_id:012d}", keep_last(stage_fact_orders(parsed, keep=("_ingest_seq",)), ["order_id"]))
    if len(store.tables(folder)) >= fold_after:
        store.publish(table, merged_orders(store, table))


def start_orders_stream(spark: SparkSession, source_path: str, store: TableStore,
                        checkpoint: str, table: str = "fact_orders",
                        max_files_per_trigger: int | None = None,
                        available_now: bool = True, fold_after: int = FOLD_AFTER) -> StreamingQuery:
    """Start the upsert stream over the raw order files at ``source_path``.

    With ``available_now`` the query processes what has arrived and stops;
    rerunning it with the same ``checkpoint`` resumes with the files that
    arrived since.  ``fold_after`` is the number of batches whose changes are
    folded into the table together.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS["raw_orders"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    rows = reader.parquet(source_path)
    writer = (rows.writeStream
              .foreachBatch(lambda df, batch_id: apply_order_batch(store, table, df, batch_id, fold_after))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def read_orders_fact(store: TableStore, table: str = "fact_orders") -> DataFrame:
    """The applied orders with the published fact_orders columns."""
    return merged_orders(store, table).select(*STAR_SCHEMAS["fact_orders"].fieldNames())
