"""Merges, versioned publishing, star loads, CSV landing, the API feed and the
orders stream, on small rows built here."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.operators.upsert import insert_if_absent, upsert
from marketlake.plans import load, verify
from marketlake.plans.star import build_star, clean_all
from marketlake.schemas import RAW_SCHEMAS
from marketlake.session import new_work_dir
from marketlake.sources.api_feed import feed_products, feed_report
from marketlake.sources.csv import CSV_WRITE_OPTIONS, land_raw_tables, replace_table, scan_csv
from marketlake.sources.tablestore import TableStore, ValidationError
from marketlake.streaming.orders import read_orders_fact, start_orders_stream

from rows import customer, item, order, payment, raw_tables


def _store(spark, purpose="t"):
    return TableStore(spark, new_work_dir(spark, purpose))


def test_upsert_overwrites_whole_rows_and_keeps_the_rest(spark):
    target = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], "k string, v int, w string")
    source = spark.createDataFrame([("b", None, "late", 2), ("b", 9, "early", 1),
                                    ("c", 3, "z", 5)], "k string, v int, w string, seq long")
    merged = upsert(target, source, ["k"], order_col="seq")
    assert sorted(tuple(r) for r in merged.collect()) == [
        ("a", 1, "x"), ("b", None, "late"), ("c", 3, "z")]
    again = upsert(merged, source, ["k"], order_col="seq")
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in merged.collect())
    empty = upsert(target, source.limit(0), ["k"], order_col="seq")
    assert sorted(tuple(r) for r in empty.collect()) == [("a", 1, "x"), ("b", 2, "y")]


def test_insert_if_absent_compares_exactly(spark):
    target = spark.createDataFrame([("casa",), ("Café",)], "n string")
    source = spark.createDataFrame([("casa",), ("Casa",), ("Cafe",), ("casa ",), ("Casa",)],
                                   "n string")
    once = insert_if_absent(target, source, ["n"])
    assert sorted(r[0] for r in once.collect()) == sorted(["casa", "Café", "Casa", "Cafe", "casa "])
    twice = insert_if_absent(once, source, ["n"])
    assert sorted(r[0] for r in twice.collect()) == sorted(r[0] for r in once.collect())


def test_rejected_publish_keeps_the_earlier_version(spark):
    store = _store(spark)
    store.publish("t", spark.createDataFrame([(1,)], "k int"))
    with pytest.raises(ValidationError):
        store.publish("t", spark.createDataFrame([(2,), (2,)], "k int"),
                      validate=lambda df: ["repeated key"] if df.count() > 1 else [])
    assert [r[0] for r in store.read("t").collect()] == [1]


def test_star_load_rejects_a_table_with_unresolved_references(spark):
    raw = raw_tables(spark,
                     raw_orders=[order("o1", "c1", "delivered", "2023-01-01 10:00:00", 1)],
                     raw_customers=[customer("c1", "person", 1)],
                     raw_order_items=[item("o1", 1, 10.0, 1.0, 1, product="missing")])
    store = _store(spark, "star")
    with pytest.raises(ValidationError) as err:
        load.star_load(spark, store, clean_all(raw))
    assert "fact_order_items" in str(err.value)
    assert store.read("fact_orders").count() == 1
    assert not store.exists("fact_order_items")


def test_star_load_twice_gives_the_same_tables(spark):
    raw = raw_tables(spark,
                     raw_orders=[order("o1", "c1", "delivered", "2023-01-01 10:00:00", 1)],
                     raw_customers=[customer("c1", "person", 1)],
                     raw_products=[("p1", "cat", 1.0, 2.0, 1.0, float("nan"), 1.0, 1.0, 1.0, 1)],
                     raw_sellers=[("s1", 1000, "city", "SP", 1)],
                     raw_order_items=[item("o1", 1, 10.0, 1.0, 1)])
    result = load.load_idempotence(spark, new_work_dir(spark, "twice"), clean_all(raw))
    rows = {r["table_name"]: r for r in result.collect()}
    assert len(rows) == 7 and all(r["identical"] for r in rows.values())
    assert rows["fact_order_items"]["rows_first"] == 1


def test_load_fact_orders_fails_on_a_missing_purchase_time(spark):
    raw = raw_tables(spark, raw_orders=[order("o1", "c1", "delivered", None, 1),
                                        order("o2", "c1", "delivered", "2023-01-01 10:00:00", 2)],
                     raw_customers=[customer("c1", "person", 1)])
    store = _store(spark)
    cleaned = clean_all(raw)
    load.load_dim_date(store, cleaned.dim_date)
    load.load_dim_customers(store, cleaned.customers)
    with pytest.raises(Exception, match="1 order"):
        load.load_fact_orders(store, cleaned.orders)
    assert not store.exists("fact_orders")


# Review text made up for the test: commas, doubled quotes, CR LF, emoji,
# accents, surrounding spaces and the landing's null tokens.
REVIEWS = [
    ("r1", "o1", 5, None, 'Ótimo, "recomendo"\r\nchegou rápido 😀', "2023-01-01 00:00:00",
     "2023-01-02 10:00:00"),
    ("r1", "o2", 1, "  ruim  ", "NA", "2023-01-03 00:00:00", "2023-01-03 11:00:00"),
    ("r2", "o3", 3, "N/A", "  espaços  ", "2023-01-04 00:00:00", "2023-01-05 12:00:00"),
]


def test_csv_scan_binds_by_header_and_keeps_text(spark):
    schema = T.StructType([f for f in RAW_SCHEMAS["raw_order_reviews"].fields
                           if f.name != "_ingest_seq"])
    df = spark.createDataFrame(REVIEWS, schema)
    path = f"{new_work_dir(spark, 'csv')}/reviews.csv"
    shuffled = list(reversed(df.columns))
    df.select(*shuffled).coalesce(1).write.options(**CSV_WRITE_OPTIONS).csv(path)
    got = sorted(tuple(r) for r in scan_csv(spark, path, schema).collect())
    want = [("r1", "o1", 5, None, 'Ótimo, "recomendo"\r\nchegou rápido 😀', "2023-01-01 00:00:00",
             "2023-01-02 10:00:00"),
            ("r1", "o2", 1, "  ruim  ", None, "2023-01-03 00:00:00", "2023-01-03 11:00:00"),
            ("r2", "o3", 3, None, "  espaços  ", "2023-01-04 00:00:00", "2023-01-05 12:00:00")]
    assert got == want


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_scan_reads_one_file_in_many_tasks(spark, line_end):
    # Made-up notes; every third one has line breaks, quotes and a line that looks like a record.
    notes = [f'n{i}, "so"\r\n{i},"x"\n\n end {"y" * (i % 90)}' if i % 3 == 0 else f"plain {i}" for i in range(3000)]
    notes[1500] = "long\n" * 4000  # spans several parts of the file
    quoted = lambda text: '"' + text.replace('"', '""') + '"'
    folder = tempfile.mkdtemp()
    for name, rows in (("a.csv", range(2000)), ("b.csv", range(2000, 3000))):
        with open(f"{folder}/{name}", "w", newline="") as file:
            file.write(line_end.join(["note,id", *(f"{quoted(notes[i])},{i}" for i in rows), ""]))
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("note", T.StringType())])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        found = scan_csv(spark, folder, schema, position="at")
        rows = found.orderBy("at").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [(r["id"], r["note"]) for r in rows] == list(enumerate(notes))
    assert len({r["at"] >> 33 for r in rows}) > 20


def test_landing_skips_missing_files_and_keeps_their_tables(spark):
    folder = new_work_dir(spark, "sources")
    sellers = spark.createDataFrame([("s1", 1000, "São Paulo / SP", "SP")],
                                    "seller_id string, seller_zip_code_prefix bigint, "
                                    "seller_city string, seller_state string")
    sellers.coalesce(1).write.options(**CSV_WRITE_OPTIONS).csv(f"{folder}/sellers.csv")
    store = _store(spark, "raw")
    store.publish("raw_orders", spark.createDataFrame([("kept",)], "order_id string"))
    manifest = {"sellers.csv": "raw_sellers", "orders.csv": "raw_orders"}
    report = {r["table_name"]: (r["status"], r["n_rows"])
              for r in land_raw_tables(spark, folder, store, manifest).collect()}
    assert report == {"raw_sellers": ("loaded", 1), "raw_orders": ("skipped", None)}
    assert [r[0] for r in store.read("raw_orders").collect()] == ["kept"]
    landed = store.read("raw_sellers").collect()[0]
    assert landed["seller_city"] == "São Paulo / SP" and landed["_ingest_seq"] is not None


def test_replace_table_leaves_no_earlier_row_or_column(spark):
    store = _store(spark)
    store.publish("raw_sellers", spark.createDataFrame([(1, "x")], "a int, b string"))
    new = spark.createDataFrame([("s1", 10)], "seller_id string, seller_zip_code_prefix bigint")
    out = replace_table(store, "raw_sellers", new)
    assert out.columns == ["seller_id", "seller_zip_code_prefix"]
    assert [tuple(r) for r in out.collect()] == [("s1", 10)]
    empty = replace_table(store, "raw_sellers", new.limit(0))
    assert empty.columns == new.columns and empty.count() == 0


def test_api_feed_parses_good_bodies_and_counts_the_rest(spark):
    # Response bodies made up for the test, one of them cut off.
    good = json.dumps([{"id": 1, "title": "Mochila", "price": 109.95, "description": "d",
                        "category": "bags", "image": "https://img/1.png",
                        "rating": {"rate": 3.9, "count": 120}},
                       {"id": 2, "title": "Tênis", "price": None, "description": "d",
                        "category": "shoes", "image": "https://img/2.png", "rating": None,
                        "tags": ["a"]}], ensure_ascii=False)
    at = dt.datetime(2024, 1, 1, 12, 0, 0)
    feed = spark.createDataFrame([
        (at, "https://api/products", 200, good),
        (at, "https://api/products", 200, good[: len(good) // 2]),
        (at, "https://api/products", 503, '{"error": "unavailable"}')],
        "fetched_at timestamp, request_url string, http_status bigint, body string")
    products = feed_products(feed, F.lit(at)).orderBy("id").collect()
    assert [(p["id"], p["price"], p["rating.rate"]) for p in products] == [
        (1, 109.95, 3.9), (2, None, None)]
    report = {r["outcome"]: (r["n_responses"], r["n_products"])
              for r in feed_report(feed).collect()}
    assert report == {"ok": (1, 2), "unparseable": (1, 0), "http_error": (1, 0)}


def test_orders_stream_resumes_and_keeps_the_latest_arrival(spark):
    rows = [order("o1", "c1", "shipped", "2023-01-01 10:00:00", 1),
            order("o2", "c2", "shipped", "2023-01-02 10:00:00", 2),
            order("o1", "c1", "delivered", "2023-01-01 10:00:00", 7,
                  delivered="2023-01-05 10:00:00"),
            order("o2", "c2", "shipped", "2023-01-02 10:00:00", 2)]
    schema = RAW_SCHEMAS["raw_orders"]
    arrivals = new_work_dir(spark, "arrivals")
    store = _store(spark, "stream")
    checkpoint = new_work_dir(spark, "stream-checkpoint")
    # The later version of o1 arrives first; its earlier snapshot comes afterwards.
    spark.createDataFrame([rows[2]], schema).write.parquet(f"{arrivals}/a0")
    start_orders_stream(spark, f"{arrivals}/*", store, checkpoint).awaitTermination()
    spark.createDataFrame([rows[0], rows[1], rows[3]], schema).write.parquet(f"{arrivals}/a1")
    start_orders_stream(spark, f"{arrivals}/*", store, checkpoint).awaitTermination()
    start_orders_stream(spark, f"{arrivals}/*", store, checkpoint).awaitTermination()
    got = {r["order_id"]: r["order_status"] for r in read_orders_fact(store).collect()}
    assert got == {"o1": "delivered", "o2": "shipped"}


def test_orders_stream_rejects_a_batch_without_purchase_time(spark):
    schema = RAW_SCHEMAS["raw_orders"]
    arrivals = new_work_dir(spark, "arrivals")
    store = _store(spark, "stream")
    spark.createDataFrame([order("o1", "c1", "shipped", "garbage", 1)], schema) \
        .write.parquet(f"{arrivals}/a0")
    query = start_orders_stream(spark, f"{arrivals}/*", store,
                                new_work_dir(spark, "stream-checkpoint"))
    with pytest.raises(Exception):
        query.awaitTermination()
    assert not store.exists("fact_orders")


def test_verify_metrics_records_failures_and_goes_on(spark):
    raw = raw_tables(spark,
                     raw_orders=[order("o1", "c1", "delivered", "2023-01-01 10:00:00", 1)],
                     raw_customers=[customer("c1", "person", 1)],
                     raw_order_items=[item("o1", 1, 10.0, 1.0, 1)],
                     raw_order_payments=[payment("o1", 1, "boleto", 1, 11.0, 1)])
    star = build_star(raw)
    broken = star.fact_payments.withColumn(
        "payment_value", F.raise_error(F.lit("payments unreadable")).cast("decimal(12,2)"))
    star._frames["fact_payments"] = broken
    verdicts = {r["check_name"]: r for r in verify.verify_metrics(spark, star).collect()}
    assert verdicts["payment_mix"]["passed"] is False
    assert "payments unreadable" in verdicts["payment_mix"]["detail"]
    assert verdicts["monthly_revenue"]["passed"] is True and verdicts["monthly_revenue"]["n"] == 1
    assert verdicts["orphan_items"]["passed"] is True
    assert verdicts["repeat_rate_in_range"]["passed"] is False
    assert len(verdicts) == 12



def test_staged_inputs_equal_the_cleaned_tables(spark):
    from marketlake.plans.star import staged
    raw = raw_tables(spark,
                     raw_orders=[order("o1", "c1", "delivered", "2023-01-01 10:00:00", 1,
                                       delivered="2023-01-05 12:00:00"),
                                 order("o1", "c1", "shipped", "2023-01-01 10:00:00", 2),
                                 order("o2", "c2", "created", "2023-02-01 09:00:00", 3,
                                       delivered="not a time")],
                     raw_order_items=[item("o1", 1, 10.0, 1.0, 1), item("o1", 1, 11.0, 1.0, 2)])
    cleaned = clean_all(raw)
    copy = staged(cleaned, new_work_dir(spark, "staged"))
    for name in ("orders", "order_items", "dim_date"):
        a, b = getattr(cleaned, name), getattr(copy, name)
        assert a.schema.simpleString() == b.schema.simpleString()
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stopped_publish_keeps_the_earlier_version(spark):
    """A version without its marker, as a stopped load leaves it, is not read."""
    table = _store(spark, "stopped")
    table.publish("t", spark.createDataFrame([(1,), (2,)], "id long"))
    spark.createDataFrame([(9,)], "id long").write.parquet(f"{table.table_path('t')}/v000002")
    assert sorted(r["id"] for r in table.read("t").collect()) == [1, 2]
    table.publish("t", table.read("t").unionAll(spark.createDataFrame([(3,)], "id long")))
    assert sorted(r["id"] for r in table.read("t").collect()) == [1, 2, 3]
