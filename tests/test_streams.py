"""Price runs under late and repeated responses, and folding of streamed order changes."""

from __future__ import annotations

import datetime as dt
import itertools
import json
from decimal import Decimal
from marketlake.schemas import RAW_SCHEMAS
from marketlake.session import new_work_dir
from marketlake.sources.tablestore import TableStore
from marketlake.streaming.orders import read_orders_fact, start_orders_stream
from marketlake.streaming.prices import FEED_SCHEMA, price_history, read_quotes, start_price_stream

from rows import  order

START = dt.datetime(2024, 1, 30, 12)


def response(day, *products, status=200, body=None):
    """A made-up catalogue response with (id, price) pairs."""
    text = json.dumps([{"id": i, "price": p} for i, p in products]) if body is None else body
    return (START + dt.timedelta(days=day), "https://api/products", status, text)


RESPONSES = [
    response(0, (1, 10.0), (2, 5.0)), response(1, (1, 10.004)), response(2, (1, 12.0), (1, 10.0)), response(3, (1, 9.995), (2, None)),
    response(4, (1, 11.0)), response(5, (1, 10.0), (None, 3.0)), response(1, (1, 10.0)),
    response(2, (1, 1.0), status=500), response(3, body='{"id": 1, "price": 2.0}'), response(3, body='[{"id": 1, "price": 2.0}, {"id"')]
WANT = [(1, Decimal("10.00"), 0, 4, 4), (1, Decimal("11.00"), 4, 5, 1), (1, Decimal("10.00"), 5, None, 1), (2, Decimal("5.00"), 0, None, 1)]


def test_price_runs_do_not_depend_on_batches(spark):
    for parts in ([RESPONSES], [RESPONSES[4:], RESPONSES[:2], RESPONSES[2:4] + RESPONSES[:1]]):
        arrivals, quotes, checkpoint = (new_work_dir(spark, p) for p in ("arrivals", "quotes", "checkpoint"))
        assert price_history(read_quotes(spark, quotes)).count() == 0
        for k, rows in enumerate(parts):
            spark.createDataFrame(rows, FEED_SCHEMA).write.parquet(f"{arrivals}/a{k}")
            start_price_stream(spark, f"{arrivals}/*", quotes, checkpoint).awaitTermination()
        start_price_stream(spark, f"{arrivals}/*", quotes, checkpoint).awaitTermination()
        day = lambda t: None if t is None else (t - START).days
        got = [(r["product_id"], r["price"], day(r["valid_from"]), day(r["valid_to"]), r["n_quotes"])
               for r in price_history(read_quotes(spark, quotes)).orderBy("product_id", "valid_from").collect()]
        assert got == WANT


def test_folding_order_changes_keeps_the_latest_rows(spark):
    states = ["created", "approved", "shipped", "delivered"]
    rows = [order(f"o{k}", "c1", s, "2023-01-01 10:00:00", 10 * n + k) for n, s in enumerate(states) for k in range(3)]
    arrivals, checkpoint = new_work_dir(spark, "arrivals"), new_work_dir(spark, "checkpoint")
    store = TableStore(spark, new_work_dir(spark, "orders"))
    for k, part in enumerate(itertools.batched([rows[i] for i in (11, 0, 4, 7, 3, 9, 10, 1, 2, 5, 6, 8)], 3)):
        spark.createDataFrame(part, RAW_SCHEMAS["raw_orders"]).write.parquet(f"{arrivals}/a{k}")
        start_orders_stream(spark, f"{arrivals}/*", store, checkpoint, fold_after=2).awaitTermination()
    assert store.exists("fact_orders")
    assert sorted((r["order_id"], r["order_status"]) for r in read_orders_fact(store).collect()) == [(f"o{k}", "delivered") for k in range(3)]
