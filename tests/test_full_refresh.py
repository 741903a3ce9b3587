"""The whole chain stops in its last stage and goes on from there."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from marketlake.plans import refresh, verify
from marketlake.session import new_work_dir

from rows import customer, item, order, payment, product, raw_tables


def test_refresh_goes_on_where_it_stopped(spark, monkeypatch):
    raw = raw_tables(
        spark, raw_customers=[customer("c1", "ann", 1)], raw_products=[product("p1", "cat", 1)], raw_sellers=[("s1", 1000, "city", "SP", 1)],
        raw_orders=[order("o1", "c1", "delivered", "2023-01-01 10:00:00", 1)], raw_order_items=[item("o1", 1, 10.0, 1.0, 1)],
        raw_order_payments=[payment("o1", 1, "boleto", 1, 11.0, 1)])
    raw["api_product_feed"] = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1), "https://api/products", 200, '[{"id": 1, "price": 2.5}]')],
        "fetched_at timestamp, request_url string, http_status bigint, body string")
    source, root, name = new_work_dir(spark, "source"), new_work_dir(spark, "refresh"), uuid.uuid4().hex[:8]
    for table, df in raw.items():
        df.write.parquet(f"{source}/{table}.parquet")
    places = {"raw_namespace": f"raw_{name}", "star_namespace": f"star_{name}"}

    def stop(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(verify, "verify_metrics", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh.full_refresh(spark, source, root, "run", **places)
    stages = {r["stage"]: (r["status"], r["n_rows"]) for r in refresh.full_refresh(spark, source, root, "run", **places).collect()}
    assert {s: stages[s][0] for s in refresh.STAGES} == dict.fromkeys(refresh.STAGES, "already done") | {"verify": "done"}
    assert stages["verify:monthly_revenue"] == ("passed", 1)
    assert spark.newSession().table(f"star_{name}.vw_monthly_revenue").first()["num_orders"] == 1
    for namespace in places.values():
        spark.sql(f"DROP DATABASE {namespace} CASCADE")
