"""Physical plan properties that matter at scale, read from the planned query.

Dedupe must cut repeated keys down map-side before any shuffle, and scans must
read only the columns a job uses.
"""

from __future__ import annotations

from marketlake import jobs
from marketlake.plans import cleaning
from marketlake.sources.raw import read_raw


def _plan(df) -> list[str]:
    return [line.strip() for line in
            df._jdf.queryExecution().executedPlan().toString().splitlines()]


def _first(lines: list[str], *words: str) -> int:
    return next(i for i, line in enumerate(lines) if all(w in line for w in words))


def test_item_dedupe_limits_each_key_before_its_first_shuffle(spark, small_dir):
    # The job returns the table it wrote; this is the plan that it writes.
    lines = _plan(cleaning.clean_order_items(read_raw(spark, small_dir, "raw_order_items")))
    partial = _first(lines, "WindowGroupLimit", "Partial")
    # Lines further down the text run earlier; the only exchange runs between
    # the partial and the final limit.
    assert not any("Exchange" in line for line in lines[partial:])
    assert sum("Exchange" in line for line in lines) == 1


def test_payment_mix_shuffles_payments_by_their_key_only(spark, small_dir):
    assert not any("REPARTITION_BY_COL" in line for line in _plan(jobs.payment_mix(spark, small_dir)))


def test_monthly_revenue_reads_only_the_columns_it_uses(spark, small_dir):
    lines = _plan(jobs.monthly_revenue(spark, small_dir))
    items_scan = next(line for line in lines
                      if "FileScan" in line and "raw_order_items" in line)
    read_schema = items_scan[items_scan.index("ReadSchema"):]
    assert "price" in read_schema and "freight_value" in read_schema
    assert "shipping_limit_date" not in read_schema and "product_id" not in read_schema
