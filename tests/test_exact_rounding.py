"""Roundings and patterns at values where a second rounding or an overflow would show."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from marketlake.functions.numeric import exact_ratio
from marketlake.functions.timestamps import parse_timestamp
from marketlake.operators.profile import profile_nulls


def test_ratio_of_large_counts(spark):
    row = spark.range(1).select(exact_ratio(F.lit(3) * 10 ** 15, F.lit(10 ** 16)).alias("r")).first()
    assert row["r"] == Decimal("0.30")


def test_text_with_a_final_line_break_is_no_timestamp(spark):
    rows = spark.createDataFrame([("2021-03-01\n",), ("2021-03-01",)], "t string")
    assert [r[0] is None for r in rows.select(parse_timestamp("t")).collect()] == [True, False]


def test_null_share_rounds_halves_to_even(spark):
    rows = spark.range(800).select(F.when(F.col("id") > 0, F.col("id")).alias("x"))
    assert profile_nulls(rows, "t").first()["null_pct"] == 0.12
