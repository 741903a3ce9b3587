"""Column expressions: lenient timestamps, day keys, cents and exact rounding."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marketlake.functions import cents, date_key, exact_mean, exact_percent, parse_timestamp
from marketlake.functions import nan_to_null


def test_parse_timestamp_is_lenient_and_zone_free(spark):
    texts = ["2021-03-01 10:11:12", "2021-03-01T10:11:12", "2021-03-01", "not-a-date", "",
             "2021-02-30 10:00:00", None, " 2021-03-01 10:11:12", "01/03/2021"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_timestamp("t")).collect()]
    assert got == [dt.datetime(2021, 3, 1, 10, 11, 12), dt.datetime(2021, 3, 1, 10, 11, 12),
                   dt.datetime(2021, 3, 1), None, None, None, None, None, None]


def test_date_key_drops_time_of_day(spark):
    df = spark.createDataFrame([("2023-12-31 23:59:59",)], "t string")
    assert df.select(date_key(parse_timestamp("t"))).first()[0] == 20231231


def test_cents_round_the_shortest_decimal_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (-2.675,), (0.0,), (None,)], "v double")
    got = [r[0] for r in df.select(cents("v")).collect()]
    assert got == [Decimal("1.01"), Decimal("2.68"), Decimal("-2.68"), Decimal("0.00"), None]


def test_exact_mean_rounds_once(spark):
    # 10,000 prices of 0.01 and 10,001 of 0.00: the mean is just under 0.005.
    rows = [(Decimal("0.01"),)] * 10000 + [(Decimal("0.00"),)] * 10001
    df = spark.createDataFrame(rows, "p decimal(12,2)")
    agg = df.agg(F.sum("p").alias("s"), F.count("p").alias("n"))
    assert agg.select(exact_mean("s", "n")).first()[0] == Decimal("0.00")


def test_exact_ratio_halves_and_signs(spark):
    df = spark.createDataFrame([(Decimal("0.25"), 2), (Decimal("-0.25"), 2),
                                (Decimal("1.00"), 0)], "s decimal(12,2), n bigint")
    got = [r[0] for r in df.select(exact_mean("s", "n")).collect()]
    assert got == [Decimal("0.13"), Decimal("-0.13"), None]
    pct = spark.createDataFrame([(1, 2), (2, 3)], "a bigint, b bigint")
    assert [r[0] for r in pct.select(exact_percent("a", "b")).collect()] == [
        Decimal("50.00"), Decimal("66.67")]


def test_nan_to_null_only_touches_floating_nan(spark):
    df = spark.createDataFrame([("a", float("nan"), 0.0, 1), ("b", None, 2.5, None)],
                               "k string, x double, y double, z bigint")
    got = [tuple(r) for r in nan_to_null(df).collect()]
    assert got == [("a", None, 0.0, 1), ("b", None, 2.5, None)]
    assert nan_to_null(df).columns == df.columns
