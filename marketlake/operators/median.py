"""Exact median of a column with many distinct values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, column: str, name: str) -> DataFrame:
    """One row with the interpolated median of ``column`` as ``name``; nulls are left out.

    The rows are counted per value and these counts added up per whole number.  The whole
    numbers that hold the middle ranks are found first, and only the values inside them are
    ranked.  One task therefore sorts a row per whole number in the column's range, however
    many rows or distinct values there are.  Without values the median is null.
    """
    counts = (df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
              .agg(F.count(F.lit(1)).alias("n")).withColumn("bin", F.floor("value")))
    bins = counts.groupBy("bin").agg(F.sum("n").alias("in_bin"))
    total = F.sum("in_bin").over(Window.partitionBy())
    placed = bins.select(
        "bin", "in_bin", F.sum("in_bin").over(Window.orderBy("bin")).alias("through"),
        F.floor((total + 1) / 2).alias("low"), (F.floor(total / 2) + 1).alias("high"))
    middle = placed.where("through >= low AND through - in_bin < high")
    upto = F.col("through") - F.col("in_bin") + F.sum("n").over(Window.partitionBy("bin").orderBy("value"))
    ranked = counts.join(middle, "bin").withColumn("upto", upto)
    # Either one value holds both middle ranks, or two values hold one each.
    return ranked.where("upto >= low AND upto - n < high").agg(F.avg("value").alias(name))
