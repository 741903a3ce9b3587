"""Exact order statistics per group, however large a group is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.session import staged

#: Bits that one pass settles; a task holds at most this power of two of counts per wanted rank.
DIGIT = 16


def ranked_values(df: DataFrame, group: str, value: str, ranks: Column) -> DataFrame:
    """The values at given ranks of each group: ``<group>, total, rank, value``.

    ``value`` is a column of whole numbers; nulls are left out.  ``ranks`` is an array of ranks from 1,
    which may be computed from the column ``total``, the number of values in the group.  Ranks outside a
    group have no row, and a rank named twice has one.

    The range that holds a rank is narrowed again and again: each pass counts the values left in it by
    their next 16 bits and keeps the part where the rank lies.  Values are counted before they are
    shuffled, so no task gets all values of a group.
    """
    value_counts = staged(df.where(F.col(value).isNotNull()).groupBy(F.col(group).alias("_group"), F.col(value).cast("bigint").alias("_value"))
                          .agg(F.count("*").alias("_n")), "value-counts")
    groups = value_counts.groupBy("_group").agg(F.min("_value").alias("_low"), F.max("_value").alias("_high"), F.sum("_n").alias("total"))
    widest = groups.agg(F.max(F.col("_high") - F.col("_low"))).first()[0] or 0
    above = value_counts.join(groups.select("_group", "_low"), "_group").select(
        "_group", (F.col("_value") - F.col("_low")).alias("_above"), "_n")

    # _left is the rank among the values that begin with the bits settled so far.
    found = groups.select("_group", "_low", "total", F.explode(F.array_distinct(ranks.cast("array<bigint>"))).alias("rank")).where(
        "rank BETWEEN 1 AND total").withColumn("_left", F.col("rank")).withColumn("_settled", F.lit(0).cast("bigint"))
    passes = max(1, -(-int(widest).bit_length() // DIGIT))
    for k in reversed(range(passes)):
        settled = F.shiftright("_above", DIGIT * (k + 1)) if k + 1 < passes else F.lit(0).cast("bigint")
        digit = F.shiftright("_above", DIGIT * k).bitwiseAND(2 ** DIGIT - 1)
        keys = ["_group", "_low", "total", "rank", "_left", "_settled"]
        counts = above.withColumn("_settled", settled).join(found, ["_group", "_settled"]).groupBy(*keys, digit.alias("_digit")).agg(
            F.sum("_n").alias("_in"))
        upto = F.sum("_in").over(Window.partitionBy("_group", "rank").orderBy("_digit"))
        found = staged(counts.withColumn("_upto", upto).where("_upto >= _left AND _upto - _in < _left").select(
            "_group", "_low", "total", "rank", (F.col("_left") - F.col("_upto") + F.col("_in")).alias("_left"),
            (F.col("_settled") * 2 ** DIGIT + F.col("_digit")).alias("_settled")), "ranges")
    return found.select(F.col("_group").alias(group), "total", "rank", (F.col("_low") + F.col("_settled")).alias("value"))


def middle_ranks() -> Column:
    """The ranks whose mean value is the median: one for an odd count, two for an even one."""
    return F.array(F.expr("(total + 1) div 2"), F.expr("total div 2 + 1"))
