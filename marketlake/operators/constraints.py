"""Table constraints as validation jobs.

Parquet tables accept any row, so keys, required values, uniqueness,
references and type bounds are checked by aggregates before a table is
published.  Each check returns a small DataFrame of violations or counts; the
data stays on the executors and only these summaries are ever collected.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions.numeric import (
    INT_RANGE, SMALLINT_RANGE, money_out_of_range, out_of_int_range,
)


def _union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, list(frames))


def _long_form(df: DataFrame, table: str, measures: dict[str, Column], value_name: str) -> DataFrame:
    """One aggregate row of named counts turned into (table_name, column_name, value) rows."""
    names = list(measures)
    wide = df.agg(*[expr.alias(f"m{i}") for i, expr in enumerate(measures.values())])
    stacked = wide.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(f"m{i}").cast("long").alias(value_name))
        for i, name in enumerate(names)])))
    return stacked.select(F.lit(table).alias("table_name"), "column_name", value_name)


def primary_key_violations(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """One row per key value held by more than one row, or with a null part.

    ``key_value`` joins the key parts as text with '|', a null part written as
    empty.  Columns: table_name, key_value, n_rows, has_null.
    """
    has_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
    return (grouped
            .withColumn("has_null", has_null)
            .filter((F.col("n_rows") > 1) | F.col("has_null"))
            .select(F.lit(table).alias("table_name"),
                    F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit(""))
                                       for k in keys]).alias("key_value"),
                    "n_rows", "has_null"))


def null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Nulls per required column, zero counts included.

    Columns: table_name, column_name, null_count, passed.
    """
    counts = _long_form(df, table, {c: F.count_if(F.col(c).isNull()) for c in columns},
                        "null_count")
    return counts.withColumn("passed", F.col("null_count") == 0)


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Rows, and non-null values held by more than one row.  Columns: n_rows, n_repeated."""
    per_value = (df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
                 .select((F.col(column).isNotNull() & (F.col("n") > 1)).alias("repeated"),
                         F.col("n")))
    return per_value.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_rows"),
                         F.count_if("repeated").cast("long").alias("n_repeated"))


def reference_violations(child: DataFrame, column: str, parent: DataFrame, parent_column: str,
                         name: str) -> DataFrame:
    """Child rows whose non-null value matches no parent value exactly; nulls pass.

    Both sides are reduced to one row per value before the anti join, so a value
    held by a large share of the child rows is counted map-side.  Spark
    broadcasts the parent keys at run time only when the measured size is small,
    else it shuffles both sides.  Columns: reference, n_violations, passed.
    """
    keys = parent.select(F.col(parent_column).alias("_ref")).dropDuplicates()
    orphans = (child.filter(F.col(column).isNotNull())
               .groupBy(F.col(column).alias("_ref")).agg(F.count(F.lit(1)).alias("n"))
               .join(keys, "_ref", "left_anti"))
    return (orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_violations"))
            .select(F.lit(name).alias("reference"), "n_violations",
                    (F.col("n_violations") == 0).alias("passed")))


def bound_violation(column: str, kind: tuple) -> Column:
    """True when a non-null value would not fit the declared type."""
    c = F.col(column)
    if kind[0] == "text":
        return c.isNotNull() & (F.char_length(c) > kind[1])
    if kind[0] == "smallint":
        return out_of_int_range(c, SMALLINT_RANGE)
    if kind[0] == "int":
        return out_of_int_range(c, INT_RANGE)
    if kind[0] == "money":
        return money_out_of_range(c)
    raise ValueError(f"unknown bound kind {kind!r}")


def bound_violations(df: DataFrame, table: str, bounds: Sequence[tuple[str, tuple]]) -> DataFrame:
    """Out-of-bounds values per checked column, zeros included.

    Columns: table_name, column_name, n_violations, passed.
    """
    counts = _long_form(df, table, {c: F.count_if(bound_violation(c, kind)) for c, kind in bounds},
                        "n_violations")
    return counts.withColumn("passed", F.col("n_violations") == 0)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack same-shaped check results."""
    return _union_all(frames)
