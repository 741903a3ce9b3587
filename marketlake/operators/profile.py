"""Data profiles of raw tables: rows, columns, whole-row duplicates and nulls.

A profile is two aggregates per table: one pass counting rows and nulls per
column (NaN counts as null in floating columns) and one distinct count over
all profiled columns.  ``_ingest_seq`` is stamped by the landing and is never
profiled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXCLUDED = ("_ingest_seq",)


def profiled_columns(df: DataFrame) -> list[T.StructField]:
    return [f for f in df.schema.fields if f.name not in EXCLUDED]


def _missing(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _distinct_rows(df: DataFrame, fields: Sequence[T.StructField]) -> DataFrame:
    """Distinct count over whole rows; nulls compare equal, floats exactly."""
    if not fields:
        return df.agg(F.lit(0).cast("long").alias("n_distinct"))
    row = F.struct(*[F.col(f"`{f.name}`") for f in fields])
    return df.select(row.alias("_row")).agg(F.count_distinct("_row").alias("n_distinct"))


def _profile(df: DataFrame, table: str) -> DataFrame:
    fields = profiled_columns(df)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.max(_missing(f).cast("int")).alias(f"h{i}") for i, f in enumerate(fields)]
    counts = df.agg(*aggs)
    distinct = _distinct_rows(df, fields)
    merged = counts.unionByName(distinct, allowMissingColumns=True)
    combined = merged.agg(F.max("n_rows").alias("n_rows"), F.max("n_distinct").alias("n_distinct"),
                          *[F.max(f"h{i}").alias(f"h{i}") for i in range(len(fields))])
    n_null = sum((F.coalesce(F.col(f"h{i}"), F.lit(0)) for i in range(len(fields))), F.lit(0))
    return combined.select(
        F.lit(table).alias("table_name"),
        F.col("n_rows").cast("long").alias("n_rows"),
        F.lit(len(fields)).cast("int").alias("n_cols"),
        (F.col("n_rows") - F.col("n_distinct")).cast("long").alias("n_duplicate_rows"),
        n_null.cast("int").alias("n_null_columns"))


def profile_table(df: DataFrame, table: str) -> DataFrame:
    """One row: table_name, n_rows, n_cols, n_duplicate_rows (three equal rows count two)."""
    return _profile(df, table).drop("n_null_columns")


def profile_summary(df: DataFrame, table: str) -> DataFrame:
    """profile_table plus n_null_columns: profiled columns holding at least one null or NaN."""
    return _profile(df, table)


def profile_nulls(df: DataFrame, table: str) -> DataFrame:
    """One row per profiled column: null count, null percentage and type name.

    ``null_pct`` is 100 × nulls ÷ rows rounded to two places with halves to even
    (one null in 800 rows gives 0.12), null for an empty table.  Ordered by
    null_count descending, then column name.
    """
    fields = profiled_columns(df)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(_missing(f)).alias(f"n{i}") for i, f in enumerate(fields)]
    wide = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"n{i}").cast("long").alias("null_count"),
                 F.lit(f.dataType.simpleString()).alias("dtype"))
        for i, f in enumerate(fields)])
    rows = wide.select("_rows", F.inline(entries))
    # Hundredths of a per cent as a whole quotient and a remainder, so that only one rounding happens.
    pct = F.expr("""case when _rows > 0 then
        ((null_count * 10000) div _rows + case
            when 2 * ((null_count * 10000) % _rows) > _rows then 1
            when 2 * ((null_count * 10000) % _rows) = _rows then ((null_count * 10000) div _rows) % 2
            else 0 end) / 100D end""")
    return (rows.select(F.lit(table).alias("table_name"), "column_name", "null_count",
                        pct.alias("null_pct"), "dtype")
            .orderBy(F.col("null_count").desc(), F.col("column_name")))
