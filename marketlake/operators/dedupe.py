"""Keep one row per key, chosen by arrival order.

Cleaning keeps the first received row per key and upserts keep the last, so
both need an explicit order: ``_ingest_seq``, stamped at landing.  The filter
on ``row_number() == 1`` lets Spark insert a partial per-key limit before the
shuffle, so a key holding a large share of the rows is cut down map-side and
never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ARRIVAL = "_ingest_seq"


def _pick(df: DataFrame, keys: Sequence[str], order_col: str, first: bool) -> DataFrame:
    order = F.col(order_col).asc_nulls_last() if first else F.col(order_col).desc_nulls_last()
    w = Window.partitionBy(*keys).orderBy(order)
    return (df.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1)
            .drop("_pick"))


def keep_first(df: DataFrame, keys: Sequence[str], order_col: str = ARRIVAL) -> DataFrame:
    """One row per key: the one with the lowest ``order_col`` (rows equal in it are copies)."""
    return _pick(df, keys, order_col, first=True)


def keep_last(df: DataFrame, keys: Sequence[str], order_col: str = ARRIVAL) -> DataFrame:
    """One row per key: the one with the highest ``order_col``."""
    return _pick(df, keys, order_col, first=False)
