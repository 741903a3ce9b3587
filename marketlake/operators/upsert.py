"""Set-based merge of a batch into a keyed table.

``upsert`` inserts new keys and overwrites existing keys with the batch's row,
incoming nulls included; keys only in the target keep their row and nothing is
deleted.  When the batch omits a nullable column, matched rows keep the old
value and new rows get null.  The result is a new DataFrame: publishing it is
the job of :mod:`marketlake.sources.tablestore`, which never overwrites the
table being read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.dedupe import keep_last


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
           order_col: str | None = None) -> DataFrame:
    """Merge ``source`` into ``target`` by ``keys``.

    With ``order_col`` the source row with the highest value wins per key (the
    batch's last row); without it the source must already hold one row per key.
    """
    keys = list(keys)
    src = keep_last(source, keys, order_col) if order_col else source
    target_cols = target.columns
    src_cols = set(src.columns)
    if order_col and order_col not in target_cols:
        src = src.drop(order_col)
        src_cols.discard(order_col)
    missing = [c for c in target_cols if c not in src_cols]
    if not missing:
        kept = target.join(src.select(*keys), keys, "left_anti")
        return kept.unionByName(src.select(*target_cols))
    # The batch omits some columns: matched rows keep those values.
    t, s = target.alias("t"), src.withColumn("_in_batch", F.lit(True)).alias("s")
    cond = [F.col(f"t.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys]
    joined = t.join(s, cond, "full_outer")
    in_batch = F.coalesce(F.col("s._in_batch"), F.lit(False))
    cols = []
    for c in target_cols:
        if c in keys:
            cols.append(F.when(in_batch, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        elif c in src_cols:
            cols.append(F.when(in_batch, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            cols.append(F.col(f"t.{c}").alias(c))
    return joined.select(*cols)


def insert_if_absent(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add source keys not yet in a key-only target; existing keys are left alone.

    Source repeats collapse to one row; comparison is exact (case, accents and
    spaces matter).  Re-applying the same source changes nothing.
    """
    keys = list(keys)
    new_keys = source.select(*keys).dropDuplicates(keys).join(target.select(*keys), keys,
                                                              "left_anti")
    return target.select(*keys).unionByName(new_keys)
