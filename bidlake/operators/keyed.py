"""Latest-row-per-key selection, the semantics of a keyed upsert table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   drop_order: bool = True) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is greatest.

    Rows are shuffled once and sorted once, and the first row of each key is
    kept.  Columns that the caller does not use are pruned before the shuffle,
    and filters on the keys are applied before it.
    """
    return _first_per_key(df, keys, order, [F.col(c).desc() for c in order], drop_order)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is least, ordering columns kept."""
    return _first_per_key(df, keys, order, [F.col(c).asc() for c in order], drop_order=False)


def _first_per_key(df, keys, order, sorting, drop_order):
    # asking for the row before, not for a rank, keeps Spark from sorting ahead of the shuffle as well
    before = F.lag(F.lit(True)).over(Window.partitionBy(*keys).orderBy(*sorting))
    first = df.withColumn("_before", before).where(F.col("_before").isNull())
    return first.select(*keys, *[c for c in df.columns if c not in keys and not (drop_order and c in order)])
