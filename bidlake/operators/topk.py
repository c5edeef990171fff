"""Ranked top-k selection, flat and nested.

All rankings order by a measure descending and break ties by the key
ascending, so results are deterministic.  Ranking always runs on an already
aggregated table (one row per group), never on raw events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(measure: str, key: Sequence[str], descending_key: bool = False) -> list[Column]:
    keys = [F.col(k).desc() if descending_key else F.col(k).asc() for k in key]
    return ([F.col(measure).desc()] if measure else []) + keys


def top_k(groups: DataFrame, key: Sequence[str] | str, measure: str, k: int,
          rank_col: str = "rank") -> DataFrame:
    """The ``k`` groups with the largest ``measure``, ranked from 1.

    ``groups`` is an aggregate (one row per key); Spark plans the ranking as
    a limited global sort (TakeOrderedAndProject) before numbering rows.
    """
    key = [key] if isinstance(key, str) else list(key)
    best = groups.orderBy(*_order(measure, key)).limit(k)
    w = Window.orderBy(*_order(measure, key))
    return best.withColumn(rank_col, F.row_number().over(w))


def top_k_per_group(groups: DataFrame, partition: Sequence[str] | str, key: Sequence[str] | str,
                    measure: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Within each ``partition`` value, the ``k`` keys with the largest measure.

    ``row_number() <= k`` over a partitioned window; Spark pushes the limit
    into a WindowGroupLimit before the shuffle, so each task forwards at
    most ``k`` rows per partition value.
    """
    partition = [partition] if isinstance(partition, str) else list(partition)
    key = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*partition).orderBy(*_order(measure, key))
    return groups.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def last_k_by_name(groups: DataFrame, key: str, k: int, rank_col: str) -> DataFrame:
    """The ``k`` keys that sort last by name, ranked from the greatest name."""
    best = groups.select(key).distinct().orderBy(F.col(key).desc()).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(F.col(key).desc())))


def number_rows(df: DataFrame, order: Sequence[str], ts_col: str, bucket_seconds: int = 60,
                col: str = "seq") -> DataFrame:
    """Number rows 1..n in ``order`` (which starts with ``ts_col``).

    A single ordered window would sort every row in one task.  Rows are
    instead numbered within time buckets of ``bucket_seconds``, and each
    bucket's offset - the count of all rows in earlier buckets - comes from a
    one-row-per-bucket table ordered over the time span.
    """
    order = list(order)
    b = df.withColumn("_bucket", F.floor(F.unix_micros(ts_col) / F.lit(bucket_seconds * 1_000_000)))
    counts = b.groupBy("_bucket").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    return (b.withColumn("_within", within).join(offsets, "_bucket")
            .withColumn(col, (F.col("_offset") + F.col("_within")).cast("int"))
            .drop("_bucket", "_within", "_offset"))
