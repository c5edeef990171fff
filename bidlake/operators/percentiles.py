"""Exact percentiles in fixed memory, by counting in ever finer histograms."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BINS = 4096


def exact_percentiles(values: DataFrame, shares: Sequence[float], bins: int = BINS) -> DataFrame:
    """``(name, percentiles)`` of a table ``(name, value)``, interpolated as ``percentile`` does.

    Each wanted rank lies somewhere between the least and the greatest value of its
    group.  A pass counts the values of that range in ``bins`` equal parts and goes on
    with the part that holds the rank, until it holds a single value.  So a group costs
    at most ``bins`` rows per rank and pass, however many values differ.

    ``values`` is read once per pass, so it should be stored.  It may hold as many groups
    as a report shows: their ranges are kept on the driver.  Null values do not count,
    and a group without others has null percentiles.
    """
    spark = values.sparkSession
    groups = values.groupBy("name").agg(F.count("value").alias("n"), F.min("value").cast("double").alias("lo"),
                                        F.max("value").cast("double").alias("hi")).collect()
    ranks = {(g["name"], r): (0, g.lo, g.hi) for g in groups if g.n
             for s in shares for r in (math.floor(s * (g.n - 1)), math.ceil(s * (g.n - 1)))}
    while open_ranks := [(name, r, *at) for (name, r), at in ranks.items() if at[1] < at[2]]:
        wanted = spark.createDataFrame(open_ranks, "name string, rank long, below long, lo double, hi double")
        # halves, as the distance of two doubles can be too large for one
        part = F.floor((F.col("value") / 2 - F.col("lo") / 2) / (F.col("hi") / 2 - F.col("lo") / 2) * bins)
        rows = (values.select(F.col("name").alias("_name"), F.col("value").cast("double").alias("value"))
                .join(F.broadcast(wanted), F.col("_name").eqNullSafe(F.col("name")) & F.col("value").between(F.col("lo"), F.col("hi"))))
        counts = (rows.groupBy("name", "rank", "below", F.least(part, F.lit(bins - 1)).alias("part"))
                  .agg(F.count("*").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi")))
        before = Window.partitionBy("name", "rank").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        start = F.col("below") + F.coalesce(F.sum("n").over(before), F.lit(0))
        found = counts.withColumn("start", start).where("rank >= start and rank < start + n").collect()
        ranks |= {(f["name"], f["rank"]): (f.start, f.lo, f.hi) for f in found}

    def percentile(name: str | None, n: int, share: float) -> float | None:
        if not n:
            return None
        at = share * (n - 1)
        low, high = (ranks[name, r][1] for r in (math.floor(at), math.ceil(at)))
        return low if low == high else (math.ceil(at) - at) * low + (at - math.floor(at)) * high

    return spark.createDataFrame([(g["name"], [percentile(g["name"], g.n, s) for s in shares]) for g in groups],
                                 "name string, percentiles array<double>")
