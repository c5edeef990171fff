"""Event-time window aggregates on the stream of admitted events.

Windows are Spark's own ``window`` grouping with a watermark equal to the
lateness allowance, written in append mode: a window is emitted once, when
the watermark passes its end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def price_windows(events: DataFrame, width: str = "10 minutes") -> DataFrame:
    """Tumbling windows: events and exact decimal price sums."""
    return (events.groupBy(F.window("ts", width).alias("w"))
            .agg(F.count("*").alias("events"),
                 F.sum("paying_price").cast("decimal(38,4)").alias("sum_paying"),
                 F.sum("bidding_price").cast("decimal(38,4)").alias("sum_bidding"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "events", "sum_paying", "sum_bidding"))


def log_type_windows(events: DataFrame, width: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Sliding windows: events per log-type id (0 for unknown types)."""
    return (events.groupBy(F.window("ts", width, slide).alias("w"), F.col("ext_log_type.id").alias("log_type_id"))
            .agg(F.count("*").alias("events"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "log_type_id", "events"))
