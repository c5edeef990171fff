"""Traffic that no human made, and the money to claim back for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.keyed import latest_per_key
from .pipeline import ARRIVAL, ARRIVAL_ORDER, EVENT_KEY, BidLog, with_stages

SPAN_SECONDS = 10 * 60
MOST_EVENTS = 5
AMOUNT = "decimal(28,4)"


def with_bursts(events: DataFrame, span_seconds: int = SPAN_SECONDS, most_events: int = MOST_EVENTS) -> DataFrame:
    """Events plus ``invalid``: whether some span, both ends included, holds the event and too many of its user.

    A busy user's events are dealt out by slices of six spans.  Each slice also gets
    the events up to a span before and after it, which is all that its own can share
    a span with.
    """
    span = span_seconds * 1_000_000
    time = F.unix_micros("ts")
    slice_of = lambda t: F.floor(t / F.lit(6 * span))
    rows = (events.withColumn("_t", time)
            .withColumn("_slice", F.explode(F.array_distinct(F.array(slice_of(time), slice_of(time - span), slice_of(time + span))))))
    user = Window.partitionBy("ipinyou_id", "_slice").orderBy("_t")
    return (rows.withColumn("_dense", F.count("*").over(user.rangeBetween(0, span)) > most_events)
            .withColumn("invalid", F.max("_dense").over(user.rangeBetween(-span, 0)))
            .where(F.col("_slice") == slice_of(F.col("_t"))).drop("_t", "_slice", "_dense"))


def invalid_traffic_refunds(spark: SparkSession, data_dir: str, span_seconds: int = SPAN_SECONDS,
                            most_events: int = MOST_EVENTS) -> DataFrame:
    """Events and cost per advertiser and UTC day, and how much of both came in bursts too dense for a human."""
    events = (BidLog(spark, data_dir).valid(extra=ARRIVAL)
              .select(*EVENT_KEY, *ARRIVAL_ORDER, "advertiser_id", "paying_price"))
    judged = with_bursts(latest_per_key(events, EVENT_KEY, ARRIVAL_ORDER), span_seconds, most_events)
    refund = F.when(F.col("invalid"), F.col("paying_price")).otherwise(F.lit(0))
    return (judged.groupBy("advertiser_id", F.to_date("ts").alias("event_date"))
            .agg(F.count("*").alias("events"), F.count_if("invalid").alias("invalid_events"),
                 F.sum("paying_price").cast(AMOUNT).alias("cost"), F.sum(refund).cast(AMOUNT).alias("refund")))


# Reference SQL (DuckDB): the same spans over each user's whole history.
INVALID_TRAFFIC_REFUNDS_SQL = with_stages("""
SELECT advertiser_id, CAST(ts AS DATE) AS event_date, count(*) AS events, count(*) FILTER (invalid) AS invalid_events,
       CAST(sum(paying_price) AS DECIMAL(28, 4)) AS cost,
       CAST(coalesce(sum(paying_price) FILTER (invalid), 0) AS DECIMAL(28, 4)) AS refund
FROM (
  SELECT *, bool_or(n > 5) OVER (PARTITION BY ipinyou_id ORDER BY ts
                                 RANGE BETWEEN INTERVAL 10 MINUTE PRECEDING AND CURRENT ROW) AS invalid
  FROM (
    SELECT *, count(*) OVER (PARTITION BY ipinyou_id ORDER BY ts
                             RANGE BETWEEN CURRENT ROW AND INTERVAL 10 MINUTE FOLLOWING) AS n
    FROM (SELECT * FROM valid_events QUALIFY row_number() OVER (
      PARTITION BY ipinyou_id, ts, bid_id ORDER BY arrival_ts DESC, "partition" DESC, "offset" DESC) = 1)))
GROUP BY 1, 2
""")
