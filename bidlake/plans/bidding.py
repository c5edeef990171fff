"""Jobs for the bidder: replay past auctions under other bids, and forecast prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import bidding as B
from ..sources.tables import staged
from .campaigns import DISTINCT_EVENTS_SELECT, distinct_events
from .pipeline import EVENT_KEY, BidLog, with_stages

AUCTION = 1
BID_FACTORS = ("0.50", "0.75", "1.00", "1.25")
DAILY_BUDGET = 1000
SPLIT = "2013-06-13 00:00:00"


def bid_strategy_replay(spark: SparkSession, data_dir: str, factors: Sequence[str] = BID_FACTORS, budget: int = DAILY_BUDGET,
                        log_type: int = AUCTION) -> DataFrame:
    """What each advertiser would have won and paid per day with other bids and a daily budget."""
    events = distinct_events(BidLog(spark, data_dir), ["advertiser_id", "stream_id", "bidding_price", "paying_price"])
    auctions = staged(spark, events.where(F.col("stream_id") == log_type).drop("stream_id"), "auctions")
    return B.replay_bids(auctions, factors, budget)


def market_price_forecast(spark: SparkSession, data_dir: str, split: str = SPLIT) -> DataFrame:
    """The price of each event from ``split`` on, predicted from the prices of the events before it."""
    events = staged(spark, distinct_events(BidLog(spark, data_dir), [*B.PRICE_FEATURES, "paying_price"]), "priced-events")
    known = F.col("ts") < F.lit(split).cast("timestamp")
    return B.predict_prices(events.where(known), events.where(~known)).select(*EVENT_KEY, "paying_price", "predicted_price")


# Reference SQL (DuckDB): running sums over each advertiser's whole day.
BID_STRATEGY_REPLAY_SQL = with_stages("""
SELECT bid_factor, advertiser_id, event_date, count(*) AS auctions, count(cost) FILTER (NOT over) AS won,
       CAST(coalesce(sum(cost) FILTER (NOT over), 0) AS DECIMAL(28, 4)) AS spend, min(ts) FILTER (over AND cost IS NOT NULL) AS stopped_at
FROM (
  SELECT *, coalesce(bool_or(cost IS NOT NULL AND total > 1000) OVER day, false) AS over
  FROM (SELECT *, sum(cost) OVER day AS total FROM (
          SELECT *, CAST(ts AS DATE) AS event_date, CASE WHEN bid_factor * bidding_price >= paying_price THEN paying_price END AS cost
          FROM distinct_events, (SELECT CAST(unnest([0.5, 0.75, 1, 1.25]) AS DECIMAL(4, 2)) AS bid_factor)
          WHERE stream_id = 1)
        WINDOW day AS (PARTITION BY bid_factor, advertiser_id, event_date ORDER BY ts, bid_id, ipinyou_id ROWS UNBOUNDED PRECEDING))
  WINDOW day AS (PARTITION BY bid_factor, advertiser_id, event_date ORDER BY ts, bid_id, ipinyou_id ROWS UNBOUNDED PRECEDING))
GROUP BY 1, 2, 3
""", [("distinct_events", DISTINCT_EVENTS_SELECT)])
