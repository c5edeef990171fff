"""Campaign jobs over the valid events of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import campaigns as C
from ..operators.keyed import latest_per_key
from .pipeline import ARRIVAL, ARRIVAL_ORDER, EVENT_KEY, BidLog, with_stages


def distinct_events(log: BidLog, columns: list[str]) -> DataFrame:
    """Valid events, one per (user, event time, bid id), with ``columns`` of the latest arrival."""
    return latest_per_key(log.valid(extra=ARRIVAL).select(*EVENT_KEY, *ARRIVAL_ORDER, *columns), EVENT_KEY, ARRIVAL_ORDER)


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions, clicks, conversions, reach, frequency and cost per advertiser and creative."""
    events = distinct_events(BidLog(spark, data_dir), ["advertiser_id", "creative_id", "stream_id", "paying_price"])
    return C.campaign_performance(events)


def conversion_attribution(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Each conversion credited to the user's last click for that advertiser, or else the last impression."""
    events = distinct_events(BidLog(spark, data_dir), ["advertiser_id", "creative_id", "ad_exchange", "stream_id"])
    return C.attribute_conversions(events, days)


# Reference SQL (DuckDB) stating what the jobs above return.
DISTINCT_EVENTS_SELECT = """
SELECT * FROM valid_events
QUALIFY row_number() OVER (PARTITION BY ipinyou_id, ts, bid_id ORDER BY arrival_ts DESC, "partition" DESC, "offset" DESC) = 1
"""
CAMPAIGN_PERFORMANCE_SQL = with_stages("""
SELECT *, impressions / nullif(reach, 0) AS frequency, clicks / nullif(impressions, 0) AS click_rate FROM (
  SELECT advertiser_id, creative_id, count(*) FILTER (stream_id = 2) AS impressions,
         count(*) FILTER (stream_id = 3) AS clicks, count(*) FILTER (stream_id = 4) AS conversions,
         count(DISTINCT ipinyou_id) FILTER (stream_id = 2) AS reach, CAST(sum(paying_price) AS DECIMAL(28, 4)) AS cost
  FROM distinct_events GROUP BY 1, 2)
""", [("distinct_events", DISTINCT_EVENTS_SELECT)])
CONVERSION_ATTRIBUTION_SQL = with_stages("""
SELECT v.ipinyou_id, v.ts AS conversion_ts, v.bid_id AS conversion_bid_id, v.advertiser_id,
       CASE t.stream_id WHEN 3 THEN 'click' WHEN 2 THEN 'impression' END AS touch_type, t.ts AS touch_ts,
       t.bid_id AS touch_bid_id, t.creative_id AS touch_creative_id, t.ad_exchange AS touch_ad_exchange
FROM distinct_events v LEFT JOIN distinct_events t
  ON t.stream_id IN (2, 3) AND t.ipinyou_id = v.ipinyou_id AND t.advertiser_id = v.advertiser_id
  AND t.ts BETWEEN v.ts - INTERVAL 7 DAY AND v.ts
WHERE v.stream_id = 4
QUALIFY row_number() OVER (PARTITION BY v.ipinyou_id, v.ts, v.bid_id
                           ORDER BY t.stream_id DESC NULLS LAST, t.ts DESC, t.bid_id DESC) = 1
""", [("distinct_events", DISTINCT_EVENTS_SELECT)])
