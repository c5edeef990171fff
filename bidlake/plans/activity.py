"""Traffic and user statistics over the valid events of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import activity as A
from .pipeline import ARRIVAL, BidLog, with_stages


def heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with more than 1% of all valid events (crawlers and the like)."""
    return A.heavy_users(BidLog(spark, data_dir).valid().select("ipinyou_id"))


def user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's valid events summarised per UTC day."""
    return A.user_daily_activity(BidLog(spark, data_dir).valid())


def duplicate_bid_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bid ids seen on more than one distinct event."""
    return A.duplicate_bid_ids(BidLog(spark, data_dir).valid())


def approx_top_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 domains with most valid events."""
    return A.approx_top_domains(BidLog(spark, data_dir).valid().select("domain"))


def approx_users_per_city_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per city and UTC day (exact, so within any error bound)."""
    log = BidLog(spark, data_dir)
    return A.approx_users_per_city_day(log.enricher.with_city(log.valid()))


def city_date_tag_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct user-tag ids of each city's valid events per UTC day."""
    return A.city_date_tag_ids(BidLog(spark, data_dir).valid())


def late_events_beyond_watermark(spark: SparkSession, data_dir: str,
                                 allowed_lateness_ms: int = 3_600_000) -> DataFrame:
    """Valid events arriving more than the allowed lateness behind the latest time seen."""
    return A.late_events(BidLog(spark, data_dir).valid(extra=ARRIVAL), allowed_lateness_ms)


# Reference SQL (DuckDB) stating what the jobs above return.
HEAVY_USERS_SQL = with_stages("""
SELECT ipinyou_id, events, events / total AS share FROM (
  SELECT ipinyou_id, count(*) AS events, (SELECT count(*) FROM valid_events) AS total
  FROM valid_events GROUP BY 1
) WHERE events > 0.01 * total
""")
USER_DAILY_ACTIVITY_SQL = with_stages("""
SELECT ipinyou_id, CAST(ts AS DATE) AS event_date, count(*) AS events, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT stream_id) AS log_types
FROM valid_events GROUP BY 1, 2
""")
DUPLICATE_BID_IDS_SQL = with_stages("""
SELECT bid_id, count(*) AS events, count(DISTINCT CAST(ts AS DATE)) AS days, count(DISTINCT ipinyou_id) AS users
FROM (SELECT DISTINCT ipinyou_id, ts, bid_id FROM valid_events) GROUP BY 1 HAVING count(*) >= 2
""")
APPROX_TOP_DOMAINS_SQL = with_stages("""
SELECT domain, approx_events, CAST(row_number() OVER (ORDER BY approx_events DESC, domain) AS INTEGER) AS rank
FROM (SELECT domain, count(*) AS approx_events FROM valid_events GROUP BY 1
      ORDER BY approx_events DESC, domain LIMIT 20)
""")
CITY_DATE_TAG_IDS_SQL = with_stages("""
SELECT city AS city_id, CAST(ts AS DATE) AS event_date, list_sort(list_distinct(list(user_tags))) AS tag_ids
FROM valid_events GROUP BY 1, 2
""")
APPROX_USERS_PER_CITY_DAY_SQL = with_stages("""
SELECT city_id, CAST(ts AS DATE) AS event_date, count(DISTINCT ipinyou_id) AS approx_users
FROM enriched_flat GROUP BY 1, 2
""")
LATE_EVENTS_BEYOND_WATERMARK_SQL = with_stages("""
SELECT "partition", "offset", bid_id, ts, arrival_ts, max_seen_ts,
       (epoch_us(max_seen_ts) - epoch_us(ts)) // 1000 AS lateness_ms
FROM (
  SELECT *, max(ts) OVER (ORDER BY arrival_ts, "partition", "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen_ts
  FROM valid_events
) WHERE ts < max_seen_ts - INTERVAL 1 HOUR
""")
