"""Dashboard and analytics jobs over the daily search documents of a folder.

Each job derives the daily documents (one per UTC date and bid id) from the
stored bid log, keeping only the columns the report reads, and aggregates
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import reports as R
from ..sources.tables import staged
from .pipeline import BidLog, with_stages

PRICES = ["paying_price", "bidding_price"]


def _docs(spark: SparkSession, data_dir: str, columns) -> DataFrame:
    return BidLog(spark, data_dir).daily_documents(columns=columns)


def price_stats_by_log_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most frequent log types: counts and paying/bidding price statistics."""
    return R.price_stats_by_log_type(_docs(spark, data_dir, ["ext_log_type", *PRICES]))


def geo_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per precision-2 geohash cell of the city location."""
    return R.geo_grid_counts(_docs(spark, data_dir, ["location"]))


def prices_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price sums per two-hour bucket of event time."""
    return R.prices_over_time(_docs(spark, data_dir, ["ts", *PRICES]))


def log_types_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most frequent log types within each two-hour bucket."""
    return R.log_types_over_time(_docs(spark, data_dir, ["ts", "ext_log_type"]))


def top_operating_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five operating systems with most documents."""
    return R.top_operating_systems(_docs(spark, data_dir, ["ext_user_agent"]))


def top_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five device kinds with most documents."""
    return R.top_devices(_docs(spark, data_dir, ["ext_user_agent"]))


def top_browsers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five browser families with most documents."""
    return R.top_browsers(_docs(spark, data_dir, ["ext_user_agent"]))


def top_browsers_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five device names sorting last, each with its five top browser families."""
    return R.top_browsers_by_device(_docs(spark, data_dir, ["ext_user_agent"]))


def top_ad_slots_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five device names sorting last, each with its ten best-paid ad slots."""
    return R.top_ad_slots_by_device(_docs(spark, data_dir, ["ext_user_agent", "ad_slot_id", "paying_price"]))


def top_keywords_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five top city names and their ten keywords found in most documents."""
    return R.top_keywords_by_city(_docs(spark, data_dir, ["ext_city", "ext_user_tags"]))


def keyword_trend_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per keyword and UTC day."""
    return R.keyword_trend_by_day(_docs(spark, data_dir, ["ext_user_tags"]))


def keyword_spend_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and paying/bidding sums per keyword and UTC day."""
    return R.keyword_spend_by_day(_docs(spark, data_dir, ["ext_user_tags", *PRICES]))


def advertiser_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price sums per advertiser and UTC day."""
    return R.advertiser_daily_spend(_docs(spark, data_dir, ["advertiser_id", *PRICES]))


def exchange_bid_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid versus bid prices per exchange."""
    return R.exchange_bid_margin(_docs(spark, data_dir, ["ext_ad_exchange", *PRICES]))


def ad_slot_size_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and average paying price per exchange and slot size."""
    return R.ad_slot_size_mix(_docs(spark, data_dir, ["ext_ad_exchange", "ad_slot_width",
                                                      "ad_slot_height", "paying_price"]))


def approx_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate paying-price percentiles per log type, from a quantile sketch."""
    return R.approx_price_percentiles(_docs(spark, data_dir, ["ext_log_type", "paying_price"]))


# The panels of the two saved dashboards, each a report over documents.
DASHBOARD_PANELS = {
    "price_stats_by_log_type": R.price_stats_by_log_type,
    "geo_grid_counts": R.geo_grid_counts,
    "prices_over_time": R.prices_over_time,
    "log_types_over_time": R.log_types_over_time,
    "top_operating_systems": R.top_operating_systems,
    "top_devices": R.top_devices,
    "top_browsers": R.top_browsers,
    "top_browsers_by_device": R.top_browsers_by_device,
    "top_keywords_by_city": R.top_keywords_by_city,
    "top_ad_slots_by_device": R.top_ad_slots_by_device,
}


def refresh_panels(docs: DataFrame) -> DataFrame:
    """Every dashboard panel over ``docs``, as ``(panel, row)`` with the row as JSON.

    ``docs``, the documents of the selected time range, are computed and stored
    once, and the ten panels read the columns they need.
    """
    selected = staged(docs.sparkSession, docs, "dashboard-documents")
    out = None
    for name, panel in DASHBOARD_PANELS.items():
        rows = panel(selected)
        part = rows.select(F.lit(name).alias("panel"), F.to_json(F.struct(*rows.columns)).alias("row"))
        out = part if out is None else out.unionByName(part)
    return out


def dashboard_refresh(spark: SparkSession, data_dir: str, t_from: str | None = None,
                      t_to: str | None = None, root: str | None = None) -> DataFrame:
    """Recompute all dashboard panels over the daily documents of a time range.

    A documents table in ``root`` is only read; without one it is written
    first.  The range read prunes to the dates it spans.  Without a range every
    date is read.
    """
    from .tables import read_documents, stored_documents
    table = stored_documents(spark, data_dir, root)
    if t_from is None or t_to is None:
        docs = read_documents(table)
    else:
        docs = table.scan(t_from, t_to)
    return refresh_panels(docs)


# Reference SQL (DuckDB) stating what the reports above return.
PRICE_STATS_BY_LOG_TYPE_SQL = with_stages("""
SELECT log_type, CAST(row_number() OVER (ORDER BY doc_count DESC, log_type) AS INTEGER) AS rank, * EXCLUDE (log_type)
FROM (
  SELECT log_type_name AS log_type, count(*) AS doc_count, avg(paying_price) AS avg_paying,
         quantile_cont(paying_price, 0.5) AS p50_paying, quantile_cont(paying_price, 0.99) AS p99_paying,
         sum(paying_price) AS sum_paying, avg(bidding_price) AS avg_bidding, min(bidding_price) AS min_bidding,
         max(bidding_price) AS max_bidding, sum(bidding_price) AS sum_bidding
  FROM daily_documents GROUP BY 1
) ORDER BY doc_count DESC, log_type LIMIT 5
""")
PRICES_OVER_TIME_SQL = with_stages("""
SELECT time_bucket(INTERVAL 2 HOUR, ts) AS bucket_start, count(*) AS documents,
       sum(paying_price) AS sum_paying, sum(bidding_price) AS sum_bidding
FROM daily_documents GROUP BY 1
""")
LOG_TYPES_OVER_TIME_SQL = with_stages("""
SELECT bucket_start, log_type, CAST(rank AS INTEGER) AS rank, doc_count FROM (
  SELECT *, row_number() OVER (PARTITION BY bucket_start ORDER BY doc_count DESC, log_type) AS rank FROM (
    SELECT time_bucket(INTERVAL 2 HOUR, ts) AS bucket_start, log_type_name AS log_type, count(*) AS doc_count
    FROM daily_documents GROUP BY 1, 2)
) WHERE rank <= 5
""")
KEYWORD_SPEND_BY_DAY_SQL = with_stages("""
SELECT keyword, event_date, count(*) AS documents, sum(paying_price) AS sum_paying,
       sum(bidding_price) AS sum_bidding
FROM (
  SELECT DISTINCT event_date, bid_id, paying_price, bidding_price, unnest(keywords) AS keyword FROM daily_documents
) WHERE keyword <> '' GROUP BY 1, 2
""")
ADVERTISER_DAILY_SPEND_SQL = with_stages("""
SELECT advertiser_id, event_date, count(*) AS documents, sum(paying_price) AS sum_paying,
       sum(bidding_price) AS sum_bidding
FROM daily_documents GROUP BY 1, 2
""")
EXCHANGE_BID_MARGIN_SQL = with_stages("""
SELECT exchange_id, exchange_name, count(*) AS documents, sum(paying_price) AS sum_paying,
       sum(bidding_price) AS sum_bidding,
       CASE WHEN sum(bidding_price) <> 0 THEN sum(paying_price) / sum(bidding_price) END AS pay_ratio
FROM daily_documents GROUP BY 1, 2
""")
AD_SLOT_SIZE_MIX_SQL = with_stages("""
SELECT exchange_id, ad_slot_width, ad_slot_height, count(*) AS documents, avg(paying_price) AS avg_paying
FROM daily_documents GROUP BY 1, 2, 3
""")
KEYWORD_TREND_BY_DAY_SQL = with_stages("""
SELECT keyword, event_date, count(*) AS documents FROM (
  SELECT DISTINCT event_date, bid_id, unnest(keywords) AS keyword FROM daily_documents
) WHERE keyword <> '' GROUP BY 1, 2
""")
TOP_KEYWORDS_BY_CITY_SQL = with_stages("""
SELECT c.city_name, c.city_rank, c.city_docs, k.keyword, CAST(k.keyword_rank AS INTEGER) AS keyword_rank,
       k.keyword_docs
FROM (SELECT *, row_number() OVER (PARTITION BY city_name ORDER BY keyword_docs DESC, keyword) AS keyword_rank
      FROM city_keywords) k
JOIN ranked_cities c USING (city_name) WHERE k.keyword_rank <= 10
""", [("ranked_cities", """
  SELECT *, CAST(row_number() OVER (ORDER BY city_docs DESC, city_name) AS INTEGER) AS city_rank FROM (
    SELECT city_name, count(*) AS city_docs FROM daily_documents GROUP BY 1
    ORDER BY city_docs DESC, city_name LIMIT 5)"""),
      ("city_keywords", """
  SELECT city_name, keyword, count(*) AS keyword_docs FROM (
    SELECT DISTINCT d.event_date, d.bid_id, d.city_name, unnest(d.keywords) AS keyword
    FROM daily_documents d JOIN ranked_cities USING (city_name))
  WHERE keyword <> '' GROUP BY 1, 2""")])
GEO_GRID_COUNTS_SQL = with_stages("""
SELECT CASE WHEN NOT missing THEN substr('0123456789bcdefghjkmnpqrstuvwxyz', c1 + 1, 1)
                                || substr('0123456789bcdefghjkmnpqrstuvwxyz', c2 + 1, 1) END AS geohash,
       count(*) AS doc_count
FROM (
  SELECT missing, ((x >> 4) & 1) * 16 + ((y >> 4) & 1) * 8 + ((x >> 3) & 1) * 4 + ((y >> 3) & 1) * 2 + ((x >> 2) & 1) AS c1,
         ((y >> 2) & 1) * 16 + ((x >> 1) & 1) * 8 + ((y >> 1) & 1) * 4 + (x & 1) * 2 + (y & 1) AS c2
  FROM (
    SELECT lat IS NULL OR lon IS NULL AS missing,
           CAST(least(greatest(floor((lon + 180.0) / 360.0 * 32.0), 0), 31) AS BIGINT) AS x,
           CAST(least(greatest(floor((lat + 90.0) / 180.0 * 32.0), 0), 31) AS BIGINT) AS y
    FROM daily_documents)
) GROUP BY 1
""")  # a document whose city has no coordinates counts under a NULL cell
