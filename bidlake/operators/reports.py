"""Dashboard reports over daily search documents.

Every report takes the documents table (one document per UTC date and bid
id, prices as doubles) and aggregates it; a terms bucket counts documents.
Group tables are tiny next to the documents, so the only heavy step in each
report is one partial-then-final aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import geohash
from ..sources.tables import staged
from .percentiles import exact_percentiles
from .topk import last_k_by_name, top_k, top_k_per_group

BUCKET = "2 hours"


def time_bucket(ts: str = "ts", width: str = BUCKET):
    """Start of the fixed-width bucket of an instant, aligned to 00:00 UTC."""
    return F.window(F.col(ts), width)["start"]


def price_stats_by_log_type(docs: DataFrame, k: int = 5) -> DataFrame:
    """For the ``k`` most frequent log-type names: count and price statistics.

    Percentiles are exact and continuous; only those of the ``k`` log types are
    worked out, in memory that does not grow with the number of distinct prices.
    """
    prices = staged(docs.sparkSession, docs.select(F.col("ext_log_type.name").alias("log_type"), "paying_price", "bidding_price"),
                    "log-type-prices")
    stats = (prices.groupBy("log_type")
             .agg(F.count("*").alias("doc_count"),
                  F.avg("paying_price").alias("avg_paying"),
                  F.sum("paying_price").alias("sum_paying"),
                  F.avg("bidding_price").alias("avg_bidding"),
                  F.min("bidding_price").alias("min_bidding"),
                  F.max("bidding_price").alias("max_bidding"),
                  F.sum("bidding_price").alias("sum_bidding")))
    ranked = staged(docs.sparkSession, top_k(stats, "log_type", "doc_count", k), "top-log-types")
    same = F.col("log_type").eqNullSafe(F.col("name"))
    shown = (prices.join(F.broadcast(ranked.select(F.col("log_type").alias("name"))), same)
             .select("name", F.col("paying_price").alias("value")))
    return (ranked.join(F.broadcast(exact_percentiles(shown, [0.5, 0.99])), same)
            .select("log_type", "rank", "doc_count", "avg_paying", F.col("percentiles")[0].alias("p50_paying"),
                    F.col("percentiles")[1].alias("p99_paying"), "sum_paying", "avg_bidding", "min_bidding", "max_bidding",
                    "sum_bidding"))


def geo_grid_counts(docs: DataFrame, precision: int = 2) -> DataFrame:
    """Documents per geohash cell of their city's location.

    A known city stored without coordinates gives no cell; its documents
    are counted under a NULL cell, so the counts still sum to all documents.
    """
    cell = geohash(F.col("location.lat"), F.col("location.lon"), precision)
    return docs.groupBy(cell.alias("geohash")).agg(F.count("*").alias("doc_count"))


def prices_over_time(docs: DataFrame, width: str = BUCKET) -> DataFrame:
    """Paying and bidding price sums per time bucket; empty buckets are absent."""
    return (docs.groupBy(time_bucket("ts", width).alias("bucket_start"))
            .agg(F.count("*").alias("documents"), F.sum("paying_price").alias("sum_paying"),
                 F.sum("bidding_price").alias("sum_bidding")))


def log_types_over_time(docs: DataFrame, k: int = 5, width: str = BUCKET) -> DataFrame:
    """Within each time bucket, the ``k`` most frequent log-type names."""
    counts = (docs.groupBy(time_bucket("ts", width).alias("bucket_start"),
                           F.col("ext_log_type.name").alias("log_type"))
              .agg(F.count("*").alias("doc_count")))
    return (top_k_per_group(counts, "bucket_start", "log_type", "doc_count", k)
            .select("bucket_start", "log_type", "rank", "doc_count"))


def top_terms(docs: DataFrame, field: str, name: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent values of a document field."""
    counts = docs.groupBy(F.col(field).alias(name)).agg(F.count("*").alias("doc_count"))
    return top_k(counts, name, "doc_count", k).select(name, "rank", "doc_count")


def top_operating_systems(docs: DataFrame, k: int = 5) -> DataFrame:
    return top_terms(docs, "ext_user_agent.os_name", "os_name", k)


def top_devices(docs: DataFrame, k: int = 5) -> DataFrame:
    return top_terms(docs, "ext_user_agent.device", "device", k)


def top_browsers(docs: DataFrame, k: int = 5) -> DataFrame:
    return top_terms(docs, "ext_user_agent.ua_family", "ua_family", k)


def _outer_devices(docs: DataFrame, k: int) -> DataFrame:
    devices = docs.select(F.col("ext_user_agent.device").alias("device"))
    return last_k_by_name(devices, "device", k, "device_rank")


def top_browsers_by_device(docs: DataFrame, k_devices: int = 5, k_families: int = 5) -> DataFrame:
    """The ``k_devices`` device names that sort last; in each, the top families."""
    outer = _outer_devices(docs, k_devices)
    counts = (docs.groupBy(F.col("ext_user_agent.device").alias("device"),
                           F.col("ext_user_agent.ua_family").alias("ua_family"))
              .agg(F.count("*").alias("doc_count")))
    inner = top_k_per_group(counts.join(F.broadcast(outer), "device"), "device", "ua_family",
                            "doc_count", k_families, "family_rank")
    return inner.select("device", "device_rank", "ua_family", "family_rank", "doc_count")


def top_ad_slots_by_device(docs: DataFrame, k_devices: int = 5, k_slots: int = 10) -> DataFrame:
    """The ``k_devices`` device names that sort last; in each, the ad slots of
    highest average paying price."""
    outer = _outer_devices(docs, k_devices)
    slots = (docs.groupBy(F.col("ext_user_agent.device").alias("device"), "ad_slot_id")
             .agg(F.avg("paying_price").alias("avg_paying"), F.count("*").alias("documents")))
    inner = top_k_per_group(slots.join(F.broadcast(outer), "device"), "device", "ad_slot_id",
                            "avg_paying", k_slots, "slot_rank")
    return inner.select("device", "device_rank", "ad_slot_id", "slot_rank", "avg_paying", "documents")


def doc_keywords(docs: DataFrame) -> DataFrame:
    """One row per document and distinct non-empty keyword of its user tags."""
    kw = F.explode(F.array_distinct(F.col("ext_user_tags.keywords"))).alias("keyword")
    return docs.select("*", kw).where(F.col("keyword") != "")


def top_keywords_by_city(docs: DataFrame, k_cities: int = 5, k_keywords: int = 10) -> DataFrame:
    """Top city names by documents and, in each, the keywords in most documents.

    The outer ranking is computed first; only documents of the chosen cities
    are exploded into keywords (a broadcast semi-join against k rows).
    """
    named = docs.select(F.col("ext_city.name").alias("city_name"), "ext_user_tags")
    cities = named.groupBy("city_name").agg(F.count("*").alias("city_docs"))
    best = top_k(cities, "city_name", "city_docs", k_cities, "city_rank")
    chosen = named.join(F.broadcast(best.select("city_name")), "city_name", "left_semi")
    counts = (doc_keywords(chosen).groupBy("city_name", "keyword")
              .agg(F.count("*").alias("keyword_docs")))
    ranked = top_k_per_group(counts, "city_name", "keyword", "keyword_docs", k_keywords, "keyword_rank")
    return (ranked.join(F.broadcast(best), "city_name")
            .select("city_name", "city_rank", "city_docs", "keyword", "keyword_rank", "keyword_docs"))


def keyword_trend_by_day(docs: DataFrame) -> DataFrame:
    """Documents per keyword and UTC day (a keyword counts once per document)."""
    return (doc_keywords(docs.select("event_date", "ext_user_tags"))
            .groupBy("keyword", "event_date").agg(F.count("*").alias("documents")))


def keyword_spend_by_day(docs: DataFrame) -> DataFrame:
    """Documents and price sums per keyword and UTC day.

    A document counts once for each distinct keyword of its user tags, so
    the spend attributed to keywords can exceed the day's total spend.
    """
    kw = doc_keywords(docs.select("event_date", "ext_user_tags", "paying_price", "bidding_price"))
    return (kw.groupBy("keyword", "event_date")
            .agg(F.count("*").alias("documents"), F.sum("paying_price").alias("sum_paying"),
                 F.sum("bidding_price").alias("sum_bidding")))


def advertiser_daily_spend(docs: DataFrame) -> DataFrame:
    """Paying and bidding price sums per advertiser and UTC day."""
    return (docs.groupBy("advertiser_id", "event_date")
            .agg(F.count("*").alias("documents"), F.sum("paying_price").alias("sum_paying"),
                 F.sum("bidding_price").alias("sum_bidding")))


def exchange_bid_margin(docs: DataFrame) -> DataFrame:
    """Paid against bid prices per ad exchange."""
    g = (docs.groupBy(F.col("ext_ad_exchange.id").alias("exchange_id"),
                      F.col("ext_ad_exchange.name").alias("exchange_name"))
         .agg(F.count("*").alias("documents"), F.sum("paying_price").alias("sum_paying"),
              F.sum("bidding_price").alias("sum_bidding")))
    ratio = F.when(F.col("sum_bidding") != 0, F.col("sum_paying") / F.col("sum_bidding"))
    return g.withColumn("pay_ratio", ratio)


def ad_slot_size_mix(docs: DataFrame) -> DataFrame:
    """Documents and average paying price per exchange and ad-slot size."""
    return (docs.groupBy(F.col("ext_ad_exchange.id").alias("exchange_id"), "ad_slot_width",
                         "ad_slot_height")
            .agg(F.count("*").alias("documents"), F.avg("paying_price").alias("avg_paying")))


def approx_price_percentiles(docs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 of paying price per log-type name.

    ``percentile_approx`` keeps a fixed-size quantile sketch per group, so a
    group of any size costs bounded memory; its rank error is at most
    ``n / accuracy``.
    """
    return (docs.groupBy(F.col("ext_log_type.name").alias("log_type"))
            .agg(F.count("*").alias("doc_count"),
                 F.percentile_approx("paying_price", [0.5, 0.95, 0.99], accuracy).alias("_p"))
            .select("log_type", "doc_count", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"),
                    F.col("_p")[2].alias("p99")))
