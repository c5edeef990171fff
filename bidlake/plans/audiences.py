"""Audiences to advertise to, found in the bid log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keywords import usable_keyword
from ..operators.audiences import lookalikes
from ..sources.tables import staged
from .pipeline import BidLog, with_stages

CONVERSION = 4


def lookalike_audience(spark: SparkSession, data_dir: str, size: int = 100, log_type: int = CONVERSION) -> DataFrame:
    """For every advertiser, the users most like its converted users in their tags' keywords, but not converted yet."""
    log = BidLog(spark, data_dir)
    # one row per user, tag and advertiser converted for (null for none)
    seen = staged(spark, log.valid().select(
        "ipinyou_id", F.col("user_tags").alias("tag_id"), (F.col("stream_id") == log_type).alias("converted"),
        F.when(F.col("stream_id") == log_type, F.col("advertiser_id")).alias("advertiser_id")).distinct(), "user-tags")
    keywords = (log.dicts.user_tags.select(F.col("id").alias("tag_id"), F.explode("keywords").alias("keyword"))
                .where(usable_keyword(F.col("keyword"))).distinct())
    interests = staged(spark, seen.select("ipinyou_id", "tag_id").distinct()
                       .join(log.enricher.dimension("dict_user_tags", keywords), "tag_id")
                       .select("ipinyou_id", "keyword").distinct(), "interests")
    return lookalikes(interests, seen.where("converted").select("advertiser_id", "ipinyou_id").distinct(), size)


# Reference SQL (DuckDB): every user scored for every advertiser, keyword by keyword.
LOOKALIKE_AUDIENCE_SQL = with_stages("""
SELECT advertiser_id, ipinyou_id, CAST(row_number() OVER (PARTITION BY advertiser_id ORDER BY total / size DESC, ipinyou_id) AS INTEGER) AS rank,
       total / (size * n) AS score, shared_keywords
FROM (
  SELECT h.advertiser_id, i.ipinyou_id, any_value(i.size) AS size, sum(h.holders) AS total, count(*) AS shared_keywords, any_value(c.n) AS n
  FROM (SELECT *, count(*) OVER (PARTITION BY ipinyou_id) AS size FROM interests) i
  JOIN (SELECT advertiser_id, keyword, count(*) AS holders FROM converters JOIN interests USING (ipinyou_id) GROUP BY 1, 2) h USING (keyword)
  JOIN (SELECT advertiser_id, count(*) AS n FROM converters GROUP BY 1) c ON c.advertiser_id = h.advertiser_id
  WHERE NOT EXISTS (FROM converters x WHERE x.advertiser_id = h.advertiser_id AND x.ipinyou_id = i.ipinyou_id)
  GROUP BY 1, 2)
QUALIFY rank <= 100
""", [("interests", """
SELECT DISTINCT v.ipinyou_id, t.keyword
FROM valid_events v JOIN (SELECT id, unnest(keywords) AS keyword FROM latest_tags) t ON v.user_tags = t.id
WHERE t.keyword = '*' OR (length(t.keyword) > 2 AND NOT regexp_matches(t.keyword, '[0-9]'))"""),
      ("converters", "SELECT DISTINCT advertiser_id, ipinyou_id FROM valid_events WHERE stream_id = 4")])
