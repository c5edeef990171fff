"""Keyword-attendance jobs over a folder's bid log, dictionaries and places."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import activity as A
from ..operators import attendance as T
from ..functions.keywords import usable_keyword
from ..session import shared_dir
from ..sources.places import flatten_events, latest_pages, read_event_pages, read_places
from ..sources.tables import staged
from .ingest import radius_m
from .pipeline import BidLog, with_stages


class Attendance:
    """The stages of the keyword-attendance job for one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.log = BidLog(spark, data_dir)
        self.data_dir = data_dir

    def tag_ids(self) -> DataFrame:
        return A.city_date_tag_ids(self.log.valid().select("city", "ts", "user_tags"))

    def day_keywords(self) -> DataFrame:
        tags = self.log.enricher.dimension("dict_user_tags", self.log.dicts.user_tags)
        return T.city_date_keywords(self.tag_ids(), tags)

    def radius(self) -> DataFrame:
        c = self.log.dicts.cities
        return c.select(F.col("id").alias("city_id"), radius_m(F.col("area")).alias("radius_m"))

    def places_found(self, day_keywords: DataFrame | None = None) -> DataFrame:
        dk = day_keywords if day_keywords is not None else self.day_keywords()
        pairs = dk.select("city_id", F.explode("keywords").alias("keyword")).distinct()
        cities = self.log.dicts.cities
        return T.keyword_places(pairs, cities, self.radius(), read_places(self.spark, self.data_dir))

    def keyword_attendance(self, day_keywords: DataFrame | None = None) -> DataFrame:
        found = self.places_found(day_keywords)
        return T.keyword_attendance(found, T.place_attendance(read_event_pages(self.spark, self.data_dir)))

    def city_date_attendance(self) -> DataFrame:
        dk = staged(self.spark, self.day_keywords(), "day-keywords")
        return T.city_date_attendance(dk, self.keyword_attendance(dk))


def city_date_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted usable keywords of each city-day's user tags."""
    return Attendance(spark, data_dir).day_keywords()


def keyword_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 50 nearest places per city and keyword within the city's radius."""
    return Attendance(spark, data_dir).places_found()


def keyword_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places found and summed event attendance per city and keyword."""
    return Attendance(spark, data_dir).keyword_attendance()


def city_date_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and per-keyword attendance of each city-day."""
    return Attendance(spark, data_dir).city_date_attendance()


def flatten_place_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of each place's latest stored response, one row per event."""
    return flatten_events(latest_pages(read_event_pages(spark, data_dir)))


def keyword_attendance_batch(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                             tag_ids_dir: str | None = None) -> DataFrame:
    """Batch job: write city-day tag ids and the city-day attendance table.

    The tag-id records are written first and the rest of the chain reads
    them back, which cuts the lineage to the raw log.  Re-running overwrites
    both outputs with the same rows.
    """
    job = Attendance(spark, data_dir)
    tag_target = tag_ids_dir or shared_dir(spark, "city-date-tag-ids")
    job.tag_ids().write.mode("overwrite").parquet(tag_target)
    tag_ids = spark.read.parquet(tag_target)
    tags = job.log.enricher.dimension("dict_user_tags", job.log.dicts.user_tags)
    dk = T.city_date_keywords(tag_ids, tags)
    result = T.city_date_attendance(dk, job.keyword_attendance(dk))
    target = output_dir or shared_dir(spark, "city-date-attendance")
    result.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def recommend_local_events(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The best attended upcoming events near each user's city that match the keywords of the user's tags.

    A user's city is that of the latest event; events count as upcoming after the
    latest event time of the log.  The log is parsed once, into one row per user
    and tag.
    """
    job = Attendance(spark, data_dir)
    last = F.max(F.struct("ts", "bid_id", "city")).alias("last")
    seen = staged(spark, job.log.valid().groupBy("ipinyou_id", F.col("user_tags").alias("tag_id")).agg(last), "user-tags")
    city = seen.groupBy("ipinyou_id").agg(F.max("last")["city"].alias("city_id"))
    user_tags = seen.select("ipinyou_id", "tag_id").join(city, "ipinyou_id")

    tags = job.log.dicts.user_tags
    keywords = (tags.select(F.col("id").alias("tag_id"), F.explode("keywords").alias("keyword"))
                .where(usable_keyword(F.col("keyword"))).distinct())
    pairs = (user_tags.select("city_id", "tag_id").distinct()
             .join(job.log.enricher.dimension("dict_user_tags", keywords), "tag_id").select("city_id", "keyword").distinct())
    found = T.keyword_places(pairs, job.log.dicts.cities, job.radius(), read_places(spark, data_dir))
    as_of = seen.select(F.max("last.ts")).scalar()
    return T.recommend_events(user_tags, keywords, found, T.upcoming_events(flatten_place_events(spark, data_dir), as_of), k)


# Reference SQL (DuckDB) for the keyword and response-flattening steps.
CITY_DATE_KEYWORDS_SELECT = """
SELECT city_id, event_date,
       coalesce(list_sort(list_distinct(list(keyword) FILTER (WHERE keyword = '*' OR (length(keyword) > 2
                 AND NOT regexp_matches(keyword, '[0-9]'))))), []::VARCHAR[]) AS keywords
FROM (
  SELECT d.city_id, d.event_date, unnest(CASE WHEN t.id IS NULL THEN [NULL]::VARCHAR[]
                                               WHEN len(t.keywords) = 0 THEN [NULL]::VARCHAR[]
                                               ELSE t.keywords END) AS keyword
  FROM (SELECT city AS city_id, CAST(ts AS DATE) AS event_date, user_tags FROM valid_events) d
  LEFT JOIN latest_tags t ON d.user_tags = t.id
) GROUP BY 1, 2
"""
CITY_DATE_KEYWORDS_SQL = with_stages(CITY_DATE_KEYWORDS_SELECT)

# Every (city, keyword, place) within the radius, by brute force over all places.
KEYWORD_PLACES_SELECT = r"""
SELECT city_id, keyword, place_id, distance_m, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY city_id, keyword ORDER BY distance_m, place_id) AS rank FROM (
    SELECT p.city_id, p.keyword, pl.place_id,
           2 * 6371000.0 * asin(least(1.0, sqrt(
             pow(sin((radians(pl.latitude) - radians(p.c_lat)) / 2), 2)
             + cos(radians(p.c_lat)) * cos(radians(pl.latitude))
               * pow(sin((radians(pl.longitude) - radians(p.c_lon)) / 2), 2)))) AS distance_m,
           p.radius_m
    FROM (
      SELECT DISTINCT k.city_id, k.keyword, CAST(c.latitude AS DOUBLE) AS c_lat, CAST(c.longitude AS DOUBLE) AS c_lon,
             CAST(floor(sqrt(CAST(c.area AS DOUBLE))) * 1000 AS INTEGER) AS radius_m
      FROM (SELECT city_id, unnest(keywords) AS keyword FROM city_date_keywords) k
      JOIN latest_cities c ON k.city_id = c.id
      WHERE c.latitude IS NOT NULL AND c.longitude IS NOT NULL AND c.area IS NOT NULL
    ) p
    JOIN places pl ON pl.latitude IS NOT NULL AND pl.longitude IS NOT NULL
      AND (p.keyword = '*' OR list_contains(string_split_regex(lower(pl.name), '\s+'), lower(trim(p.keyword))))
  ) WHERE distance_m <= radius_m
) WHERE rank <= 50
"""
KEYWORD_PLACES_SQL = with_stages("SELECT * FROM keyword_places",
                                 [("city_date_keywords", CITY_DATE_KEYWORDS_SELECT),
                                  ("keyword_places", KEYWORD_PLACES_SELECT)])
KEYWORD_ATTENDANCE_SQL = with_stages("""
SELECT k.city_id, k.keyword, count(*) AS places, CAST(coalesce(sum(a.attendance), 0) AS BIGINT) AS attendance
FROM keyword_places k LEFT JOIN (
  SELECT place_id, sum(coalesce(e.attending_count, 0)) AS attendance FROM (
    SELECT place_id, unnest(from_json(body, '{"events": {"data": [{"attending_count": "INTEGER"}]}}').events.data) AS e
    FROM place_event_pages
    QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY fetched_at DESC, body DESC) = 1
  ) GROUP BY 1
) a USING (place_id)
GROUP BY 1, 2
""", [("city_date_keywords", CITY_DATE_KEYWORDS_SELECT), ("keyword_places", KEYWORD_PLACES_SELECT)])
FLATTEN_PLACE_EVENTS_SQL = """
WITH latest AS (
  SELECT place_id, timezone('UTC', fetched_at) AS fetched_at, body FROM place_event_pages
  QUALIFY row_number() OVER (PARTITION BY place_id ORDER BY fetched_at DESC, body DESC) = 1
), ev AS (
  SELECT place_id, fetched_at,
         unnest(from_json(body, '{"events": {"data": [{"id": "VARCHAR", "name": "VARCHAR",
                "start_time": "VARCHAR", "attending_count": "INTEGER"}]}}').events.data) AS e
  FROM latest
)
SELECT place_id, fetched_at, e.id AS event_id, e.name AS event_name,
       timezone('UTC', try_strptime(e.start_time, '%Y-%m-%dT%H:%M:%S%z')) AS start_time,
       e.attending_count AS attending_count
FROM ev
"""

# Every user's keywords and every event that they lead to, by brute force.
USER_KEYWORDS_SELECT = """
SELECT DISTINCT u.ipinyou_id, u.city_id, t.keyword FROM (
  SELECT *, first_value(city) OVER (PARTITION BY ipinyou_id ORDER BY ts DESC, bid_id DESC) AS city_id FROM valid_events
) u JOIN (SELECT id, unnest(keywords) AS keyword FROM latest_tags) t ON u.user_tags = t.id
WHERE t.keyword = '*' OR (length(t.keyword) > 2 AND NOT regexp_matches(t.keyword, '[0-9]'))
"""
RECOMMEND_LOCAL_EVENTS_SQL = with_stages("""
SELECT ipinyou_id, place_id, event_id, CAST(rank AS INTEGER) AS rank, event_name, start_time, attending_count FROM (
  SELECT *, row_number() OVER (PARTITION BY ipinyou_id ORDER BY coalesce(attending_count, 0) DESC, start_time, place_id,
                               event_id) AS rank
  FROM (SELECT DISTINCT u.ipinyou_id, e.place_id, e.event_id, e.event_name, e.start_time, e.attending_count
        FROM user_keywords u JOIN keyword_places p USING (city_id, keyword) JOIN place_events e USING (place_id)
        WHERE e.start_time > (SELECT max(ts) FROM valid_events))
) WHERE rank <= 5
""", [("user_keywords", USER_KEYWORDS_SELECT),
      ("city_date_keywords", "SELECT city_id, list(DISTINCT keyword) AS keywords FROM user_keywords GROUP BY 1"),
      ("keyword_places", KEYWORD_PLACES_SELECT), ("place_events", FLATTEN_PLACE_EVENTS_SQL)])
