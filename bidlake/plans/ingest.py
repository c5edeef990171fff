"""Ingest-side jobs: reading, parsing, validating and enriching the bid log.

Each function takes ``(spark, data_dir)`` and returns a DataFrame over the
whole stored bid log of that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.enrich import MISS_NAMES
from ..operators.parse import EVENT_COLUMNS, is_valid_event
from ..session import ensure_conf, shared_dir
from ..sources.bid_log import dedupe_replayed_records as _dedupe
from ..sources.bid_log import read_bid_log
from ..sources.dictionaries import LOADERS, Dictionaries, dict_last_wins_report
from ..functions.parsing import event_time
from .pipeline import ARRIVAL, TAG_KEYWORDS_SQL, BidLog, with_stages


def dedupe_replayed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream records stored more than once, kept once per (partition, offset)."""
    ensure_conf(spark)
    return _dedupe(read_bid_log(spark, data_dir))


def parse_bid_log(spark: SparkSession, data_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Typed 22-field events of every line that parses (repeats included).

    Lines that fail go to ``rejects_dir`` (a Parquet table of partition,
    offset, value and reason); a fresh folder under the shared checkpoint
    area is used when none is given.
    """
    log = BidLog(spark, data_dir)
    target = rejects_dir or shared_dir(spark, "parse-rejects")
    log.rejects().write.mode("overwrite").parquet(target)
    return log.parsed()


def parse_rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines counted by the first reason they fail."""
    return BidLog(spark, data_dir).rejects().groupBy("reason").agg(F.count("*").alias("records"))


def normalize_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct time text of the log and the instant it denotes (or NULL)."""
    raw = read_bid_log(spark, data_dir)
    fields = F.split(F.col("value"), "\t", -1)
    texts = (raw.where(F.size(fields) >= 2).select(F.get(fields, 1).alias("raw_ts")).distinct())
    return texts.select("raw_ts", event_time("raw_ts").alias("ts"))


def filter_valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed events that name a user and have a nonzero log type."""
    return BidLog(spark, data_dir).valid()


def _enrich_one(spark, data_dir, steps, columns) -> DataFrame:
    log = BidLog(spark, data_dir)
    out = log.valid()
    for step in steps:
        out = step(log.enricher, out)
    return out.select(*columns)


def enrich_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid event with its city record, or the default on a miss."""
    return _enrich_one(spark, data_dir, [lambda e, d: e.with_city(d)],
                       ["partition", "offset", "bid_id", "city", "ext_city"])


def enrich_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid event with the state of its matched city, or the default."""
    return _enrich_one(spark, data_dir, [lambda e, d: e.with_city(d), lambda e, d: e.with_state(d)],
                       ["partition", "offset", "bid_id", "region", "ext_state"])


def enrich_log_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid event with its log-type record, or the default."""
    return _enrich_one(spark, data_dir, [lambda e, d: e.with_log_type(d)],
                       ["partition", "offset", "bid_id", "stream_id", "ext_log_type"])


def enrich_ad_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid event with its ad-exchange record, or the default."""
    return _enrich_one(spark, data_dir, [lambda e, d: e.with_ad_exchange(d)],
                       ["partition", "offset", "bid_id", "ad_exchange", "ext_ad_exchange"])


def enrich_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid event with its user-tag record and keyword list, or the default."""
    return _enrich_one(spark, data_dir, [lambda e, d: e.with_user_tags(d)],
                       ["partition", "offset", "bid_id", "user_tags", "ext_user_tags"])


def classify_user_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agent type, browser family, operating system and device of every valid event."""
    log = BidLog(spark, data_dir)
    out = log.enricher.with_user_agent(log.valid())
    return out.select("partition", "offset", "bid_id", "user_agent",
                      F.col("ext_user_agent.ua_type").alias("ua_type"),
                      F.col("ext_user_agent.ua_family").alias("ua_family"),
                      F.col("ext_user_agent.os_name").alias("os_name"),
                      F.col("ext_user_agent.device").alias("device"))


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 28-column enriched event (plus stream position) of every valid event."""
    return BidLog(spark, data_dir).enriched()


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched events as search documents (double prices, keywords, location)."""
    return BidLog(spark, data_dir).documents()


def distinct_event_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC dates on which valid events occurred."""
    return BidLog(spark, data_dir).valid().select(F.to_date("ts").alias("event_date")).distinct()


def enrichment_miss_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dictionary: valid events, how many missed it, and the miss rate."""
    flagged = BidLog(spark, data_dir).enriched(flag_misses=True)
    totals = flagged.agg(F.count("*").alias("valid_events"),
                         *[F.count_if(F.col(f"{n}_miss")).alias(n) for n in MISS_NAMES])
    stack = ", ".join(f"'{n}', `{n}`" for n in MISS_NAMES)
    long = totals.selectExpr("valid_events", f"stack({len(MISS_NAMES)}, {stack}) as (dictionary, misses)")
    return long.select("dictionary", "valid_events", F.col("misses").cast("bigint").alias("misses"),
                       (F.col("misses") / F.col("valid_events")).alias("miss_rate"))


STAGES = ["read", "rejected", "parsed", "filtered_out", "valid",
          "city_miss", "state_miss", "log_type_miss", "ad_exchange_miss", "tag_miss"]


def ingest_with_stage_counts(log: BidLog, target: str) -> dict[str, int]:
    """Write the enriched valid events to ``target`` and count every stage.

    The counts are Spark observations attached to the plan, so they are
    gathered by the same pass that writes the table - no extra scans.
    """
    lines_obs = Observation("ingest_lines")
    miss_obs = Observation("ingest_misses")
    lines = log.lines().observe(
        lines_obs,
        F.count(F.lit(1)).alias("read"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
        F.count_if(F.col("reject_reason").isNull()).alias("parsed"),
        F.count_if(F.col("reject_reason").isNull() & ~F.coalesce(is_valid_event(), F.lit(False)))
        .alias("filtered_out"),
        F.count_if(F.col("reject_reason").isNull() & F.coalesce(is_valid_event(), F.lit(False)))
        .alias("valid"))
    valid = lines.where(F.col("reject_reason").isNull()).where(is_valid_event()) \
        .select(*ARRIVAL, *EVENT_COLUMNS)
    flagged = log.enricher.enrich(valid, flag_misses=True).observe(
        miss_obs,
        F.count_if("city_miss").alias("city_miss"),
        F.count_if("state_miss").alias("state_miss"),
        F.count_if("log_type_miss").alias("log_type_miss"),
        F.count_if("ad_exchange_miss").alias("ad_exchange_miss"),
        F.count_if("user_tags_miss").alias("tag_miss"))
    flagged.drop(*[f"{n}_miss" for n in MISS_NAMES]).write.mode("overwrite").parquet(target)
    counts = dict(lines_obs.get)
    counts.update(miss_obs.get)
    return {k: int(counts.get(k, 0) or 0) for k in STAGES}


def stage_row_counts(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Rows entering and leaving each ingest stage, observed during the ingest write."""
    log = BidLog(spark, data_dir)
    counts = ingest_with_stage_counts(log, target or shared_dir(spark, "ingest-events"))
    return spark.createDataFrame([(s, counts[s]) for s in STAGES], "stage string, row_count bigint")


LAG_BUCKETS = [("negative", None, 0), ("under_1s", 0, 1_000), ("1s_1m", 1_000, 60_000),
               ("1m_10m", 60_000, 600_000), ("10m_1h", 600_000, 3_600_000),
               ("1h_6h", 3_600_000, 21_600_000), ("6h_plus", 21_600_000, None)]


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after their event time parsed records arrive, in lag buckets."""
    parsed = BidLog(spark, data_dir).parsed(extra=ARRIVAL)
    lag_ms = F.unix_micros("arrival_ts") - F.unix_micros("ts")
    bucket = None
    for name, lo, hi in LAG_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (lag_ms >= F.lit(lo * 1000))
        if hi is not None:
            cond = cond & (lag_ms < F.lit(hi * 1000))
        bucket = F.when(cond, F.lit(name)) if bucket is None else bucket.when(cond, F.lit(name))
    counts = parsed.groupBy(bucket.alias("lag_bucket")).agg(F.count("*").alias("records"))
    # the bucket table has at most seven rows, so a global window over it is cheap
    total = F.sum("records").over(Window.partitionBy())
    return counts.select("lag_bucket", "records", (F.col("records") / total).alias("share"))


def load_tag_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user-tag dictionary with keyword lists split on commas."""
    return LOADERS["dict_user_tags"](spark, data_dir)


def load_city_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city dictionary bound by name, with float measures."""
    return LOADERS["dict_cities"](spark, data_dir)


def load_state_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state dictionary bound by name."""
    return LOADERS["dict_states"](spark, data_dir)


def load_log_type_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log-type dictionary."""
    return LOADERS["dict_log_types"](spark, data_dir)


def load_exchange_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ad-exchange dictionary with a one-byte id."""
    return LOADERS["dict_ad_exchanges"](spark, data_dir)


def dict_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dictionary, each id and the line number of its winning (last) row."""
    ensure_conf(spark)
    return dict_last_wins_report(Dictionaries(spark, data_dir))


def city_search_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search radius of each city: whole part of sqrt(area), times 1000 metres."""
    ensure_conf(spark)
    cities = Dictionaries(spark, data_dir).cities
    return cities.select(F.col("id").alias("city_id"), radius_m(F.col("area")).alias("radius_m"))


def radius_m(area):
    """``floor(sqrt(area)) * 1000``: truncation comes before the multiplication."""
    return (F.floor(F.sqrt(area.cast("double"))) * 1000).cast("int")


# Reference SQL (DuckDB) stating what the jobs above return.
DEDUPE_REPLAYED_RECORDS_SQL = """
SELECT DISTINCT "partition", "offset", timezone('UTC', arrival_ts) AS arrival_ts, key, value FROM bid_log_raw
"""
PARSE_BID_LOG_SQL = with_stages("""
SELECT * EXCLUDE (arrival_ts, value, reject_reason) FROM parsed_lines WHERE reject_reason IS NULL
""")
PARSE_REJECTS_BY_REASON_SQL = with_stages("""
SELECT reject_reason AS reason, count(*) AS records FROM parsed_lines
WHERE reject_reason IS NOT NULL GROUP BY 1
""")
NORMALIZE_EVENT_TIME_SQL = """
SELECT raw_ts,
  CASE WHEN raw_ts LIKE '201%' THEN
         CASE WHEN regexp_full_match(raw_ts, '[0-9]{17}') THEN try_strptime(raw_ts, '%Y%m%d%H%M%S%g') END
       WHEN regexp_full_match(raw_ts, '-?[0-9]+')
            AND try_cast(raw_ts AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
         THEN make_timestamp(try_cast(raw_ts AS BIGINT) * 1000) END AS ts
FROM (SELECT DISTINCT string_split(value, chr(9))[2] AS raw_ts FROM bid_log_raw
      WHERE len(string_split(value, chr(9))) >= 2)
"""
FILTER_VALID_EVENTS_SQL = with_stages("SELECT * EXCLUDE (arrival_ts) FROM valid_events")
DISTINCT_EVENT_DATES_SQL = with_stages("SELECT DISTINCT CAST(ts AS DATE) AS event_date FROM valid_events")
ENRICHMENT_MISS_RATES_SQL = with_stages("""
SELECT dictionary, valid_events, misses, misses / valid_events AS miss_rate FROM (
  SELECT count(*) AS valid_events, sum(city_miss::INT)::BIGINT AS city, sum(state_miss::INT)::BIGINT AS state,
         sum(log_type_miss::INT)::BIGINT AS log_type, sum(ad_exchange_miss::INT)::BIGINT AS ad_exchange,
         sum(user_tags_miss::INT)::BIGINT AS user_tags
  FROM enriched_flat
) UNPIVOT (misses FOR dictionary IN (city, state, log_type, ad_exchange, user_tags))
""")
STAGE_ROW_COUNTS_SQL = with_stages("""
SELECT stage, row_count FROM (
  SELECT (SELECT count(*) FROM bid_log_raw) AS "read",
         (SELECT count(*) FROM parsed_lines WHERE reject_reason IS NOT NULL) AS rejected,
         (SELECT count(*) FROM parsed_lines WHERE reject_reason IS NULL) AS parsed,
         (SELECT count(*) FROM parsed_lines WHERE reject_reason IS NULL) - (SELECT count(*) FROM valid_events)
           AS filtered_out,
         (SELECT count(*) FROM valid_events) AS valid,
         (SELECT count(*) FROM enriched_flat WHERE city_miss) AS city_miss,
         (SELECT count(*) FROM enriched_flat WHERE state_miss) AS state_miss,
         (SELECT count(*) FROM enriched_flat WHERE log_type_miss) AS log_type_miss,
         (SELECT count(*) FROM enriched_flat WHERE ad_exchange_miss) AS ad_exchange_miss,
         (SELECT count(*) FROM enriched_flat WHERE user_tags_miss) AS tag_miss
) UNPIVOT (row_count FOR stage IN ("read", rejected, parsed, filtered_out, valid, city_miss, state_miss,
                                   log_type_miss, ad_exchange_miss, tag_miss))
""")
ARRIVAL_LAG_PROFILE_SQL = with_stages("""
SELECT lag_bucket, count(*) AS records, count(*) / sum(count(*)) OVER () AS share FROM (
  SELECT CASE WHEN lag_us < 0 THEN 'negative' WHEN lag_us < 1000000 THEN 'under_1s'
              WHEN lag_us < 60000000 THEN '1s_1m' WHEN lag_us < 600000000 THEN '1m_10m'
              WHEN lag_us < 3600000000 THEN '10m_1h' WHEN lag_us < 21600000000 THEN '1h_6h'
              ELSE '6h_plus' END AS lag_bucket
  FROM (SELECT epoch_us(arrival_ts) - epoch_us(ts) AS lag_us FROM parsed_lines WHERE reject_reason IS NULL)
) GROUP BY 1
""")
LOAD_TAG_DICTIONARY_SQL = f"""
SELECT id, {TAG_KEYWORDS_SQL} AS keywords, keyword_status AS status, pricing_type,
       keyword_match_type AS match_type, destination_url, line_no FROM dict_user_tags
"""
LOAD_CITY_DICTIONARY_SQL = """
SELECT id, city AS name, state_id, population, CAST(area AS FLOAT) AS area, CAST(density AS FLOAT) AS density,
       CAST(latitude AS FLOAT) AS latitude, CAST(longitude AS FLOAT) AS longitude, line_no FROM dict_cities
"""
LOAD_STATE_DICTIONARY_SQL = "SELECT id, state AS name, population, gsp, line_no FROM dict_states"
LOAD_LOG_TYPE_DICTIONARY_SQL = "SELECT stream_id AS id, type AS name, line_no FROM dict_log_types"
LOAD_EXCHANGE_DICTIONARY_SQL = "SELECT CAST(id AS TINYINT) AS id, name, description, line_no FROM dict_ad_exchanges"
DICT_LAST_WINS_SQL = """
SELECT 'dict_states' AS dictionary, CAST(id AS BIGINT) AS id, max(line_no) AS line_no FROM dict_states GROUP BY id
UNION ALL SELECT 'dict_cities', CAST(id AS BIGINT), max(line_no) FROM dict_cities GROUP BY id
UNION ALL SELECT 'dict_log_types', CAST(stream_id AS BIGINT), max(line_no) FROM dict_log_types GROUP BY stream_id
UNION ALL SELECT 'dict_ad_exchanges', CAST(id AS BIGINT), max(line_no) FROM dict_ad_exchanges GROUP BY id
UNION ALL SELECT 'dict_user_tags', CAST(id AS BIGINT), max(line_no) FROM dict_user_tags GROUP BY id
"""
CITY_SEARCH_RADIUS_SQL = with_stages("""
SELECT id AS city_id, CAST(floor(sqrt(CAST(area AS DOUBLE))) * 1000 AS INTEGER) AS radius_m FROM latest_cities
""")
