"""Session jobs over the whole stored bid log of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import sessions as S
from ..sources.tables import staged
from .pipeline import LOOKUP_COLUMN, BidLog, with_stages



def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.session_bounds(BidLog(spark, data_dir).valid().select("ipinyou_id", "ts", "bid_id"))


def _sessions_with_first_records(spark: SparkSession, data_dir: str, records: list[str]) -> DataFrame:
    """Sessions with the ids of their first event's records, looked up once a session."""
    log = BidLog(spark, data_dir)
    columns = list(dict.fromkeys(LOOKUP_COLUMN[r] for r in records))
    sessions = S.session_bounds(log.valid().select("ipinyou_id", "ts", "bid_id", *columns), first=columns)
    sessions = log.enricher.enrich(sessions.withColumnsRenamed({f"first_{c}": c for c in columns}), only=records)
    return sessions.withColumns({f"{r.removeprefix('ext_')}_id": F.col(f"{r}.id") for r in records})


def _assigned_enriched(spark, data_dir, structs) -> DataFrame:
    return BidLog(spark, data_dir).session_events(structs)


def sessionize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of every user: bounds, event count, first and last bid id."""
    return _sessions(spark, data_dir)


def session_first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session bounds and the dictionary ids of each session's first event."""
    found = _sessions_with_first_records(spark, data_dir, ["ext_state", "ext_city", "ext_log_type", "ext_ad_exchange"])
    return found.select("ipinyou_id", "ts_start", "ts_end", "first_bid_id", "state_id", "city_id", "log_type_id", "ad_exchange_id")


def session_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword occurrences per session."""
    return S.keyword_counts(_assigned_enriched(spark, data_dir, ["ext_user_tags"]))


def session_log_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per log type per session."""
    return S.log_type_counts(_assigned_enriched(spark, data_dir, ["ext_log_type"]))


def session_summary_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session counts, events, mean size and duration per first-event city."""
    return S.summary_by_city(_sessions_with_first_records(spark, data_dir, ["ext_city"]))


def session_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions counted by how many events they hold."""
    return S.length_histogram(sessionize(spark, data_dir))


def closed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions already idle for more than 30 minutes at the last valid event time."""
    sessions = staged(spark, _sessions(spark, data_dir), "sessions")
    as_of = sessions.select(F.max("ts_end")).scalar()
    return S.closed_before(sessions, as_of).select("ipinyou_id", "ts_start", "ts_end", "event_count")


def live_session_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions live at each UTC hour of the data's span, zero hours included."""
    sessions = staged(spark, _sessions(spark, data_dir), "sessions")
    # the first start and the last end are the bounds of all events
    bounds = sessions.select(F.struct(F.min("ts_start").alias("lo"), F.max("ts_end").alias("hi"))).scalar()
    return S.live_per_hour(sessions, bounds.getField("lo"), bounds.getField("hi"))


def session_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the keyed session table (every session closes at end of input)."""
    return S.session_records(_assigned_enriched(spark, data_dir, [
        "ext_state", "ext_city", "ext_log_type", "ext_ad_exchange", "ext_user_tags", "ext_user_agent"]))


# Reference SQL (DuckDB): sessions by a running count of gaps over 30 minutes.
SESSION_EVENTS_SQL = """
SELECT *, max(CASE WHEN new_session THEN ts END) OVER (PARTITION BY ipinyou_id ORDER BY ts, bid_id
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ts_start
FROM (
  SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY ipinyou_id ORDER BY ts, bid_id))
                     > 1800000000, true) AS new_session
  FROM enriched_flat
)
"""
SESSIONS_SQL = """
SELECT ipinyou_id, ts_start, max(ts) AS ts_end, count(*) AS event_count,
       arg_min(bid_id, (ts, bid_id)) AS first_bid_id, arg_max(bid_id, (ts, bid_id)) AS last_bid_id,
       arg_min(city_id, (ts, bid_id)) AS first_city_id
FROM session_events GROUP BY 1, 2
"""


def _with_sessions(select_sql: str) -> str:
    return with_stages(select_sql, [("session_events", SESSION_EVENTS_SQL), ("sessions", SESSIONS_SQL)])


SESSIONIZE_SQL = _with_sessions("SELECT * EXCLUDE (first_city_id) FROM sessions")
CLOSED_SESSIONS_SQL = _with_sessions("""
SELECT ipinyou_id, ts_start, ts_end, event_count FROM sessions
WHERE ts_end + INTERVAL 30 MINUTE < (SELECT max(ts) FROM valid_events)
""")
SESSION_LENGTH_HISTOGRAM_SQL = _with_sessions("""
SELECT CASE WHEN event_count = 1 THEN '1' WHEN event_count = 2 THEN '2' WHEN event_count <= 5 THEN '3-5'
            WHEN event_count <= 10 THEN '6-10' WHEN event_count <= 100 THEN '11-100' ELSE '101+' END AS bucket,
       count(*) AS sessions
FROM sessions GROUP BY 1
""")
SESSION_KEYWORD_COUNTS_SQL = _with_sessions("""
SELECT ipinyou_id, ts_start, keyword, count(*) AS occurrences
FROM (SELECT ipinyou_id, ts_start, unnest(keywords) AS keyword FROM session_events) GROUP BY 1, 2, 3
""")
SESSION_LOG_TYPE_COUNTS_SQL = _with_sessions("""
SELECT ipinyou_id, ts_start, log_type_id, log_type_name, count(*) AS events FROM session_events GROUP BY 1, 2, 3, 4
""")
SESSION_FIRST_TOUCH_SQL = _with_sessions("""
SELECT ipinyou_id, ts_start, max(ts) AS ts_end, arg_min(bid_id, (ts, bid_id)) AS first_bid_id,
       arg_min(state_id, (ts, bid_id, state_id, city_id, log_type_id, exchange_id)) AS state_id,
       arg_min(city_id, (ts, bid_id, state_id, city_id, log_type_id, exchange_id)) AS city_id,
       arg_min(log_type_id, (ts, bid_id, state_id, city_id, log_type_id, exchange_id)) AS log_type_id,
       arg_min(exchange_id, (ts, bid_id, state_id, city_id, log_type_id, exchange_id)) AS ad_exchange_id
FROM session_events GROUP BY 1, 2
""")
SESSION_SUMMARY_BY_CITY_SQL = _with_sessions("""
SELECT first_city_id AS city_id, count(*) AS sessions, sum(event_count) AS events,
       sum(event_count) / count(*) AS avg_events,
       avg((epoch_ms(ts_end) - epoch_ms(ts_start)) / 1000.0) AS avg_duration_s
FROM sessions GROUP BY 1
""")
LIVE_SESSION_COUNT_SQL = _with_sessions("""
SELECT h AS hour_start, (SELECT count(*) FROM sessions s
                         WHERE s.ts_start <= h AND h < s.ts_end + INTERVAL 30 MINUTE) AS live_sessions
FROM (SELECT unnest(generate_series(date_trunc('hour', min(ts)), date_trunc('hour', max(ts)), INTERVAL 1 HOUR)) AS h
      FROM valid_events)
""")
