"""Streaming jobs run over a stored bid log replayed as a stream.

A job lays the stored log out as a topic (one segment per arrival slice), runs on it
as it would on a message broker, and returns what it has written.  All state lives in
folders under ``root``, so calling a job again with the same ``root`` resumes where it
stopped.  A replay has an end: then nothing more can come, and what still waits for
late events is emitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import ensure_conf, shared_dir
from ..sources.bid_log import read_bid_log
from ..sources.stream import read_replay
from ..sources.tables import read_if_stored
from ..sources.topic import append_log
from ..streaming import retargeting as RT
from ..streaming import sessions as SS
from ..streaming import windows as W
from ..streaming.admission import Admission
from ..streaming.budgets import BudgetAlerts
from ..streaming.ingest import IngestJob
from ..streaming.live_sessions import LiveSessions
from ..streaming.runner import run_until_idle
from .pipeline import BidLog, with_stages
from .tables import SESSION_RECORDS, documents_table, events_table, read_events, read_sessions, sessions_table, write_sessions

SLICE_SECONDS = 3 * 86400


class StreamRun:
    """The folders of one replayed stream."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str | None = None, slice_seconds: int = SLICE_SECONDS):
        ensure_conf(spark)
        self.spark = spark
        self.data_dir = data_dir
        self.root = (root or shared_dir(spark, "stream")).rstrip("/")
        self.slice_seconds = slice_seconds

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def stage(self) -> str:
        """The topic, with all records of the stored log; only those it lacks are written."""
        topic = self.path("topic")
        append_log(read_bid_log(self.spark, self.data_dir), topic, read_if_stored(self.spark, topic), self.slice_seconds)
        return topic

    def each_batch(self, name: str, process) -> None:
        """Hand every micro-batch of raw records to ``process(rows, batch_id)``."""
        records = read_replay(self.spark, self.stage())
        run_until_idle(records.writeStream.foreachBatch(process), self.path(f"_checkpoint/{name}"))

    def appended(self, name: str, frame: DataFrame) -> DataFrame:
        """Run ``frame`` into a Parquet sink ``name`` and read what the stream has emitted."""
        sink = frame.writeStream.format("parquet").option("path", self.path(name)).outputMode("append")
        run_until_idle(sink, self.path(f"_checkpoint/{name}"))
        return self.spark.read.parquet(self.path(name))

    def admitted(self) -> Admission:
        """The log's valid events, those more than 48 hours late set apart."""
        job = Admission(self.spark, self.path("admission"))
        self.each_batch("admission", job.process)
        return job


def source_raw_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The raw records read as a stream into a Parquet sink, exactly once."""
    run = StreamRun(spark, data_dir, root)
    return run.appended("raw_records", read_replay(spark, run.stage()).select("partition", "offset", "arrival_ts", "value"))


def session_lifecycle(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Sessions as the stream closes them; events over 48 hours late are dropped and kept apart."""
    run = StreamRun(spark, data_dir, root)
    return run.appended("closed_sessions", SS.closed_sessions(run.admitted().admitted_stream(complete=True)))


def windowed_price_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Ten-minute event-time windows with counts and exact price sums."""
    run = StreamRun(spark, data_dir, root)
    return run.appended("price_windows", W.price_windows(run.admitted().admitted_stream(complete=True)))


def sliding_log_type_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One-hour windows sliding every 15 minutes with events per log type."""
    run = StreamRun(spark, data_dir, root)
    events = BidLog(spark, data_dir).enricher.enrich(run.admitted().admitted_stream(complete=True), only=["ext_log_type"])
    return run.appended("log_type_windows", W.log_type_windows(events))


def ingest_job(spark: SparkSession, data_dir: str, root: str) -> IngestJob:
    """The live job with its tables under ``root``."""
    sessions = LiveSessions(sessions_table(spark, f"{root}/sessions"), f"{root}/session_state")
    return IngestJob(spark, data_dir, root, events_table(spark, f"{root}/events"), documents_table(spark, f"{root}/documents"), sessions)


def bid_stream_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The live job end to end: keyed events, daily documents, sessions as they close, and rejects.

    Returns the stored event table.
    """
    run = StreamRun(spark, data_dir, root)
    job = ingest_job(spark, data_dir, run.root)
    run.each_batch("ingest", job.process)
    return read_events(job.events)


def session_table(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store each session with its counters as it closes, then replay the whole log into the same table.

    Returns the rows that the table holds afterwards.
    """
    run = StreamRun(spark, data_dir, root)
    table = sessions_table(spark, run.path("sessions"))
    live = LiveSessions(table, run.path("session_state"))

    def process(raw: DataFrame, batch_id: int) -> None:
        live.process(BidLog(spark, data_dir, raw=raw).session_events(SESSION_RECORDS), batch_id)

    run.each_batch("sessions", process)
    return read_sessions(write_sessions(BidLog(spark, data_dir), table.root))


def budget_alerts(spark: SparkSession, data_dir: str, budget: int = 500, root: str | None = None) -> DataFrame:
    """One alert per advertiser and UTC day whose spend passes the daily budget."""
    run = StreamRun(spark, data_dir, root)
    job = BudgetAlerts(spark, run.path("budgets"), budget)
    run.each_batch("budgets", job.process)
    return job.alerts()


def retarget_abandoned_clicks(spark: SparkSession, data_dir: str, hours: int = 24, root: str | None = None) -> DataFrame:
    """Clicks that no conversion of the same user and advertiser followed within ``hours``, each as it is certain."""
    run = StreamRun(spark, data_dir, root)
    job, contacts = Admission(spark, run.path("admission"), columns=RT.COLUMNS), run.path("contacts")

    def process(raw: DataFrame, batch_id: int) -> None:
        job.process(raw, batch_id)
        RT.write_contacts(spark, job.admitted, contacts, batch_id)

    run.each_batch("admission", process)
    events = job.admitted_stream(complete=True, topic=contacts)
    return run.appended("abandoned_clicks", RT.abandoned_clicks(events, hours))


# Reference SQL (DuckDB) for the final results of the streams: valid events
# minus those more than 48 hours behind the latest time seen before them.
ACCEPTED_EVENTS_SELECT = """
SELECT * FROM (
  SELECT *, max(ts) OVER (ORDER BY arrival_ts, "partition", "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen_ts
  FROM enriched_flat
) WHERE max_seen_ts IS NULL OR NOT (ts < max_seen_ts - INTERVAL 48 HOUR)
"""
SOURCE_RAW_STREAM_SQL = """
SELECT "partition", "offset", timezone('UTC', arrival_ts) AS arrival_ts, value FROM bid_log_raw
"""
BUDGET_ALERTS_SQL = with_stages("""
SELECT advertiser_id, event_date, arrival_ts AS alert_ts, ipinyou_id, ts, bid_id, spend FROM (
  SELECT *, CAST(ts AS DATE) AS event_date,
         CAST(sum(paying_price) OVER (PARTITION BY advertiser_id, CAST(ts AS DATE) ORDER BY arrival_ts, "partition", "offset"
                                      ROWS UNBOUNDED PRECEDING) AS DECIMAL(28, 4)) AS spend
  FROM (SELECT * FROM valid_events
        QUALIFY row_number() OVER (PARTITION BY ipinyou_id, ts, bid_id ORDER BY arrival_ts, "partition", "offset") = 1)
) WHERE spend > 500
QUALIFY row_number() OVER (PARTITION BY advertiser_id, event_date ORDER BY arrival_ts, "partition", "offset") = 1
""")
WINDOWED_PRICE_STREAM_SQL = with_stages("""
SELECT time_bucket(INTERVAL 10 MINUTE, ts) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, ts) + INTERVAL 10 MINUTE AS window_end, count(*) AS events,
       CAST(sum(paying_price) AS DECIMAL(38, 4)) AS sum_paying, CAST(sum(bidding_price) AS DECIMAL(38, 4)) AS sum_bidding
FROM accepted GROUP BY 1, 2
""", [("accepted", ACCEPTED_EVENTS_SELECT)])
SLIDING_LOG_TYPE_COUNTS_SQL = with_stages("""
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, log_type_id, count(*) AS events
FROM (SELECT time_bucket(INTERVAL 15 MINUTE, ts) - k * INTERVAL 15 MINUTE AS window_start, log_type_id
      FROM accepted, (SELECT unnest([0, 1, 2, 3]) AS k))
GROUP BY 1, 3
""", [("accepted", ACCEPTED_EVENTS_SELECT)])
SESSION_LIFECYCLE_SQL = with_stages("""
SELECT ipinyou_id, ts_start, max(ts) AS ts_end, count(*) AS event_count, CAST(3 AS TINYINT) AS status
FROM (
  SELECT *, max(CASE WHEN new_session THEN ts END) OVER (PARTITION BY ipinyou_id ORDER BY ts, bid_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ts_start
  FROM (SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY ipinyou_id ORDER BY ts, bid_id))
                           > 1800000000, true) AS new_session
        FROM accepted)
) GROUP BY 1, 2
""", [("accepted", ACCEPTED_EVENTS_SELECT)])
RETARGET_ABANDONED_CLICKS_SQL = with_stages("""
SELECT ipinyou_id, ts, bid_id, advertiser_id, creative_id FROM counted c
WHERE stream_id = 3 AND NOT EXISTS (
  FROM counted v WHERE v.stream_id = 4 AND v.ipinyou_id = c.ipinyou_id AND v.advertiser_id = c.advertiser_id
    AND v.ts BETWEEN c.ts AND c.ts + INTERVAL 24 HOUR)
""", [("accepted", ACCEPTED_EVENTS_SELECT),
      ("counted", """SELECT * FROM accepted QUALIFY row_number() OVER (
                     PARTITION BY ipinyou_id, ts, bid_id ORDER BY arrival_ts, "partition", "offset") = 1""")])
