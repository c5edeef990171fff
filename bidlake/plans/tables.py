"""Jobs that keep the stored tables: keyed events, sessions, daily documents.

Each writer takes an output folder (a fresh folder under the shared
checkpoint area when none is given), writes the table and returns what a
reader of that table sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import sessions as S
from ..operators.documents import event_date, search_documents
from ..operators.keyed import latest_per_key
from ..operators.topk import number_rows
from ..operators.parse import EVENT_COLUMNS
from ..session import shared_dir
from ..sources.tables import (POSITION_ORDER, REPLACED, SLICE, KeyedTable, read_if_stored, staged,
                              write_events_with_documents)
from .pipeline import ARRIVAL, EVENT_KEY, BidLog, with_stages

SESSION_KEY = ["ipinyou_id", "ts_start"]
DOCUMENT_KEY = ["event_date", "bid_id"]
DEFAULT_RANGE = ("2013-06-05 00:00:00", "2013-06-06 11:59:59.999")
# Batch id owned by whole-log rewrites; stream micro-batches use 0, 1, 2, ...
WHOLE_LOG_BATCH = -1


def event_columns(df: DataFrame) -> list[str]:
    """The 28 stored event columns, key first."""
    rest = [c for c in EVENT_COLUMNS if c not in EVENT_KEY]
    return [*EVENT_KEY, *rest, *[c for c in df.columns if c.startswith("ext_")]]


def document_columns(df: DataFrame) -> list[str]:
    skip = set(DOCUMENT_KEY) | set(POSITION_ORDER) | {"batch_id", REPLACED}
    return [*DOCUMENT_KEY, *[c for c in df.columns if c not in skip]]


def events_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, EVENT_KEY, POSITION_ORDER, cluster_by=["ipinyou_id", "ts"], find_by="ipinyou_id")


def write_events(log: BidLog, root: str, batch_id: int = WHOLE_LOG_BATCH) -> KeyedTable:
    """Upsert every enriched valid event of ``log`` as batch ``batch_id``.

    Events are spread over the writing tasks before they are enriched.
    """
    table = events_table(log.spark, root)
    table.write_batch(log.enricher.enrich(table.spread(log.valid(extra=ARRIVAL))), batch_id, shuffle=False)
    return table


def read_events(table: KeyedTable, only=None) -> DataFrame:
    rows = table.read(only=only) if only else table.read_whole()
    return rows.select(*event_columns(rows))


def sink_events(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Keyed event table (user, event time, bid id), the latest arrival winning."""
    table = write_events(BidLog(spark, data_dir), root or shared_dir(spark, "events"))
    return read_events(table)


def documents_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, root, DOCUMENT_KEY, POSITION_ORDER, cluster_by=DOCUMENT_KEY,
                      partition_by=["event_date"], find_by="ipinyou_id")


def write_documents(log: BidLog, root: str, batch_id: int = WHOLE_LOG_BATCH) -> KeyedTable:
    """Write the search documents of ``log`` as batch ``batch_id``, by UTC date."""
    table = documents_table(log.spark, root)
    events = table.spread(log.valid(extra=ARRIVAL).withColumn("event_date", event_date()))
    table.write_batch(search_documents(log.enricher.enrich(events)), batch_id, shuffle=False)
    return table


def write_stored_set(log: BidLog, root: str) -> str:
    """Store the events, documents and sessions of ``log`` in ``root``.

    The log is parsed, dealt and enriched once, for the events; documents and sessions
    are made from these.
    """
    events, documents = events_table(log.spark, f"{root}/events"), documents_table(log.spark, f"{root}/documents")
    rows = documents.dealt(log.valid(extra=ARRIVAL).withColumn("event_date", event_date()))
    stored = write_events_with_documents(rows, ["event_date", SLICE], log.enricher.enrich, events, documents, WHOLE_LOG_BATCH)
    write_sessions(log, f"{root}/sessions", valid=stored)
    return root


def stored_documents(spark: SparkSession, data_dir: str, root: str | None = None) -> KeyedTable:
    """The daily documents stored in ``root``; only if there are none is the table written first."""
    if root and read_if_stored(spark, root) is not None:
        return documents_table(spark, root)
    return write_documents(BidLog(spark, data_dir), root or shared_dir(spark, "documents"))


def read_documents(table: KeyedTable, only=None) -> DataFrame:
    rows = table.read(only=only)
    return rows.select(*document_columns(rows))


def sink_daily_documents(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Search documents stored by UTC event date, one per bid id and day."""
    table = write_documents(BidLog(spark, data_dir), root or shared_dir(spark, "documents"))
    return read_documents(table)


SESSION_RECORDS = ["ext_state", "ext_city", "ext_log_type", "ext_ad_exchange", "ext_user_tags", "ext_user_agent"]


class SessionTable(KeyedTable):
    """Stored sessions, of which a whole-log rewrite replaces all earlier batches.

    Late events can move a session's start, so its new row need not have the old
    row's key.  A live batch then adds a row without ``ts_end`` under the old key.  Each
    rewrite notes the last live batch stored before it, and readers skip the
    batches up to there.
    """

    def stored(self) -> DataFrame:
        rows = super().stored()
        note = read_if_stored(self.spark, f"{self.root}/_rewrites/last")
        if note is None:
            return rows
        return rows.where((F.col("batch_id") == WHOLE_LOG_BATCH) | (F.col("batch_id") > note.select("batch_id").scalar()))

    def read(self, order=None, only=None) -> DataFrame:
        """The sessions there are; see :meth:`KeyedTable.read`."""
        return super().read(order, only).where(F.col("ts_end").isNotNull())

    def note_rewrite(self) -> None:
        (super().stored().agg(F.max(F.col("batch_id").cast("int")).alias("batch_id")).coalesce(1)
         .write.mode("overwrite").parquet(f"{self.root}/_rewrites/last"))


def sessions_table(spark: SparkSession, root: str) -> SessionTable:
    return SessionTable(spark, root, SESSION_KEY, ["batch_id", "ts_end"], cluster_by=SESSION_KEY, find_by="ipinyou_id")


def write_sessions(log: BidLog, root: str, batch_id: int = WHOLE_LOG_BATCH, valid: DataFrame | None = None) -> SessionTable:
    """Rewrite the keyed session table with every session of the log.

    ``valid`` are the log's valid events, where they are stored already.

    The three session aggregates (bounds and first event, keyword counters,
    log-type counters) read the session-assigned events, which are stored once
    as narrow rows of ids.
    """
    table = sessions_table(log.spark, root)
    events = staged(log.spark, log.session_ids(SESSION_RECORDS, valid), "session-events")
    table.write_batch(S.session_records(log.with_records(events, SESSION_RECORDS), first_id=True), batch_id)
    if batch_id == WHOLE_LOG_BATCH:
        table.note_rewrite()
    return table


def read_sessions(table: KeyedTable, only=None) -> DataFrame:
    return table.read(only=only).drop("batch_id", "first_bid_id")


def sink_sessions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Keyed session table (user, session start) with counters and first-event records."""
    table = write_sessions(BidLog(spark, data_dir), root or shared_dir(spark, "sessions"))
    return read_sessions(table)


def scan_time_range(spark: SparkSession, data_dir: str, t_from: str = DEFAULT_RANGE[0],
                    t_to: str = DEFAULT_RANGE[1], root: str | None = None) -> DataFrame:
    """Daily documents with ``t_from <= ts <= t_to``, reading only the dates spanned.

    A documents table in ``root`` is only read.
    """
    rows = stored_documents(spark, data_dir, root).scan(t_from, t_to)
    return rows.select(*document_columns(rows))


def event_table_compaction(spark: SparkSession, data_dir: str, source: str | None = None,
                           target: str | None = None) -> DataFrame:
    """Compact an hourly-batched event table into one copy, latest row per key.

    Compaction keeps, per key, the row of the latest batch and within it the
    latest arrival, and writes it to ``target``.  ``source`` is an event table
    and is only read.  Without one, the raw log is first stored as a table of
    one batch per UTC hour of arrival, in a fresh folder.
    """
    src = events_table(spark, source or shared_dir(spark, "events-hourly"))
    if source is None:
        log = BidLog(spark, data_dir)
        rows = log.valid(extra=ARRIVAL).withColumn("_hour", F.floor(F.unix_seconds("arrival_ts") / F.lit(3600)).cast("bigint"))
        src.write_batches(rows, "_hour", log.enricher.enrich)
    compacted = src.compact(target or shared_dir(spark, "events-compacted"),
                            order=["batch_id", *POSITION_ORDER])
    return read_events(compacted)


def events_of_user(table: KeyedTable, user: str, t_from: str, t_to: str) -> DataFrame:
    """A user's current events with ``t_from <= ts <= t_to``.

    User and time are part of the table's key, so they are looked for in the files;
    those whose Bloom filter lacks the user are skipped.
    """
    lo, hi = F.lit(t_from).cast("timestamp"), F.lit(t_to).cast("timestamp")
    rows = table.stored().where((F.col("ipinyou_id") == user) & F.col("ts").between(lo, hi))
    return latest_per_key(rows, table.keys, table.order)


def user_timeline(spark: SparkSession, data_dir: str, user: str | None = None,
                  t_from: str = "2013-06-10 00:00:00", t_to: str = "2013-06-10 23:59:59.999", root: str | None = None) -> DataFrame:
    """One user's stored events in a time range, numbered in (ts, bid_id) order.

    An event table in ``root`` is only read; if there is none, it is written first.
    Without ``user`` the user with the most stored records is shown.
    """
    if root and read_if_stored(spark, root) is not None:
        table = events_table(spark, root)
    else:
        table = write_events(BidLog(spark, data_dir), root or shared_dir(spark, "events"))
    if user is None:
        busiest = table.stored().groupBy("ipinyou_id").agg(F.count("*").alias("n")).orderBy(F.col("n").desc(), "ipinyou_id").first()
        user = busiest.ipinyou_id if busiest else ""
    rows = events_of_user(table, user, t_from, t_to)
    return number_rows(rows, ["ts", "bid_id"], "ts").select("ts", "bid_id", "stream_id", "paying_price", "seq")


def bid_log_backfill(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Replay the whole stored log: quarantine rejects, rewrite the event
    table, the daily document partitions of the dates present and the
    session table.  Re-running leaves every table unchanged."""
    base = (root or shared_dir(spark, "backfill")).rstrip("/")
    log = BidLog(spark, data_dir)
    log.rejects().write.mode("overwrite").parquet(f"{base}/rejects")
    write_stored_set(log, base)
    return read_documents(documents_table(spark, f"{base}/documents"))


# Reference SQL (DuckDB): one user's latest stored events on one day.
USER_TIMELINE_SQL = with_stages("""
SELECT ts, bid_id, stream_id, paying_price, CAST(row_number() OVER (ORDER BY ts, bid_id) AS INTEGER) AS seq
FROM (
  SELECT * FROM valid_events
  WHERE ipinyou_id = (SELECT ipinyou_id FROM valid_events GROUP BY 1 ORDER BY count(*) DESC, ipinyou_id LIMIT 1)
    AND ts BETWEEN TIMESTAMP '2013-06-10 00:00:00' AND TIMESTAMP '2013-06-10 23:59:59.999'
  QUALIFY row_number() OVER (PARTITION BY ipinyou_id, ts, bid_id
                             ORDER BY arrival_ts DESC, "partition" DESC, "offset" DESC) = 1
)
""")
