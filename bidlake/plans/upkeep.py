"""Jobs that change what the stored tables hold: erase users, follow changed dictionaries.

A stored set is a folder with the tables ``events``, ``documents`` and
``sessions``.  These jobs only read the set they are given and write the new
version into a new folder, so a job that fails part-way leaves the old set
whole.  Readers then move to the new folder, and its owner deletes the old one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField

from ..operators import activity as A
from ..operators import sessions as S
from ..operators.documents import search_documents
from ..operators.enrich import BROADCAST_MAX_ROWS, Enricher
from ..operators.reenrich import CHANGE_FLAGS, any_changed, reenriched
from ..session import ensure_conf, shared_dir
from ..sources.dictionaries import Dictionaries
from ..sources.tables import REPLACED, staged
from .activity import heavy_users
from .pipeline import EVENT_KEY, LOOKUP_COLUMN, BidLog, with_stages
from .tables import (SESSION_KEY, SESSION_RECORDS, WHOLE_LOG_BATCH, documents_table, events_table, sessions_table,
                     read_documents, read_events, read_sessions, write_stored_set)

# Log type of an event with which a user converted.
CONVERSION = 4
# Up to so many users are looked up by id in the files.
LOOKUP_IDS = 1000
# Up to so many are sent to every task; ids are short, so these take some 200 MB.
BROADCAST_IDS = 2_000_000


def stored_set(spark: SparkSession, root: str) -> dict:
    return {"events": events_table(spark, f"{root}/events"), "documents": documents_table(spark, f"{root}/documents"),
            "sessions": sessions_table(spark, f"{root}/sessions")}


def records_once(stored: DataFrame) -> DataFrame:
    """Stored event rows without those that a whole-log rewrite stored a second time."""
    record = Window.partitionBy("partition", "offset")
    whole = F.col("batch_id") == F.lit(WHOLE_LOG_BATCH)
    return stored.withColumn("_whole", F.max(whole).over(record)).where(whole | ~F.col("_whole")).drop("_whole")


def erase_users(spark: SparkSession, data_dir: str, users: DataFrame | None = None, source: str | None = None,
                target: str | None = None) -> DataFrame:
    """Erase users from the stored events, documents and sessions; return the documents that remain.

    ``users`` holds the ids (``ipinyou_id``), compared exactly; without it the
    heavy users are erased.  ``source`` is a stored set; without one it is built
    from the log.  The set without these users is written to ``target``.  Tables
    keep every stored row and readers pick the latest, so another user's document
    that an erased one had replaced shows again.
    """
    ensure_conf(spark)
    target = target or shared_dir(spark, "erased")
    if source is None:
        source = write_stored_set(BidLog(spark, data_dir), shared_dir(spark, "stored"))
        if users is None:
            # the event table has every valid event of the log, so the log is not parsed again
            users = A.heavy_users(events_table(spark, f"{source}/events").stored())
    gone = heavy_users(spark, data_dir) if users is None else users
    gone = staged(spark, gone.select("ipinyou_id").distinct(), "erased-ids")
    if gone.count() <= BROADCAST_MAX_ROWS:
        gone = F.broadcast(gone)
    tables = stored_set(spark, source)
    # which document is the current one may change; the keys of events and sessions name the user
    rows = {name: table.stored().drop(*[REPLACED] if name == "documents" else []) for name, table in tables.items()}
    left = {name: table.rewritten(f"{target}/{name}", rows[name].join(gone, "ipinyou_id", "left_anti"), in_order=True)
            for name, table in tables.items()}
    return left["documents"].read().select("event_date", "bid_id", "ipinyou_id", "ts")


def export_user_records(spark: SparkSession, data_dir: str, users: DataFrame | None = None, source: str | None = None) -> DataFrame:
    """Everything that a stored set holds about users: one row per event, document and session.

    ``users`` holds the ids (``ipinyou_id``), compared exactly; ids without records and
    ids given twice add nothing.  Without it, the users that converted are asked
    for.  ``source`` is a stored set, which is only read; without one it is built from
    the log.  ``record`` has all columns of the stored row as JSON.
    """
    ensure_conf(spark)
    tables = stored_set(spark, source or write_stored_set(BidLog(spark, data_dir), shared_dir(spark, "stored")))
    if users is None:
        users = tables["events"].stored().where(F.col("stream_id") == CONVERSION)
    asked = staged(spark, users.select("ipinyou_id").where("ipinyou_id is not null").distinct(), "asked-ids")
    few = [r.ipinyou_id for r in asked.limit(LOOKUP_IDS + 1).collect()]
    if len(few) > LOOKUP_IDS and asked.count() <= BROADCAST_IDS:
        asked = F.broadcast(asked)

    def theirs(rows: DataFrame) -> DataFrame:
        # a few ids are looked up in the files; many are joined
        return rows.where(F.col("ipinyou_id").isin(few)) if len(few) <= LOOKUP_IDS else rows.join(asked, "ipinyou_id", "left_semi")

    # a document may have passed from one user to another, so its current row is picked among all users'
    documents = read_documents(tables["documents"])
    found = {"event": (read_events(tables["events"], only=theirs), "ts", F.col("bid_id")),
             "document": (theirs(documents), "ts", F.col("bid_id")),
             "session": (read_sessions(tables["sessions"], only=theirs), "ts_start", F.lit(None).cast("string"))}
    parts = [rows.select("ipinyou_id", F.lit(name).alias("source"), F.col(ts).alias("ts"), bid_id.alias("bid_id"),
                         F.to_json(F.struct(*(text_keys(f) for f in rows.schema)), {"ignoreNullFields": "false"}).alias("record"))
             for name, (rows, ts, bid_id) in found.items()]
    return reduce(DataFrame.unionByName, parts)


def text_keys(field: StructField) -> Column:
    """A column as it can stand in JSON: maps with records as keys become lists of entries."""
    column = F.col(field.name)
    if isinstance(field.dataType, MapType) and not isinstance(field.dataType.keyType, StringType):
        return F.map_entries(column).alias(field.name)
    return column


def reenrich_stored_events(spark: SparkSession, data_dir: str, source: str, target: str | None = None) -> DataFrame:
    """Bring a stored set up to the dictionaries in ``data_dir``; return the events that changed.

    The new set is written to ``target``.  One row per stored event with a changed
    record, with a flag per dictionary.  Only sessions that hold a changed event
    are counted again; the others are copied.
    """
    ensure_conf(spark)
    target = target or shared_dir(spark, "reenriched")
    enricher = Enricher(Dictionaries(spark, data_dir))
    old = stored_set(spark, source)
    flags = list(CHANGE_FLAGS.values())

    events = old["events"].stored()
    old["events"].rewritten(f"{target}/events", reenriched(events, enricher).drop(*flags))
    documents = old["documents"].stored()
    fresh = search_documents(reenriched(documents.drop("keywords", "location"), enricher))
    old["documents"].rewritten(f"{target}/documents", fresh.select(*documents.columns))

    ids = dict.fromkeys(LOOKUP_COLUMN[r] for r in SESSION_RECORDS)
    rows = reenriched(records_once(events), enricher).select(*EVENT_KEY, *ids, any_changed().alias("_changed"))
    assigned = staged(spark, S.assign_sessions(rows), "session-events")
    stale = staged(spark, assigned.where("_changed").select(*SESSION_KEY).distinct(), "stale-sessions")
    recounted = S.session_records(enricher.enrich(assigned.join(stale, SESSION_KEY, "left_semi"), only=SESSION_RECORDS), first_id=True)
    sessions = old["sessions"].stored()
    old["sessions"].rewritten(f"{target}/sessions", sessions.join(stale, SESSION_KEY, "left_anti").unionByName(
        recounted.withColumns({"batch_id": F.lit(WHOLE_LOG_BATCH), REPLACED: F.lit(False)})))

    changed = reenriched(old["events"].read(), enricher).where(any_changed()).select(*EVENT_KEY, *flags)
    return staged(spark, changed, "changed-events")


# Reference SQL (DuckDB): the documents of a log without its heavy users.
ERASE_USERS_SQL = with_stages("""
SELECT event_date, bid_id, ipinyou_id, ts FROM (
  SELECT CAST(ts AS DATE) AS event_date, bid_id, ipinyou_id, ts FROM valid_events
  WHERE ipinyou_id NOT IN (SELECT ipinyou_id FROM valid_events GROUP BY 1
                           HAVING count(*) > 0.01 * (SELECT count(*) FROM valid_events))
  QUALIFY row_number() OVER (PARTITION BY CAST(ts AS DATE), bid_id
                             ORDER BY arrival_ts DESC, "partition" DESC, "offset" DESC) = 1)
""")
