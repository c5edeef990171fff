"""Live session table: each session is stored, with its counters, when it closes.

Every micro-batch is cut into sessions of its own, which are joined with the
sessions left open so far.  What a busy user did in a batch is thus one row per
session before it meets the state.  The joined sessions are written to
``state/batch_id=N``; the next batch goes on from there.  A session closes once
the stream is ``wait_seconds`` past the time at which it could still grow.

An event may come later than that.  The closed sessions that it touches are then
taken out of the table again and stored anew with it, so the table always holds the
sessions of all events so far but for the open ones.

A batch that is run again after a failure reads the same earlier state and
overwrites its own two folders, so nothing is lost and nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.sessions import GAP_SECONDS, USER, session_records
from ..sources.tables import KeyedTable, staged

WAIT_SECONDS = 48 * 3600
FIRST_EVENT = ["first_bid_id", "state", "city", "log_type", "ad_exchange", "user_agent"]
COUNTERS = ["keyword_counters", "bid_counters"]


def _added(counters: str):
    """The sum, key by key, of a group's counter maps."""
    both = lambda total, more: F.map_zip_with(
        total, more, lambda _, a, b: F.coalesce(a, F.lit(0).cast("bigint")) + F.coalesce(b, F.lit(0).cast("bigint")))
    parts = F.collect_list(counters)
    return F.aggregate(F.slice(parts, 2, F.greatest(F.size(parts), F.lit(1))), parts[0], both)


def joined_sessions(parts: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Sessions made of ``parts``, which are sessions of some of the events.

    Parts at most ``gap_seconds`` apart are one session.  Its counters are added
    up, and its first-event records are those of the earliest part.
    """
    order = ["ts_start", "first_bid_id"]
    before = Window.partitionBy(USER).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy(USER).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    idle = F.unix_micros("ts_start") - F.unix_micros(F.max("ts_end").over(before))
    starts = F.coalesce(idle > F.lit(gap_seconds * 1_000_000), F.lit(True))
    numbered = parts.withColumn("_starts", starts.cast("int")).withColumn("_session", F.sum("_starts").over(so_far))
    return (numbered.groupBy(USER, "_session")
            .agg(F.min("ts_start").alias("ts_start"), F.max("ts_end").alias("ts_end"),
                 *[_added(c).alias(c) for c in COUNTERS],
                 F.min_by(F.struct(*FIRST_EVENT), F.struct(*order)).alias("_first"))
            .select(USER, "ts_start", "ts_end", *COUNTERS, "_first.*"))


class LiveSessions:
    """State and output of the live session job.

    In the table, a row without ``ts_end`` says that the session stored under its key
    before is no more.
    """

    def __init__(self, table: KeyedTable, state_root: str, wait_seconds: int = WAIT_SECONDS):
        self.table = table
        self.state_root = state_root.rstrip("/")
        self.gap_us = F.lit(GAP_SECONDS * 1_000_000)
        self.keep_us = F.lit((GAP_SECONDS + wait_seconds) * 1_000_000)

    def state(self, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Sessions closed by batch ``batch_id``, and those it left open."""
        rows = self.table.spark.read.parquet(f"{self.state_root}/batch_id={batch_id}")
        # the session of the latest event is always open, so the state knows how far the stream is
        latest = rows.select(F.max(F.unix_micros("ts_end"))).scalar()
        closed = F.unix_micros("ts_end") + self.keep_us < latest
        return rows.where(closed), rows.where(~closed)

    def touched(self, parts: DataFrame, batch_id: int) -> DataFrame | None:
        """Sessions closed before batch ``batch_id`` that its ``parts`` join or extend; None without late parts."""
        latest = self.state(batch_id - 1)[1].agg(F.max(F.unix_micros("ts_end")).alias("latest")).first().latest
        late = parts.where(F.unix_micros("ts_start") - self.gap_us + self.keep_us < F.lit(latest))
        if late.isEmpty():
            return None
        closed = self.table.read(only=lambda rows: rows.where(F.col("batch_id") < batch_id))
        late = late.select(F.col(USER).alias("_user"), F.unix_micros("ts_start").alias("_from"), F.unix_micros("ts_end").alias("_to"))
        near = ((F.col(USER) == F.col("_user")) & (F.unix_micros("ts_end") + self.gap_us >= F.col("_from"))
                & (F.unix_micros("ts_start") - self.gap_us <= F.col("_to")))
        return staged(self.table.spark, closed.join(late, near, "left_semi"), "reopened-sessions")

    def process(self, assigned: DataFrame, batch_id: int) -> None:
        """Add one micro-batch of enriched events, each with the start of its session in the batch."""
        parts, gone = session_records(assigned, first_id=True), None
        if batch_id > 0:
            parts = staged(self.table.spark, parts, "session-parts")
            gone = self.touched(parts, batch_id)
            parts = parts.unionByName(self.state(batch_id - 1)[1])
            if gone is not None:
                parts = parts.unionByName(gone.select(*parts.columns))
        joined_sessions(parts).write.mode("overwrite").parquet(f"{self.state_root}/batch_id={batch_id}")
        rows = self.state(batch_id)[0]
        if gone is not None:
            keys = {USER, "ts_start"}
            rows = rows.unionByName(gone.select(*(c if c in keys else F.lit(None).cast(rows.schema[c].dataType).alias(c)
                                                  for c in rows.columns)))
        self.table.write_batch(rows, batch_id)

    def all_sessions(self, batch_id: int) -> DataFrame:
        """The stored sessions and those still open after batch ``batch_id``, as if all closed now."""
        still_open = self.state(batch_id)[1]
        return self.table.read().select(*still_open.columns).unionByName(still_open)
