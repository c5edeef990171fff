"""User sessions: runs of a user's events with no idle gap over 30 minutes.

A user's events are ordered by ``(ts, bid_id)``; a session starts at an
event whose time is more than ``gap`` after the previous event's time, so a
gap of exactly 30 minutes stays in one session.  Event time decides, never
arrival order, and sessions are never capped.

Skew: one crawler may own a large share of all events, so nothing here
partitions by user alone over raw events.  Events are split into
``(user, time bucket)`` slices; each slice finds its own session starts with
a window, and a small per-slice summary (one row per user and bucket)
carries the session in effect across bucket edges.  Only that summary is
ordered per user, and its size is bounded by the time span, not by the
number of events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GAP_SECONDS = 30 * 60
BUCKET_SECONDS = 10 * 60
USER = "ipinyou_id"


def _micros(c: Column) -> Column:
    return F.unix_micros(c)


def assign_sessions(events: DataFrame, gap_seconds: int = GAP_SECONDS,
                    bucket_seconds: int = BUCKET_SECONDS, user: str = USER) -> DataFrame:
    """``events`` plus ``ts_start``: the start time of each event's session.

    The result is exact for any bucket width; the width only trades the
    size of a slice against the length of the per-user summary.
    """
    gap_us = F.lit(gap_seconds * 1_000_000)
    b = F.floor(_micros(F.col("ts")) / F.lit(bucket_seconds * 1_000_000)).alias("_bucket")
    e = events.withColumn("_bucket", b)

    in_slice = Window.partitionBy(user, "_bucket").orderBy("ts", "bid_id")
    prev_ts = F.lag("ts").over(in_slice)
    e = e.withColumn("_local_start",
                     F.when(prev_ts.isNotNull() & ((_micros(F.col("ts")) - _micros(prev_ts)) > gap_us),
                            F.col("ts")))
    e = e.withColumn("_run_start", F.last("_local_start", ignorenulls=True).over(
        in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    slices = e.groupBy(user, "_bucket").agg(F.min("ts").alias("_first_ts"), F.max("ts").alias("_last_ts"),
                                           F.max("_local_start").alias("_last_local"))
    per_user = Window.partitionBy(user).orderBy("_bucket")
    prev_last = F.lag("_last_ts").over(per_user)
    first_starts = prev_last.isNull() | ((_micros(F.col("_first_ts")) - _micros(prev_last)) > gap_us)
    slices = slices.withColumn("_first_starts", first_starts)
    slices = slices.withColumn(
        "_end_start", F.coalesce(F.col("_last_local"), F.when(F.col("_first_starts"), F.col("_first_ts"))))
    carried = F.last("_end_start", ignorenulls=True).over(per_user.rowsBetween(Window.unboundedPreceding, -1))
    slices = slices.select(user, "_bucket", F.when(F.col("_first_starts"), F.col("_first_ts"))
                           .otherwise(carried).alias("_head_start"))

    out = e.join(slices, [user, "_bucket"])
    return (out.withColumn("ts_start", F.coalesce(F.col("_run_start"), F.col("_head_start")))
            .drop("_bucket", "_local_start", "_run_start", "_head_start"))


SESSION_KEY = [USER, "ts_start"]


def sessionize(assigned: DataFrame) -> DataFrame:
    """One row per session: bounds, event count, first and last bid id."""
    order = F.struct("ts", "bid_id")
    return (assigned.groupBy(*SESSION_KEY)
            .agg(F.max("ts").alias("ts_end"), F.count("*").alias("event_count"),
                 F.min(order)["bid_id"].alias("first_bid_id"),
                 F.max(order)["bid_id"].alias("last_bid_id")))


def session_bounds(events: DataFrame, first: Sequence[str] = (), gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Sessions of events as in :func:`sessionize`, from one pass over them.

    Events of a user in one ten-minute slice always share a session, so slices are
    summed up before the shuffle and only their summaries are put in order.  ``first``
    names columns of the first event to keep, as ``first_<name>``.
    """
    slice_of = F.floor(_micros(F.col("ts")) / F.lit(BUCKET_SECONDS * 1_000_000))
    order = F.struct("ts", "bid_id", *first)
    slices = (events.groupBy(USER, slice_of.alias("_slice"))
              .agg(F.count("*").alias("_n"), F.min(order).alias("_first"), F.max(F.struct("ts", "bid_id")).alias("_last")))
    per_user = Window.partitionBy(USER).orderBy("_slice")
    idle = _micros(F.col("_first.ts")) - _micros(F.lag("_last.ts").over(per_user))
    starts = F.coalesce(idle > F.lit(gap_seconds * 1_000_000), F.lit(True))
    slices = slices.withColumn("_start", F.when(starts, F.col("_first.ts")))
    return (slices.withColumn("ts_start", F.last("_start", ignorenulls=True).over(per_user))
            .groupBy(*SESSION_KEY).agg(F.max("_last").alias("_last"), F.sum("_n").alias("event_count"), F.min("_first").alias("_first"))
            .select(*SESSION_KEY, F.col("_last.ts").alias("ts_end"), "event_count", F.col("_first.bid_id").alias("first_bid_id"),
                    F.col("_last.bid_id").alias("last_bid_id"), *(F.col(f"_first.{c}").alias(f"first_{c}") for c in first)))


def keyword_counts(assigned: DataFrame) -> DataFrame:
    """Keyword occurrences per session; repeats within an event count each time."""
    kw = assigned.select(*SESSION_KEY, F.explode(F.col("ext_user_tags.keywords")).alias("keyword"))
    return kw.groupBy(*SESSION_KEY, "keyword").agg(F.count("*").alias("occurrences"))


def log_type_counts(assigned: DataFrame) -> DataFrame:
    """Events per log type and session; unknown types share ``(0, '')``."""
    return (assigned.groupBy(*SESSION_KEY, F.col("ext_log_type.id").alias("log_type_id"),
                             F.col("ext_log_type.name").alias("log_type_name"))
            .agg(F.count("*").alias("events")))


def summary_by_city(sessions: DataFrame) -> DataFrame:
    """Sessions per ``city_id`` of their first event: count, events, mean size and duration."""
    duration_s = (F.unix_millis("ts_end") - F.unix_millis("ts_start")) / F.lit(1000.0)
    return (sessions.groupBy("city_id")
            .agg(F.count("*").alias("sessions"), F.sum("event_count").alias("events"),
                 F.avg(duration_s).alias("avg_duration_s"))
            .select("city_id", "sessions", "events", (F.col("events") / F.col("sessions")).alias("avg_events"),
                    "avg_duration_s"))


LENGTH_BUCKETS = [("1", 1, 1), ("2", 2, 2), ("3-5", 3, 5), ("6-10", 6, 10), ("11-100", 11, 100),
                  ("101+", 101, None)]


def length_histogram(sessions: DataFrame) -> DataFrame:
    """Number of sessions per event-count bucket."""
    n = F.col("event_count")
    bucket = None
    for name, lo, hi in LENGTH_BUCKETS:
        cond = (n >= lo) if hi is None else n.between(lo, hi)
        bucket = F.when(cond, F.lit(name)) if bucket is None else bucket.when(cond, F.lit(name))
    return sessions.groupBy(bucket.alias("bucket")).agg(F.count("*").alias("sessions"))


def closed_before(sessions: DataFrame, as_of: Column, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Sessions idle for more than ``gap`` at ``as_of``."""
    idle_end = F.col("ts_end") + F.make_interval(secs=F.lit(gap_seconds))
    return sessions.where(idle_end < as_of)


def live_per_hour(sessions: DataFrame, first_ts: Column, last_ts: Column,
                  gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Sessions live at each hour start h: ``ts_start <= h < ts_end + gap``.

    Each session adds +1 at the first hour start at or after its start and
    -1 at the first hour start at or after its expiry; a running sum over
    the hour axis gives the live count.  Work is linear in sessions and
    the ordered axis has one row per hour of the data's span.
    """
    hour_us = 3_600_000_000
    start_us = F.unix_micros("ts_start")
    end_us = F.unix_micros("ts_end") + F.lit(gap_seconds * 1_000_000)
    ceil_hour = lambda us: F.timestamp_micros((F.ceil(us / F.lit(hour_us)) * F.lit(hour_us)).cast("bigint"))
    deltas = sessions.select(F.explode(F.array(
        F.struct(ceil_hour(start_us).alias("h"), F.lit(1).alias("d")),
        F.struct(ceil_hour(end_us).alias("h"), F.lit(-1).alias("d")))).alias("x")).select("x.*")
    per_hour = deltas.groupBy("h").agg(F.sum("d").alias("d"))
    span = sessions.sparkSession.range(1).select(F.explode(F.sequence(
        F.date_trunc("hour", first_ts), F.date_trunc("hour", last_ts), F.expr("interval 1 hour"))).alias("h"))
    # hours before the span still carry sessions into it
    axis = span.unionByName(per_hour.select("h")).distinct()
    running = (axis.join(per_hour, "h", "left")
               .withColumn("live", F.sum(F.coalesce(F.col("d"), F.lit(0))).over(
                   Window.orderBy("h").rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return running.join(span, "h", "left_semi").select(F.col("h").alias("hour_start"),
                                                       F.col("live").cast("bigint").alias("live_sessions"))


def session_records(assigned: DataFrame, first_id: bool = False) -> DataFrame:
    """Stored form of each session: bounds, counters and first-event records.

    ``keyword_counters`` maps keyword -> occurrences (empty map if none);
    ``bid_counters`` maps ``(log type id, name)`` -> events.  Counter maps
    are built from per-session aggregates, so a map holds at most one entry
    per dictionary keyword or log type, however long the session.  ``first_id``
    adds ``first_bid_id``, the bid id of the first event.
    """
    first = F.min_by(F.struct("bid_id", F.col("ext_state").alias("state"), F.col("ext_city").alias("city"),
                              F.col("ext_log_type").alias("log_type"),
                              F.col("ext_ad_exchange").alias("ad_exchange"),
                              F.col("ext_user_agent").alias("user_agent")),
                     F.struct("ts", "bid_id"))
    base = assigned.groupBy(*SESSION_KEY).agg(F.max("ts").alias("ts_end"), first.alias("_f"))
    kw = (keyword_counts(assigned).groupBy(*SESSION_KEY)
          .agg(F.map_from_entries(F.collect_list(F.struct("keyword", "occurrences"))).alias("keyword_counters")))
    bids = (log_type_counts(assigned).groupBy(*SESSION_KEY)
            .agg(F.map_from_entries(F.collect_list(F.struct(
                F.struct(F.col("log_type_id").alias("id"), F.col("log_type_name").alias("name")),
                F.col("events")))).alias("bid_counters")))
    empty_kw = F.create_map().cast("map<string,bigint>")
    out = base.join(kw, SESSION_KEY, "left").join(bids, SESSION_KEY, "left")
    return out.select(*SESSION_KEY, "ts_end",
                      F.coalesce(F.col("keyword_counters"), empty_kw).alias("keyword_counters"),
                      "bid_counters", F.col("_f.state").alias("state"), F.col("_f.city").alias("city"),
                      F.col("_f.log_type").alias("log_type"), F.col("_f.ad_exchange").alias("ad_exchange"),
                      F.col("_f.user_agent").alias("user_agent"),
                      *([F.col("_f.bid_id").alias("first_bid_id")] if first_id else []))
