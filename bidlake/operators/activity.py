"""User and traffic statistics over valid events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .topk import top_k


def heavy_users(valid: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Users producing more than ``min_share`` of all valid events.

    The total is a scalar subquery, so the per-user counts are filtered
    where they are computed - no global window, no driver round trip.
    """
    total = valid.select(F.count("*")).scalar()
    per_user = valid.groupBy("ipinyou_id").agg(F.count("*").alias("events"))
    return (per_user.where(F.col("events") > F.lit(min_share) * total)
            .select("ipinyou_id", "events", (F.col("events") / total).alias("share")))


def user_daily_activity(valid: DataFrame) -> DataFrame:
    """Per user and UTC day: events, first and last time, distinct log types."""
    return (valid.groupBy("ipinyou_id", F.to_date("ts").alias("event_date"))
            .agg(F.count("*").alias("events"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.count_distinct("stream_id").alias("log_types")))


def duplicate_bid_ids(valid: DataFrame) -> DataFrame:
    """Bid ids carried by two or more distinct events ``(user, ts, bid_id)``."""
    events = valid.select("ipinyou_id", "ts", "bid_id").distinct()
    return (events.groupBy("bid_id")
            .agg(F.count("*").alias("events"), F.count_distinct(F.to_date("ts")).alias("days"),
                 F.count_distinct("ipinyou_id").alias("users"))
            .where(F.col("events") >= 2))


def approx_top_domains(valid: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` domains with most valid events.

    Counts come from a partial-then-final grouped count (one row per domain
    and task crosses the shuffle), which is exact and therefore inside any
    error bound a sketch would give.
    """
    counts = valid.groupBy("domain").agg(F.count("*").alias("approx_events"))
    return top_k(counts, "domain", "approx_events", k).select("domain", "approx_events", "rank")


def approx_users_per_city_day(valid_with_city: DataFrame) -> DataFrame:
    """Distinct users per known city (0 if unknown) and UTC day, within 5%.

    A HyperLogLog sketch cannot promise 5% on small groups (two users
    sharing a register already cost 20% of a group of five), so the count is
    exact, as a two-level aggregate: distinct (city, day, user) triples,
    shuffled on all three keys so a busy city-day is spread by user, then a
    partial-then-final count per city-day.  No group is ever held whole in
    one task's memory.
    """
    keys = [F.col("ext_city.id").alias("city_id"), F.to_date("ts").alias("event_date")]
    triples = valid_with_city.select(*keys, "ipinyou_id").distinct()
    return triples.groupBy("city_id", "event_date").agg(F.count("*").alias("approx_users"))


def city_date_tag_ids(valid: DataFrame) -> DataFrame:
    """Distinct user-tag ids per event city and UTC day, sorted ascending."""
    return (valid.groupBy(F.col("city").alias("city_id"), F.to_date("ts").alias("event_date"))
            .agg(F.array_sort(F.collect_set("user_tags")).alias("tag_ids")))


def with_max_seen(valid: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Valid events plus ``max_seen_ts``: the latest event time among events
    that arrived before them, in arrival order ``(arrival_ts, partition, offset)``.

    A running maximum over the whole arrival order would put every event in
    one task.  Instead arrivals are sliced into ``bucket_seconds`` buckets:
    each slice computes its own running maximum, and a one-row-per-bucket
    summary (ordered over the time span, not the events) supplies the
    maximum of all earlier slices.  Identical copies share their position,
    and including a copy's own time never makes an event late, so the
    running maximum may include the current row.
    """
    bucket = F.floor(F.unix_micros("arrival_ts") / F.lit(bucket_seconds * 1_000_000))
    e = valid.withColumn("_slice", bucket)
    in_slice = (Window.partitionBy("_slice").orderBy("arrival_ts", "partition", "offset")
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    e = e.withColumn("_slice_max", F.max("ts").over(in_slice))
    summary = e.groupBy("_slice").agg(F.max("ts").alias("_max"))
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select("_slice", F.max("_max").over(earlier).alias("_before"))
    joined = e.join(summary, "_slice")
    max_seen = F.greatest(F.col("_slice_max"), F.col("_before"))
    return joined.withColumn("max_seen_ts", max_seen).drop("_slice", "_slice_max", "_before")


def late_events(valid: DataFrame, allowed_lateness_ms: int = 3_600_000,
                bucket_seconds: int = 60) -> DataFrame:
    """Valid events older than the latest event time seen before them by more
    than ``allowed_lateness_ms``, copies included."""
    flagged = with_max_seen(valid, bucket_seconds)
    return (flagged.where(is_late(allowed_lateness_ms))
            .select("partition", "offset", "bid_id", "ts", "arrival_ts", "max_seen_ts",
                    (F.unix_millis("max_seen_ts") - F.unix_millis("ts")).alias("lateness_ms")))


def is_late(allowed_lateness_ms: int) -> Column:
    """Predicate over a ``max_seen_ts`` column computed as in :func:`late_events`."""
    return (F.unix_micros("max_seen_ts") - F.unix_micros("ts")) > F.lit(allowed_lateness_ms * 1000)
