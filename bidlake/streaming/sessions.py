"""Sessions on a stream, with Spark's own session windows.

Events of a user at most 30 minutes apart form a session.  Spark keeps the open
ones as state, joins those that a late event connects, and emits each once, when the
watermark has passed the last time at which it could still grow.  Each task joins
its own events first, so a busy user sends sessions over the network, not events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GAP = "30 minutes"
STATUS_CLOSED = 3
#: Join the sessions of each task before they are shuffled.
MERGE_FIRST = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def closed_sessions(events: DataFrame, gap: str = GAP) -> DataFrame:
    """Sessions of a stream of (ipinyou_id, ts) with a watermark on ts, each as it closes."""
    events.sparkSession.conf.set(MERGE_FIRST, "true")
    return (events.groupBy("ipinyou_id", F.session_window("ts", gap).alias("_w"))
            .agg(F.max("ts").alias("ts_end"), F.count("*").alias("event_count"))
            .select("ipinyou_id", F.col("_w.start").alias("ts_start"), "ts_end", "event_count",
                    F.lit(STATUS_CLOSED).cast("tinyint").alias("status")))
