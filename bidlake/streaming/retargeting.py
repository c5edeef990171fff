"""Clicks without a conversion, found on the stream.

Spark keeps the clicks that still wait, and the conversions that may answer them, as
the state of an outer join.  A click is emitted once, when the watermark has passed
the last time at which a conversion could still count.

Whether an event is a click depends on its first arrival, so all events matter for that.
It is settled batch by batch on the stored events, and only clicks and conversions,
a small share, enter the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_if_stored

CLICK, CONVERSION = 3, 4
EVENT_KEY = ["ipinyou_id", "ts", "bid_id"]
#: What the job needs of an event, with types.
COLUMNS = {"ipinyou_id": "string", "ts": "timestamp", "bid_id": "string", "arrival_ts": "timestamp", "stream_id": "int",
           "advertiser_id": "int", "creative_id": "string"}


def write_contacts(spark: SparkSession, admitted: str, target: str, batch_id: int) -> None:
    """Add the clicks and conversions that batch ``batch_id`` brought first to the topic ``target``.

    ``admitted`` is the topic of admitted events.  Of the earlier ones, those that may
    be the same event are read: their time lies within that of the new contacts.
    """
    stored = read_if_stored(spark, admitted)
    if stored is None:
        return
    is_new = (F.col("segment") == batch_id) & F.col("stream_id").isin(CLICK, CONVERSION)
    new = stored.where(is_new)
    span = new.agg(F.min("ts").alias("first"), F.max("ts").alias("last")).first()
    keys = new.select(*(F.col(c).alias(f"_{c}") for c in EVENT_KEY)).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in EVENT_KEY]
    copies = stored.where(F.col("ts").between(F.lit(span.first), F.lit(span.last))).join(keys, same, "left_semi")
    first = F.min(F.struct("arrival_ts", "partition", "offset", "segment", "stream_id", "advertiser_id", "creative_id"))
    (copies.groupBy(*EVENT_KEY).agg(first.alias("_e")).select(*EVENT_KEY, "_e.*").where(is_new).drop("segment")
     .write.mode("overwrite").partitionBy("partition").parquet(f"{target}/segment={batch_id}"))


def abandoned_clicks(events: DataFrame, hours: int = 24) -> DataFrame:
    """Clicks of a stream with a watermark on ts that no conversion follows within ``hours``, both ends included.

    An event that was sent several times counts as it first arrived.  Event time
    decides, so a conversion may arrive before its click.
    """
    first = F.min(F.struct("arrival_ts", "partition", "offset", "stream_id", "advertiser_id", "creative_id"))
    once = events.groupBy(*EVENT_KEY).agg(first.alias("_e")).select(*EVENT_KEY, "_e.stream_id", "_e.advertiser_id", "_e.creative_id")
    clicks = once.where(F.col("stream_id") == CLICK).drop("stream_id")
    answers = (once.where(F.col("stream_id") == CONVERSION)
               .select(F.col("ipinyou_id").alias("_user"), F.col("advertiser_id").alias("_advertiser"), F.col("ts").alias("_ts")))
    follows = ((F.col("ipinyou_id") == F.col("_user")) & (F.col("advertiser_id") == F.col("_advertiser"))
               & (F.col("_ts") >= F.col("ts")) & (F.col("_ts") <= F.col("ts") + F.expr(f"INTERVAL {int(hours)} HOURS")))
    return (clicks.join(answers, follows, "leftOuter").where(F.col("_ts").isNull())
            .select(*EVENT_KEY, "advertiser_id", "creative_id"))
