"""Which valid events of the stream are in time, decided exactly and in arrival order.

An event is late if its time is further behind the latest time seen in an earlier
record than allowed, wherever the micro-batches begin.  A batch therefore needs
the latest time of all batches before it, which each batch notes.  Events in time
become a topic with one segment per batch: streams that read it see the same
batches, so their watermark never passes an event that was admitted.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators.activity import is_late, with_max_seen
from ..operators.parse import valid_events
from ..sources.tables import read_if_stored
from ..sources.topic import read_topic

ARRIVAL = ("partition", "offset", "arrival_ts")
LATENESS_MS = 48 * 3600 * 1000
#: What sessions and time windows need of an event.
ADMITTED = {"ipinyou_id": "string", "ts": "timestamp", "stream_id": "int", "paying_price": "decimal(18,4)",
            "bidding_price": "decimal(18,4)"}


class Admission:
    """Folders ``valid``, ``judged`` and ``progress`` under ``root``; batch N owns its part of each.

    ``columns`` names what the admitted events keep, with types; ``ts`` must be among them.
    """

    def __init__(self, spark: SparkSession, root: str, allowed_lateness_ms: int = LATENESS_MS, columns: dict[str, str] = ADMITTED):
        self.spark = spark
        self.root = root.rstrip("/")
        self.allowed_lateness_ms = allowed_lateness_ms
        self.columns = columns
        self.latest: dict[int, datetime] | None = None

    def latest_before(self, batch_id: int) -> datetime | None:
        """Latest event time of all earlier batches; each note covers those before it."""
        if self.latest is None:
            notes = read_if_stored(self.spark, f"{self.root}/progress")
            last = notes.orderBy(F.col("batch_id").desc()).limit(2).collect() if notes is not None else []
            self.latest = {r.batch_id: r.max_ts for r in last}
        return self.latest.get(max((n for n in self.latest if n < batch_id), default=-1))

    def process(self, raw: DataFrame, batch_id: int) -> None:
        """Admit one micro-batch of raw records, later than those of all earlier batches."""
        valid = valid_events(raw, extra=ARRIVAL).select(*dict.fromkeys([*ARRIVAL, *self.columns]))
        folder = f"{self.root}/valid/batch_id={batch_id}"
        valid.write.mode("overwrite").parquet(folder)

        before = self.latest_before(batch_id)
        seen = Observation(f"admitted_{batch_id}")
        events = with_max_seen(self.spark.read.schema(valid.schema).parquet(folder))
        late = is_late(self.allowed_lateness_ms)
        (events.withColumn("max_seen_ts", F.greatest("max_seen_ts", F.lit(before).cast("timestamp")))
         .withColumn("late", F.coalesce(late, F.lit(False))).withColumn("segment", F.lit(batch_id))
         .observe(seen, F.max("max_seen_ts").alias("latest")).drop("max_seen_ts", *{"arrival_ts"} - self.columns.keys())
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("late", "segment", "partition").parquet(f"{self.root}/judged"))
        # without valid events the batch leaves the latest time as it was
        latest = seen.get["latest"] or before
        self.latest = {n: t for n, t in self.latest.items() if n == batch_id - 1} | {batch_id: latest}
        (self.spark.createDataFrame([(latest,)], "max_ts timestamp").coalesce(1)
         .write.mode("overwrite").parquet(f"{self.root}/progress/batch_id={batch_id}"))

    def late_events(self) -> DataFrame:
        """The valid events that came too late."""
        return self.spark.read.parquet(f"{self.root}/judged").where(F.col("late").cast("boolean"))

    @property
    def admitted(self) -> str:
        """The topic of admitted events."""
        return f"{self.root}/judged/late=false"

    def admitted_stream(self, complete: bool, topic: str | None = None) -> DataFrame:
        """The admitted events as a stream with their watermark; ``topic`` holds some of them, by default all.

        ``complete``: the log has ended, so everything that waits for more events is emitted.
        """
        schema = ", ".join(f"{name} {kind}" for name, kind in {"partition": "int", "offset": "bigint", **self.columns}.items())
        events = read_topic(self.spark, topic or self.admitted, schema, end_column="ts" if complete else None)
        # one more millisecond: an event that is late by just the allowance may still extend a session
        return events.withWatermark("ts", f"{self.allowed_lateness_ms + 1} milliseconds")
