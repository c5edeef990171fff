"""The live job: raw records -> stored events, daily documents, sessions and rejects.

It runs on any streaming DataFrame of raw records, at any trigger.  Each micro-batch
is handled as a unit, and every step reads what the step before it stored:

1. parse the lines and store them by outcome: rejected with a reason, filtered, valid;
2. enrich the valid ones and upsert the keyed event table;
3. derive the batch's daily documents from its stored events, as they lie;
4. cut its stored events into sessions, which join those left open before.

Batch N owns its folder in every table, so when Spark runs a batch again after a
failure or restart nothing is lost and nothing counts twice.  All tasks write; no
rows are held in executor memory between steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ..operators.documents import event_date
from ..operators.enrich import Enricher
from ..operators.parse import EVENT_COLUMNS, is_valid_event, parse_lines, rejected_lines
from ..operators.sessions import assign_sessions
from ..sources.dictionaries import Dictionaries
from ..sources.tables import KeyedTable, write_events_with_documents
from .live_sessions import LiveSessions
from .runner import start

ARRIVAL = ("partition", "offset", "arrival_ts")
#: What sessions keep of a stored event, and the records that are looked up by it.
SESSION_COLUMNS = ["ipinyou_id", "ts", "bid_id", "city", "stream_id", "ad_exchange", "user_tags", "ext_user_agent"]
LOOKED_UP = ["ext_city", "ext_state", "ext_log_type", "ext_ad_exchange", "ext_user_tags"]


class IngestJob:
    """Writes the tables given, and the parsed lines under ``root``."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str, events: KeyedTable, documents: KeyedTable,
                 sessions: LiveSessions):
        self.spark = spark
        self.root = root.rstrip("/")
        self.enricher = Enricher(Dictionaries(spark, data_dir))
        self.events, self.documents, self.sessions = events, documents, sessions

    def process(self, raw: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch of raw records."""
        outcome = (F.when(F.col("reject_reason").isNotNull(), "rejected")
                   .when(is_valid_event(), "valid").otherwise("filtered"))
        lines = parse_lines(raw, keep=ARRIVAL).withColumn("outcome", outcome)
        folder = f"{self.root}/lines/batch_id={batch_id}"
        lines.write.mode("overwrite").partitionBy("outcome").parquet(folder)
        valid = self.spark.read.schema(lines.schema).parquet(folder).where("outcome = 'valid'").select(*ARRIVAL, *EVENT_COLUMNS)

        # a batch spans few days, so every task may write to each of them
        tasks, dealt_by = int(self.spark.conf.get("spark.sql.shuffle.partitions")), ["event_date", "bid_id"]
        dealt = valid.withColumn("event_date", event_date()).repartition(tasks, *dealt_by)
        stored = write_events_with_documents(dealt, dealt_by, self.enricher.enrich, self.events, self.documents, batch_id)
        # sessions are found on ids; dictionary records are wide and are looked up afterwards
        assigned = assign_sessions(stored.select(*SESSION_COLUMNS))
        self.sessions.process(self.enricher.enrich(assigned, only=LOOKED_UP), batch_id)

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """The job over a stream of raw records (partition, offset, arrival_ts, key, value)."""
        return records.writeStream.foreachBatch(self.process)

    def start(self, records: DataFrame, every: str = "10 seconds") -> StreamingQuery:
        """Run until stopped, with a micro-batch ``every`` so often."""
        return start(self.writer(records), self.checkpoint, every)

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint/ingest"

    def rejects(self) -> DataFrame:
        return rejected_lines(self.spark.read.parquet(f"{self.root}/lines").where("outcome = 'rejected'"))
