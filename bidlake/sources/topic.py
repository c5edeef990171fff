"""A stored log read as a stream, with the positions of a message broker.

A topic is a folder of Parquet segments, ``segment=N/partition=P/``, written by
Spark.  Records have a stream ``partition`` and an ``offset`` that ascends within
it.  The stream's position is the next offset of every partition, so a batch is a
range of offsets per partition and several tasks read it.  Each batch brings one
segment, in order, so later batches hold later arrivals.

Files are listed and read with pyarrow, on the driver and in the tasks; any path that
pyarrow's file systems open will do (local, HDFS, S3, GCS).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Python workers may not have this package on their path: send the source by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FORMAT = "bid_topic"
#: Position of a topic whose end was announced.
ENDED = "ended"
#: Event time of the record that announces the end: later than any other.
END_TIME = "9000-01-01T00:00:00+00:00"


@dataclass
class RowGroup(InputPartition):
    """Part of a segment's file, and the offsets wanted of it."""

    path: str
    group: int
    partition: int
    first: int
    last: int
    start: int = 0
    end: int = 0


@dataclass
class End(InputPartition):
    """The record that announces the end of the topic."""


class TopicReader(DataSourceStreamReader):
    """Plans a batch per segment and reads row groups in tasks."""

    def __init__(self, path: str, schema: StructType, end_column: str | None):
        self.path = path
        self.schema = to_arrow_schema(schema)
        self.end_column = end_column
        self.at: dict = {}
        self.segments: dict[int, list[RowGroup]] = {}
        self.seen: set[str] = set()

    def refresh(self) -> None:
        """Look for new files; their footers tell which offsets each row group holds."""
        system, root = fs.FileSystem.from_uri(self.path)
        for file in system.get_file_info(fs.FileSelector(root, recursive=True, allow_not_found=True)):
            parts = file.path[len(root):].strip("/").split("/")
            if file.path in self.seen or len(parts) != 3 or not parts[2].endswith(".parquet") or parts[0].startswith("_"):
                continue
            self.seen.add(file.path)
            segment, partition = (int(p.partition("=")[2]) for p in parts[:2])
            footer = pq.read_metadata(file.path, filesystem=system)
            column = footer.schema.to_arrow_schema().get_field_index("offset")
            for group in range(footer.num_row_groups):
                offsets = footer.row_group(group).column(column).statistics
                self.segments.setdefault(segment, []).append(RowGroup(file.path, group, partition, offsets.min, offsets.max))

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        """The position after the first segment with records that were not read yet."""
        self.refresh()
        position = dict(self.at)
        for _, groups in sorted(self.segments.items()):
            for g in groups:
                position[str(g.partition)] = max(position.get(str(g.partition), 0), g.last + 1)
            if position != self.at:
                return position
        if self.end_column:
            position[ENDED] = 1
        return position

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        # after a restart Spark first asks for the empty range at the position it stopped at
        self.at = end
        self.refresh()
        wanted: list[InputPartition] = []
        for groups in self.segments.values():
            for g in groups:
                lo, hi = start.get(str(g.partition), 0), end.get(str(g.partition), 0)
                if lo <= g.last and g.first < hi:
                    wanted.append(RowGroup(g.path, g.group, g.partition, g.first, g.last, lo, hi))
        return wanted + [End()] * (end.get(ENDED, 0) - start.get(ENDED, 0))

    def read(self, part: InputPartition) -> Iterator[pa.RecordBatch]:
        if isinstance(part, End):
            time = pa.scalar(END_TIME).cast(self.schema.field(self.end_column).type)
            yield pa.RecordBatch.from_arrays([pa.array([time.as_py() if f.name == self.end_column else None], f.type)
                                              for f in self.schema], schema=self.schema)
            return
        system, _ = fs.FileSystem.from_uri(self.path)
        file = pq.ParquetFile(system.open_input_file(part.path), coerce_int96_timestamp_unit="us")
        for batch in file.iter_batches(row_groups=[part.group], columns=[f.name for f in self.schema if f.name != "partition"]):
            batch = batch.filter(pc.and_(pc.greater_equal(batch["offset"], part.start), pc.less(batch["offset"], part.end)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([part.partition] * len(batch), f.type) if f.name == "partition" else batch[f.name].cast(f.type)
                 for f in self.schema], schema=self.schema)


class Topic(DataSource):
    """Options: path; endColumn, the event-time column of a last record that announces the end."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def streamReader(self, schema: StructType) -> TopicReader:
        return TopicReader(self.options["path"], schema, self.options.get("endColumn"))


def read_topic(spark: SparkSession, path: str, schema: str, end_column: str | None = None) -> DataFrame:
    """The records of a topic as a streaming DataFrame with the columns of ``schema``.

    With ``end_column`` the topic is complete: after all records comes one that is
    null but for a time in that column later than all others, which closes every
    window that waits for later events.  Use a processing-time trigger: an
    available-now trigger asks for the latest position once and stops after a segment.
    """
    spark.dataSource.register(Topic)
    reader = spark.readStream.format(FORMAT).schema(schema).option("path", path)
    if end_column:
        reader = reader.option("endColumn", end_column)
    return reader.load()


def write_segments(records: DataFrame, path: str, segment) -> None:
    """Add records to a topic, those with a lower ``segment`` number to earlier batches.

    Many tasks write; each sorts a range of offsets.
    """
    tasks = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (records.withColumn("segment", segment).repartitionByRange(tasks, "segment", "partition", "offset")
     .sortWithinPartitions("segment", "partition", "offset")
     .write.mode("append").partitionBy("segment", "partition").parquet(path))


def append_log(log: DataFrame, path: str, stored: DataFrame | None, slice_seconds: int) -> None:
    """Add the records that a topic lacks to it, one segment per arrival slice.

    ``stored`` is the topic as a table.  Offsets ascend with arrival, so what lies
    beyond the last stored offset of a partition is new.
    """
    if stored is not None:
        ends = stored.groupBy(F.col("partition").alias("_p")).agg(F.max("offset").alias("_end"))
        log = (log.join(ends, F.col("partition") == F.col("_p"), "left")
               .where(F.col("_end").isNull() | (F.col("offset") > F.col("_end"))).drop("_p", "_end"))
    write_segments(log, path, F.floor(F.unix_seconds("arrival_ts") / F.lit(slice_seconds)).cast("int"))
