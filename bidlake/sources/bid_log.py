"""The raw bid log: one stream record per row.

Columns: ``partition int, offset bigint, arrival_ts timestamp, key string,
value string``.  ``value`` is one tab-separated bid-log line; ``key`` is the
message key, which the jobs never use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import table_path

RAW_COLUMNS = ["partition", "offset", "arrival_ts", "key", "value"]
RAW_SCHEMA = "offset bigint, partition int, arrival_ts timestamp, key string, value string"


SMALL_SCAN_SPLITS = 64


def read_bid_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored raw bid log of a data folder, every stored row.

    Parsing is CPU-heavy (a split and a dozen pattern checks per line), so the
    few splits of a small log are dealt over more tasks first.  A log of
    ``SMALL_SCAN_SPLITS`` splits or more is never shuffled, however many cores
    the cluster has; store it in smaller row groups to use them all.
    """
    raw = spark.read.parquet(table_path(data_dir, "bid_log_raw")).select(*RAW_COLUMNS)
    cores = min(spark.sparkContext.defaultParallelism, SMALL_SCAN_SPLITS)
    if raw.rdd.getNumPartitions() < cores:
        raw = raw.repartition(cores)
    return raw


def dedupe_replayed_records(raw: DataFrame) -> DataFrame:
    """One row per stream record ``(partition, offset)``.

    A record stored twice is the same record (identical copies); a line sent
    again under a new offset is a new record and stays.  Spark plans this as
    a partial aggregate before the shuffle, so copies collapse map-side.
    """
    return raw.dropDuplicates(["partition", "offset"]).select(
        "partition", "offset", "arrival_ts", "key", "value")


def raw_stream_records(raw: DataFrame) -> DataFrame:
    """The columns a stream consumer reads: position, arrival time and line."""
    return raw.select("partition", "offset", "arrival_ts", "value")


def arrival_order():
    """Sort key of arrival order: arrival time, then stream position."""
    return [F.col("arrival_ts"), F.col("partition"), F.col("offset")]
