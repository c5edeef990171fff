"""The raw bid log as a stream.

In production it arrives on a message broker (``read_broker``; the Kafka connector
jar must be on the classpath).  A stored log is replayed as a topic folder, see
:mod:`bidlake.sources.topic`.  Both give the same columns, so every live job runs
on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .topic import read_topic

RAW_STREAM_SCHEMA = "partition int, offset bigint, arrival_ts timestamp, key string, value string"


def read_replay(spark: SparkSession, path: str) -> DataFrame:
    """A stored log in a topic folder, replayed in arrival order."""
    return read_topic(spark, path, RAW_STREAM_SCHEMA)


def read_broker(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """A Kafka topic; ``options`` name the servers and the topic."""
    records = spark.readStream.format("kafka").options(**options).load()
    return records.select(F.col("partition").cast("int"), F.col("offset").cast("bigint"),
                          F.col("timestamp").alias("arrival_ts"), F.col("key").cast("string"),
                          F.col("value").cast("string"))
