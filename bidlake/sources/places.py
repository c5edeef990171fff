"""Places near cities and their stored event responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import table_path

# Shape of one stored response: the place id and its list of events.
EVENT_PAGE_SCHEMA = ("struct<id:string,events:struct<data:array<struct<id:string,name:string,"
                     "start_time:string,attending_count:int>>>>")

# ISO-8601 forms seen for event start times: offset without and with a colon.
START_TIME_FORMATS = ["yyyy-MM-dd'T'HH:mm:ssZ", "yyyy-MM-dd'T'HH:mm:ssXXX", "yyyy-MM-dd'T'HH:mm:ss.SSSZ"]


def read_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "places"))


def read_event_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "place_event_pages"))


def latest_pages(pages: DataFrame) -> DataFrame:
    """Each place's latest stored response (greatest fetch time).

    Identical copies collapse in the partial aggregate; among responses with
    one fetch time the greatest body wins, so the choice is deterministic.
    """
    return (pages.groupBy("place_id")
            .agg(F.max(F.struct("fetched_at", "body")).alias("_p"))
            .select("place_id", F.col("_p.fetched_at").alias("fetched_at"), F.col("_p.body").alias("body")))


def parse_start_time(text):
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(f)) for f in START_TIME_FORMATS])


def flatten_events(pages: DataFrame) -> DataFrame:
    """One row per event object in each response's ``events.data`` list."""
    parsed = pages.select("place_id", "fetched_at",
                          F.from_json("body", EVENT_PAGE_SCHEMA).alias("_r"))
    ev = parsed.select("place_id", "fetched_at", F.explode(F.col("_r.events.data")).alias("_e"))
    return ev.select("place_id", "fetched_at", F.col("_e.id").alias("event_id"),
                     F.col("_e.name").alias("event_name"),
                     parse_start_time(F.col("_e.start_time")).alias("start_time"),
                     F.col("_e.attending_count").alias("attending_count"))
