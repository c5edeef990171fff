"""Tables that cut a job's lineage, kept in the folder all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bidlake.session import shared_dir


def written(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` under spark.checkpoint.dir and read it back.

    A later stage that loses an executor then rereads the table instead of
    repeating the work before it.
    """
    path = shared_dir(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
