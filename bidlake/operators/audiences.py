"""Users alike in their interests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

USER = "ipinyou_id"


def lookalikes(interests: DataFrame, converters: DataFrame, size: int = 100) -> DataFrame:
    """The ``size`` users per advertiser whose interests its converted users share most.

    ``interests``: distinct ``(ipinyou_id, keyword)``; ``converters``: distinct
    ``(advertiser_id, ipinyou_id)``.  A user's score is the mean, over their keywords,
    of the share of converters who have the keyword.  Scores compare through whole
    numbers divided once, so equal fractions tie; ties go by user id.

    Users with the same keywords have the same scores, so each set of keywords is
    scored once and only then meets its users.
    """
    sets = interests.groupBy(USER).agg(F.array_sort(F.collect_set("keyword")).alias("_keywords"))
    sets = sets.withColumn("_set", F.sha2(F.to_json("_keywords"), 256))
    converted = converters.groupBy("advertiser_id").agg(F.count("*").alias("_converters"))
    holders = (converters.join(interests, USER).groupBy("advertiser_id", "keyword").agg(F.count("*").alias("_holders")))

    kinds = sets.groupBy("_set").agg(F.first("_keywords").alias("_keywords"))
    scores = (kinds.select("_set", F.size("_keywords").alias("_size"), F.explode("_keywords").alias("keyword"))
              .join(holders, "keyword").groupBy("_set", "_size", "advertiser_id")
              .agg((F.sum("_holders") / F.first("_size")).alias("_mean"), F.sum("_holders").alias("_sum"),
                   F.count("*").alias("shared_keywords")))
    best = Window.partitionBy("advertiser_id").orderBy(F.desc("_mean"), USER)
    return (sets.select(USER, "_set").join(scores, "_set").join(converters, ["advertiser_id", USER], "left_anti")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size)
            .join(converted, "advertiser_id")
            .select("advertiser_id", USER, "rank", (F.col("_sum") / (F.col("_size") * F.col("_converters"))).alias("score"),
                    "shared_keywords"))
