"""Campaign results: what an advertiser's impressions, clicks and conversions add up to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

IMPRESSION, CLICK, CONVERSION = 2, 3, 4
# Width of the time slices that spread one busy user's contacts over tasks.
SLICE_SECONDS = 3600


def campaign_performance(events: DataFrame, impression: int = IMPRESSION, click: int = CLICK,
                         conversion: int = CONVERSION) -> DataFrame:
    """Counts, reach and cost per (advertiser, creative) of distinct events.

    Events are summed per user first, so reach is the number of users with an
    impression and needs no distinct set, however busy a creative is.
    """
    of_type = lambda t: F.count_if(F.col("stream_id") == F.lit(t))
    creative = ["advertiser_id", "creative_id"]
    per_user = (events.groupBy(*creative, "ipinyou_id")
                .agg(of_type(impression).alias("impressions"), of_type(click).alias("clicks"),
                     of_type(conversion).alias("conversions"), F.sum("paying_price").alias("cost")))
    totals = (per_user.groupBy(*creative)
              .agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
                   F.sum("conversions").alias("conversions"), F.count_if(F.col("impressions") > 0).alias("reach"),
                   F.sum("cost").cast("decimal(28,4)").alias("cost")))
    return (totals.withColumn("frequency", F.try_divide("impressions", "reach"))
            .withColumn("click_rate", F.try_divide("clicks", "impressions")))


def attribute_conversions(events: DataFrame, days: int = 7, impression: int = IMPRESSION, click: int = CLICK,
                          conversion: int = CONVERSION) -> DataFrame:
    """Each conversion with the contact it is credited to: the last click, or else the last impression.

    Contacts are those of the same user and advertiser, at most ``days`` before
    the conversion or at the same instant.  Only the latest click and the latest
    impression can be credited, so running maxima replace a join of every
    conversion with every contact.  They run within hourly slices; a summary with
    one row per slice carries the latest contacts of earlier slices.
    """
    pair = ["ipinyou_id", "advertiser_id"]
    contact = F.struct("ts", "bid_id", "creative_id", "ad_exchange")
    converts = F.col("stream_id") == F.lit(conversion)
    rows = (events.where(F.col("stream_id").isin(impression, click, conversion))
            .select(*pair, "ts", "bid_id", converts.alias("_converts"),
                    F.floor(F.unix_micros("ts") / F.lit(SLICE_SECONDS * 1_000_000)).alias("_slice"),
                    F.when(F.col("stream_id") == F.lit(click), contact).alias("_click"),
                    F.when(F.col("stream_id") == F.lit(impression), contact).alias("_impression")))
    # a range frame takes in every contact of the conversion's own instant
    so_far = (Window.partitionBy(*pair, "_slice").orderBy("ts")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = Window.partitionBy(*pair).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    kinds = ["_click", "_impression"]
    carried = (rows.groupBy(*pair, "_slice").agg(*[F.max(k).alias(k) for k in kinds])
               .select(*pair, "_slice", *[F.max(k).over(earlier).alias(f"{k}_before") for k in kinds]))
    found = (rows.select(*pair, "_slice", "ts", "bid_id", "_converts", *[F.max(k).over(so_far).alias(k) for k in kinds])
             .where("_converts").join(carried, [*pair, "_slice"]))

    def recent(kind):
        last = F.coalesce(F.col(kind), F.col(f"{kind}_before"))
        return F.when(last["ts"] >= F.col("ts") - F.make_dt_interval(F.lit(days)), last)

    found = found.withColumn("_c", recent("_click")).withColumn("_i", recent("_impression"))
    touch = F.coalesce("_c", "_i")
    return found.select(
        "ipinyou_id", F.col("ts").alias("conversion_ts"), F.col("bid_id").alias("conversion_bid_id"), "advertiser_id",
        F.when(F.col("_c").isNotNull(), "click").when(F.col("_i").isNotNull(), "impression").alias("touch_type"),
        touch["ts"].alias("touch_ts"), touch["bid_id"].alias("touch_bid_id"),
        touch["creative_id"].alias("touch_creative_id"), touch["ad_exchange"].alias("touch_ad_exchange"))
