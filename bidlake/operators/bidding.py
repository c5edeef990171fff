"""What-if replays of auctions, and a model of what an ad contact costs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import staged

ACCOUNT = ["bid_factor", "advertiser_id", "event_date"]
AUCTION_ORDER = ["ts", "bid_id", "ipinyou_id"]
AMOUNT = "decimal(28,4)"
SLICE_SECONDS = 600

#: What a price may depend on, the broadest first.
PRICE_FEATURES = ["stream_id", "ad_exchange", "advertiser_id", "ad_slot_width", "ad_slot_format"]
#: So many events must speak for an effect before half of it is believed.
DOUBT = 500


def replay_bids(auctions: DataFrame, factors: Sequence[str], budget: int) -> DataFrame:
    """Wins and spend per bid factor, advertiser and UTC day, had all bids been multiplied by the factor.

    An auction is won if the new bid reaches the price paid then.  The first win that
    the day's budget cannot pay ends the day.  A busy advertiser's day is added up in
    slices of ten minutes; each starts from the sums of the slices before it.

    ``auctions`` is read twice, so it should be stored.
    """
    factor = F.explode(F.array(*(F.lit(f).cast("decimal(4,2)") for f in factors)))
    bids = (auctions.select(*AUCTION_ORDER, "advertiser_id", "bidding_price", "paying_price", factor.alias("bid_factor"))
            .withColumn("event_date", F.to_date("ts"))
            .withColumn("_slice", F.floor(F.unix_seconds("ts") / F.lit(SLICE_SECONDS)))
            .withColumn("_cost", F.when(F.col("bid_factor") * F.col("bidding_price") >= F.col("paying_price"), F.col("paying_price"))))
    none = F.lit(0).cast(AMOUNT)
    earlier = Window.partitionBy(*ACCOUNT).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (bids.groupBy(*ACCOUNT, "_slice")
              .agg(F.count("*").alias("_auctions"), F.count("_cost").alias("_wins"), F.sum("_cost").cast(AMOUNT).alias("_spend"))
              .withColumn("_wins_before", F.coalesce(F.sum("_wins").over(earlier), F.lit(0)))
              .withColumn("_spend_before", F.coalesce(F.sum("_spend").over(earlier).cast(AMOUNT), none)))

    before = Window.partitionBy(*ACCOUNT, "_slice").orderBy(*AUCTION_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.select(*ACCOUNT, "_slice", "_wins_before", "_spend_before")
    wins = (bids.where(F.col("_cost").isNotNull()).join(starts, [*ACCOUNT, "_slice"])
            .withColumn("won", F.col("_wins_before") + F.count("*").over(before))
            .withColumn("spend", (F.col("_spend_before") + F.coalesce(F.sum("_cost").over(before), none)).cast(AMOUNT)))
    stops = (wins.where(F.col("spend") + F.col("_cost") > F.lit(budget))
             .groupBy(*ACCOUNT).agg(F.min(F.struct(*AUCTION_ORDER, "won", "spend")).alias("_stop")))
    totals = slices.groupBy(*ACCOUNT).agg(F.sum("_auctions").alias("auctions"), F.sum("_wins").alias("_wins"),
                                          F.sum("_spend").cast(AMOUNT).alias("_spend"))
    return (totals.join(stops, ACCOUNT, "left")
            .select(*ACCOUNT, "auctions", F.coalesce("_stop.won", "_wins").alias("won"),
                    F.coalesce("_stop.spend", "_spend", none).alias("spend"), F.col("_stop.ts").alias("stopped_at")))


def predict_prices(past: DataFrame, coming: DataFrame, features: Sequence[str] = tuple(PRICE_FEATURES)) -> DataFrame:
    """``coming`` with ``predicted_price``, learnt from the ``paying_price`` of ``past``.

    The prediction is the median price plus one effect per feature: the median of what
    the features before it leave unexplained, drawn towards 0 where few events speak for
    it.  A value that was never seen has no effect.  Without past events nothing can be
    predicted, and no rows are returned.

    ``past`` is read once per feature, so it should be stored.
    """
    spark = past.sparkSession
    middle = past.agg(F.percentile_approx(F.col("paying_price").cast("double"), 0.5)).first()[0]
    if middle is None:
        return coming.withColumn("predicted_price", F.lit(0.0)).where(F.lit(False))
    past = past.select(*features, (F.col("paying_price").cast("double") - F.lit(middle)).alias("_rest"))
    coming = coming.withColumn("predicted_price", F.lit(float(middle)))
    for name in features:
        effect = F.percentile_approx("_rest", 0.5) * F.count("*") / (F.count("*") + F.lit(DOUBT))
        effects = staged(spark, past.where(F.col(name).isNotNull()).groupBy(name).agg(effect.alias("_effect")), "price-effects")
        found = F.coalesce("_effect", F.lit(0.0))
        past = past.join(effects, name, "left").withColumn("_rest", F.col("_rest") - found).drop("_effect")
        coming = coming.join(effects, name, "left").withColumn("predicted_price", F.col("predicted_price") + found).drop("_effect")
    return coming.withColumn("predicted_price", F.greatest("predicted_price", F.lit(0.0)))
