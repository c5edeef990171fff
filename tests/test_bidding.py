"""Auctions replayed by hand, and price forecasts on made-up prices."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from bidlake.operators.bidding import predict_prices, replay_bids
from bidlake.plans.streams import retarget_abandoned_clicks
from bidlake.streaming.retargeting import write_contacts


def test_the_first_win_above_the_budget_ends_the_day(spark):
    day = dt.datetime(2013, 6, 10)
    paid = [40, 60, 1, 0]
    rows = [(f"b{i}", day + dt.timedelta(hours=i), "u", 7, Decimal(50), Decimal(p)) for i, p in enumerate(paid)]
    auctions = spark.createDataFrame(rows, "bid_id string, ts timestamp, ipinyou_id string, advertiser_id int, "
                                           "bidding_price decimal(18,4), paying_price decimal(18,4)")
    found = {str(r.bid_factor): (r.auctions, r.won, r.spend, r.stopped_at) for r in replay_bids(auctions, ["0.50", "1.00", "2.00"], 100).collect()}
    assert found == {"0.50": (4, 2, 1, None), "1.00": (4, 3, 41, None), "2.00": (4, 2, 100, day + dt.timedelta(hours=2))}
    assert replay_bids(auctions.limit(0), ["1.00"], 100).count() == 0


def test_forecasts_learn_what_a_price_depends_on(spark):
    events = spark.range(20000).select("id", (F.col("id") % 4).alias("kind"), ((F.col("id") % 7) / 7).alias("noise"))
    priced = events.withColumn("paying_price", F.col("kind") * 100 + F.col("noise"))
    coming = spark.createDataFrame([(0,), (3,), (99,), (None,)], "kind long")
    found = {r.kind: r.predicted_price for r in predict_prices(priced, coming, ["kind"]).collect()}
    assert found[0] < 30 and found[3] > 270 and found[99] == found[None]
    assert predict_prices(priced.limit(0), coming, ["kind"]).count() == 0


def test_clicks_are_emitted_once_though_the_job_is_started_again(spark, sf_small, tmp_path):
    first = sorted(retarget_abandoned_clicks(spark, sf_small, root=str(tmp_path)).collect())
    assert first and sorted(retarget_abandoned_clicks(spark, sf_small, root=str(tmp_path)).collect()) == first


def test_only_first_clicks_and_conversions_wait_for_an_answer(spark, tmp_path):
    """What an event is depends on its first arrival, in whichever batch that was."""
    day = dt.datetime(2013, 6, 10)
    batches = [[("shown", 1), ("clicked", 3), ("clicked", 4)], [("shown", 3), ("clicked", 3), ("bought", 4), (None, 3), ("seen", 1)]]
    rows = [(n, 0, 10 * n + i, "u", day, bid, day + dt.timedelta(hours=n, minutes=i), kind, 7, "c")
            for n, batch in enumerate(batches) for i, (bid, kind) in enumerate(batch)]
    schema = ("segment int, partition int, offset bigint, ipinyou_id string, ts timestamp, bid_id string, arrival_ts timestamp, "
              "stream_id int, advertiser_id int, creative_id string")
    admitted, contacts = str(tmp_path / "admitted"), str(tmp_path / "contacts")
    spark.createDataFrame(rows, schema).write.partitionBy("segment", "partition").parquet(admitted)
    for batch_id in (0, 1, 1):
        write_contacts(spark, admitted, contacts, batch_id)
    found = {(r.segment, r.bid_id, r.stream_id) for r in spark.read.parquet(contacts).collect()}
    assert found == {(0, "clicked", 3), (1, "bought", 4), (1, None, 3)}
