"""Enrichment defaults, keyed tables, replays and partition pruning."""

import datetime as dt
import os

from pyspark.sql import functions as F

from bidlake.operators.keyed import latest_per_key
from bidlake.plans import ingest, streams, tables
from bidlake.plans.pipeline import BidLog
from bidlake.sources.tables import KeyedTable


def test_enrichment_never_changes_row_count(spark, sf_small):
    log = BidLog(spark, sf_small)
    assert log.enriched().count() == log.valid().count()


def test_dictionary_misses_get_whole_default_records(spark, data_root):
    log = BidLog(spark, os.path.join(data_root, "odd"))
    e = log.enriched(flag_misses=True)
    city_miss = e.where("city_miss").select("ext_city", "ext_state").first()
    if city_miss is not None:
        assert tuple(city_miss["ext_city"]) == (0, "", 0, 0, 0.0, 0.0, 0.0, 0.0)
    lt = e.where("log_type_miss").select("ext_log_type").first()
    assert lt is None or tuple(lt[0]) == (0, "")
    tg = e.where("user_tags_miss").select("ext_user_tags").first()
    assert tg is None or tuple(tg[0]) == (0, [], "", "", "", "")
    ex = e.where("ad_exchange_miss").select("ext_ad_exchange").first()
    assert ex is None or tuple(ex[0]) == (0, "", "")


def test_last_line_wins(spark, data_root):
    folder = os.path.join(data_root, "odd")
    report = ingest.dict_last_wins(spark, folder)
    for name in ["dict_states", "dict_cities", "dict_log_types", "dict_ad_exchanges", "dict_user_tags"]:
        key = "stream_id" if name == "dict_log_types" else "id"
        distinct = spark.read.parquet(f"{folder}/{name}.parquet").select(key).distinct().count()
        assert report.where(F.col("dictionary") == name).count() == distinct


def test_latest_per_key(spark):
    df = spark.createDataFrame([("k", 1, "old"), ("k", 3, "new"), ("k", 2, "mid"), ("j", 1, "only")],
                               "key string, pos int, v string")
    got = {r["key"]: r["v"] for r in latest_per_key(df, ["key"], ["pos"]).collect()}
    assert got == {"k": "new", "j": "only"}


def test_keyed_table_replay_is_idempotent(spark, tmp_path):
    t = KeyedTable(spark, str(tmp_path / "t"), ["k"], ["pos"])
    b0 = spark.createDataFrame([("a", 1, "x"), ("b", 1, "y")], "k string, pos int, v string")
    b1 = spark.createDataFrame([("a", 2, "z")], "k string, pos int, v string")
    t.write_batch(b0, 0)
    t.write_batch(b1, 1)
    first = sorted(tuple(r) for r in t.read().select("k", "v").collect())
    t.write_batch(b1, 1)        # a replayed batch
    t.write_batch(b0, 0)
    assert sorted(tuple(r) for r in t.read().select("k", "v").collect()) == first == [("a", "z"), ("b", "y")]
    c = t.compact(str(tmp_path / "c"))
    assert sorted(tuple(r) for r in c.read().select("k", "v").collect()) == first


def test_date_partitioned_table_merges_batches_and_prunes(spark, tmp_path):
    t = KeyedTable(spark, str(tmp_path / "d"), ["event_date", "bid_id"], ["pos"],
                   cluster_by=["event_date", "bid_id"], partition_by=["event_date"])
    d1, d2 = dt.date(2013, 6, 5), dt.date(2013, 6, 6)
    rows = spark.createDataFrame([(d1, "b1", dt.datetime(2013, 6, 5, 23, 59), 1),
                                  (d2, "b1", dt.datetime(2013, 6, 6, 0, 1), 1)],
                                 "event_date date, bid_id string, ts timestamp, pos int")
    t.write_batch(rows, -1)
    t.write_batch(rows, -1)        # a re-run of the whole-log batch
    late = spark.createDataFrame([(d2, "b1", dt.datetime(2013, 6, 6, 0, 2), 2)],
                                 "event_date date, bid_id string, ts timestamp, pos int")
    t.write_batch(late, 0)
    got = sorted((r["event_date"], r["ts"]) for r in t.read().collect())
    assert got == [(d1, dt.datetime(2013, 6, 5, 23, 59)), (d2, dt.datetime(2013, 6, 6, 0, 2))]
    scan = t.scan("2013-06-06 00:00:00", "2013-06-06 23:59:59.999")
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "event_date" in plan
    assert scan.count() == 1


def test_backfill_after_stream_shares_tables(spark, sf_small, tmp_path):
    root = str(tmp_path / "shared")
    stream_docs = rows_of(streams.bid_stream_ingest(spark, sf_small, root), drop=("ext_user_agent",))
    back = tables.bid_log_backfill(spark, sf_small, root)
    events = tables.read_events(tables.events_table(spark, f"{root}/events")).drop("ext_user_agent")
    assert sorted(map(str, events.collect())) == stream_docs
    assert back.select("event_date", "bid_id").distinct().count() == back.count()


def rows_of(df, drop=()):
    return sorted(map(str, df.drop(*drop).collect()))


def test_sink_events_collapses_repeats_and_keeps_both_times(spark, sf_small, tmp_path):
    events = tables.sink_events(spark, sf_small, str(tmp_path / "ev")).drop("ext_user_agent")
    assert events.count() == events.select("ipinyou_id", "ts", "bid_id").distinct().count()
    rows = sorted(map(str, events.collect()))
    again = tables.sink_events(spark, sf_small, str(tmp_path / "ev")).drop("ext_user_agent")
    assert sorted(map(str, again.collect())) == rows


def test_backfill_twice_is_unchanged(spark, sf_small, tmp_path):
    root = str(tmp_path / "bf")
    first = tables.bid_log_backfill(spark, sf_small, root).drop("ext_user_agent")
    docs = first.select("event_date", "bid_id")
    assert docs.count() == docs.distinct().count()
    rows1 = sorted(map(str, first.collect()))
    second = tables.bid_log_backfill(spark, sf_small, root).drop("ext_user_agent")
    assert sorted(map(str, second.collect())) == rows1
