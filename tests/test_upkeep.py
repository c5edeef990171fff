"""Erasing users from stored tables; every line is made up for the test."""

import datetime as dt
import json

from bidlake.plans import tables, upkeep
from bidlake.plans.pipeline import BidLog

from .test_parsing import line
from .test_stored_rows import DICTIONARIES


def small_set(spark, root, values):
    for name, (schema, rows) in DICTIONARIES.items():
        spark.createDataFrame(rows, schema).write.parquet(str(root / f"{name}.parquet"))
    raw = [(0, i, dt.datetime(2013, 6, 12, 0, i), None, value) for i, value in enumerate(values)]
    (spark.createDataFrame(raw, "partition int, offset bigint, arrival_ts timestamp, key string, value string")
     .write.parquet(str(root / "bid_log_raw.parquet")))
    return upkeep.write_stored_set(BidLog(spark, str(root)), str(root / "stored"))


def test_a_replaced_document_returns_and_no_table_keeps_the_user(spark, tmp_path):
    source = small_set(spark, tmp_path, [line(bid="a", user="ann"), line(bid="a", user="bob"), line(bid="b", user="bob")])
    before = tables.read_documents(upkeep.stored_set(spark, source)["documents"])
    assert {r.bid_id: r.ipinyou_id for r in before.collect()} == {"a": "bob", "b": "bob"}

    bob = spark.createDataFrame([("bob",), ("nobody",), (None,)], "ipinyou_id string")
    target = str(tmp_path / "without-bob")
    left = upkeep.erase_users(spark, str(tmp_path), bob, source, target)
    assert [(r.bid_id, r.ipinyou_id) for r in left.collect()] == [("a", "ann")]
    for table in upkeep.stored_set(spark, target).values():
        assert {r.ipinyou_id for r in table.stored().collect()} == {"ann"}
    assert before.count() == 2                      # the old set is only read

    again = upkeep.erase_users(spark, str(tmp_path), bob, target)
    assert again.collect() == left.collect()
    everyone = spark.createDataFrame([("ann",), ("bob",)], "ipinyou_id string")
    assert upkeep.erase_users(spark, str(tmp_path), everyone, source).count() == 0


def test_exports_hold_what_the_tables_hold_about_the_users_asked_for(spark, tmp_path, monkeypatch):
    source = small_set(spark, tmp_path, [line(bid="a", user="ann"), line(bid="a", user="bob"), line(bid="b", user="bob"),
                                         line(bid="c", user="Bob"), line(bid="a", user="ann")])
    ask = lambda *ids: sorted((r.ipinyou_id, r.source, r.bid_id or "", json.loads(r.record)["ipinyou_id"]) for r in upkeep.export_user_records(
        spark, str(tmp_path), spark.createDataFrame([(i,) for i in ids], "ipinyou_id string"), source).collect())
    ann = [("ann", "document", "a", "ann"), ("ann", "event", "a", "ann"), ("ann", "session", "", "ann")]
    # ann's later line has replaced the document that bob's had replaced before
    bob = [("bob", "document", "b", "bob"), ("bob", "event", "a", "bob"), ("bob", "event", "b", "bob"), ("bob", "session", "", "bob")]
    assert ask("ann") == ann and ask("bob", "bob", None, "nobody") == bob and ask("nobody") == []
    monkeypatch.setattr(upkeep, "LOOKUP_IDS", 1)
    assert ask("ann", "bob") == sorted(ann + bob)


def test_many_users_are_asked_for_without_shuffling_the_tables(spark, sf_small, monkeypatch):
    few = sorted(map(str, upkeep.export_user_records(spark, sf_small).collect()))
    monkeypatch.setattr(upkeep, "LOOKUP_IDS", 1)
    many = upkeep.export_user_records(spark, sf_small)
    assert "SortMergeJoin" not in many._jdf.queryExecution().executedPlan().toString()
    assert len(many.collect()) == len(few) > 1


def test_heavy_users_are_found_among_the_stored_events(spark, sf_small, monkeypatch):
    named = upkeep.erase_users(spark, sf_small, upkeep.heavy_users(spark, sf_small)).collect()
    monkeypatch.setattr(upkeep, "heavy_users", None)    # it would parse the log again
    assert sorted(upkeep.erase_users(spark, sf_small).collect()) == sorted(named) != []
