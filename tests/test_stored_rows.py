"""Stored sessions, events and documents of a small log, against answers worked out by hand."""

import datetime as dt

import pytest

from bidlake.plans import tables
from bidlake.plans.pipeline import BidLog

from .test_parsing import line

# Dictionaries and bid-log lines made up for these tests.
DICTIONARIES = {
    "dict_states": ("id int, state string, population int, gsp int, line_no int", [(3, "North", 500, 70, 2)]),
    "dict_cities": ("id int, city string, state_id int, population int, area float, density float, latitude float, "
                    "longitude float, line_no int",
                    [(12, "Oldname", 3, 1, 1.0, 1.0, 1.0, 1.0, 2), (12, "Hilltown", 3, 90, 2.0, 45.0, 10.5, 20.25, 3)]),
    "dict_log_types": ("stream_id int, type string, line_no int", [(0, "unknown", 2), (1, "click", 3)]),
    "dict_ad_exchanges": ("id tinyint, name string, description string, line_no int", [(2, "Bazaar", "", 2)]),
    "dict_user_tags": ("id bigint, keyword_value string, keyword_status string, pricing_type string, "
                       "keyword_match_type string, destination_url string, line_no int",
                       [(1001, "shoes,red,", "ON", "CPC", "BROAD", "http://shop.example", 2)]),
}
EVENTS = [
    line(bid="a", ts="20130611100000000"),
    line(bid="b", ts="20130611103000000", city="99", exchange="9"),     # exactly 30 minutes later
    line(bid="c", ts="20130611110000001", tags="5", stream="7"),        # a millisecond over 30 minutes
]
FIRST, SECOND = dt.datetime(2013, 6, 11, 10), dt.datetime(2013, 6, 11, 11, 0, 0, 1000)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("small-log")
    for name, (schema, rows) in DICTIONARIES.items():
        spark.createDataFrame(rows, schema).write.parquet(str(root / f"{name}.parquet"))
    # the first record arrives again at the end, with another price
    lines = [*EVENTS, line(bid="a", ts="20130611100000000", paying="60")]
    raw = [(0, i, dt.datetime(2013, 6, 12, 0, i), None, value) for i, value in enumerate(lines)]
    (spark.createDataFrame(raw, "partition int, offset bigint, arrival_ts timestamp, key string, value string")
     .write.parquet(str(root / "bid_log_raw.parquet")))
    return str(root)


def test_sessions_hold_counters_and_the_first_event(spark, folder, tmp_path):
    one, two = tables.sink_sessions(spark, folder, str(tmp_path / "s")).orderBy("ts_start").collect()
    assert (one.ts_start, one.ts_end) == (FIRST, dt.datetime(2013, 6, 11, 10, 30))
    assert (two.ts_start, two.ts_end) == (SECOND, SECOND)
    assert one.keyword_counters == {"shoes": 3, "red": 3} and two.keyword_counters == {}
    assert one.bid_counters == {(1, "click"): 3} and two.bid_counters == {(0, ""): 1}
    assert one.city.name == two.city.name == "Hilltown" and one.state.name == "North"


def test_events_hold_dictionary_records_or_whole_defaults(spark, folder, tmp_path):
    found = {r.bid_id: r for r in tables.sink_events(spark, folder, str(tmp_path / "e")).collect()}
    assert set(found) == {"a", "b", "c"}
    assert float(found["a"].paying_price) == 60
    assert tuple(found["a"].ext_city) == (12, "Hilltown", 3, 90, 2.0, 45.0, 10.5, 20.25)
    assert tuple(found["a"].ext_state) == (3, "North", 500, 70)
    assert tuple(found["a"].ext_ad_exchange) == (2, "Bazaar", "")
    assert tuple(found["a"].ext_user_tags) == (1001, ["shoes", "red"], "ON", "CPC", "BROAD", "http://shop.example")
    assert tuple(found["b"].ext_city) == (0, "", 0, 0, 0.0, 0.0, 0.0, 0.0)
    assert found["b"].ext_state.id == 0 and tuple(found["b"].ext_ad_exchange) == (0, "", "")
    assert tuple(found["c"].ext_log_type) == (0, "") and tuple(found["c"].ext_user_tags) == (0, [], "", "", "", "")


def test_documents_hold_prices_keywords_and_place(spark, folder, tmp_path):
    stored = {r.bid_id: r for r in tables.sink_daily_documents(spark, folder, str(tmp_path / "d")).collect()}
    computed = {r.bid_id: r for r in BidLog(spark, folder).daily_documents().collect()}
    for found in (stored, computed):
        assert {b: r.paying_price for b, r in found.items()} == {"a": 60.0, "b": 55.0, "c": 55.0}
        assert {b: r.keywords for b, r in found.items()} == {"a": "shoes,red", "b": "shoes,red", "c": ""}
        assert tuple(found["a"].location) == (10.5, 20.25) and tuple(found["b"].location) == (0.0, 0.0)
        assert found["a"].event_date == dt.date(2013, 6, 11)
    few = BidLog(spark, folder).daily_documents(["location", "paying_price"])
    assert few.columns == ["event_date", "bid_id", "location", "paying_price"] and few.count() == 3
