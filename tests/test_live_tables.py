"""Jobs that keep tables from micro-batches: sessions stored as they close, and budget alerts.

Every bid-log line is made up for the test.
"""

import datetime as dt
import os

import pytest

from bidlake.operators.sessions import session_records
from bidlake.plans import tables
from bidlake.plans.pipeline import BidLog
from bidlake.plans.streams import session_table
from bidlake.streaming.budgets import BudgetAlerts
from bidlake.streaming.live_sessions import LiveSessions

from .test_parsing import line
from .test_stored_rows import DICTIONARIES

RAW = "partition int, offset bigint, arrival_ts timestamp, key string, value string"


def plain(df):
    return sorted(str([sorted(v.items(), key=str) if isinstance(v, dict) else v for v in r]) for r in df.collect())


def batch(spark, first, lines):
    rows = [(0, first + i, dt.datetime(2013, 6, 12, 0, first + i), None, v) for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, RAW)


@pytest.fixture(scope="module")
def dictionaries(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("dictionaries")
    for name, (schema, rows) in DICTIONARIES.items():
        spark.createDataFrame(rows, schema).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def test_live_sessions_close_once_with_all_their_counters(spark, dictionaries, tmp_path):
    table = tables.sessions_table(spark, str(tmp_path / "sessions"))
    live = LiveSessions(table, str(tmp_path / "state"), wait_seconds=3600)
    batches = [[line(bid="b", ts="20130611100000000"), line(bid="d", ts="20130611110000000", tags="5")],
               # joins the two sessions of the first batch; then a tie with the first event
               [line(bid="c", ts="20130611103000000"), line(bid="a", ts="20130611100000000", city="99")],
               [line(bid="e", ts="20130611123000000")],          # the old session could still grow
               [line(bid="f", ts="20130611123000001")],          # now it can not
               [line(bid="g", ts="20130611123000002")]]

    def run(n):
        events = BidLog(spark, dictionaries, raw=batch(spark, 10 * n, batches[n]))
        live.process(events.session_events(tables.SESSION_RECORDS), n)

    for n in range(3):
        run(n)
    assert table.stored().count() == 0
    run(3)
    run(3)                                               # a batch run again changes nothing
    run(4)
    found, = table.stored().collect()
    assert (found.ts_start, found.ts_end) == (dt.datetime(2013, 6, 11, 10), dt.datetime(2013, 6, 11, 11))
    assert found.keyword_counters == {"shoes": 3, "red": 3} and found.bid_counters == {(1, "click"): 4}
    assert found.city.id == 0                            # the first event by time, then bid id, is "a"


def test_events_after_a_session_closed_are_added_to_it(spark, dictionaries, tmp_path):
    table = tables.sessions_table(spark, str(tmp_path / "sessions"))
    live = LiveSessions(table, str(tmp_path / "state"), wait_seconds=3600)
    batches = [[line(bid="b", ts="20130611100000000"), line(bid="c", ts="20130611110000000"), line(bid="z", ts="20130612100000000")],
               [line(bid="y", ts="20130612103000000")],
               # connects the two closed sessions; the other stands alone
               [line(bid="d", ts="20130611103000000"), line(bid="e", ts="20130610100000000")],
               # moves the start of the connected one
               [line(bid="a", ts="20130611094500000")], [line(bid="x", ts="20130612110000000")]]
    records = []
    for n, lines in enumerate(batches):
        records += lines
        for _ in range(2):                               # each batch is run again
            live.process(BidLog(spark, dictionaries, raw=batch(spark, 10 * n, lines)).session_events(tables.SESSION_RECORDS), n)
        want = BidLog(spark, dictionaries, raw=batch(spark, 0, records)).session_events(tables.SESSION_RECORDS)
        assert plain(live.all_sessions(n).drop("first_bid_id")) == plain(session_records(want))
    assert [r.ts_start.hour for r in table.read().orderBy("ts_start").collect()] == [10, 9]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_replayed_session_table_equals_all_sessions(spark, data_root, tmp_path, name):
    folder = os.path.join(data_root, name)
    want = tables.sink_sessions(spark, folder)
    got = session_table(spark, folder, str(tmp_path / "run"))
    assert tables.KeyedTable.stored(tables.sessions_table(spark, str(tmp_path / "run/sessions"))).where("batch_id >= 0").count() > 0
    assert plain(got.select(*want.columns)) == plain(want)


def test_a_rewrite_replaces_sessions_whose_start_moved(spark, dictionaries, tmp_path):
    root = str(tmp_path / "moved")
    late, early = line(bid="b", ts="20130611102000000"), line(bid="a", ts="20130611100000000")
    tables.write_sessions(BidLog(spark, dictionaries, raw=batch(spark, 0, [late])), root, batch_id=0)
    table = tables.write_sessions(BidLog(spark, dictionaries, raw=batch(spark, 0, [late, early])), root)
    assert [r.ts_start for r in table.read().collect()] == [dt.datetime(2013, 6, 11, 10)]


def test_one_alert_when_spend_first_passes_the_budget(spark, tmp_path):
    lines = [line(bid="a", paying="60"), line(bid="b", paying="40"), line(bid="a", paying="60"),   # 100, "a" sent twice
             line(bid="c", paying="-5"), line(bid="d", paying="6"), line(bid="e", paying="-50"), line(bid="f", paying="90")]
    for sizes in ([7], [2, 1, 4], [1] * 7):
        job, at = BudgetAlerts(spark, str(tmp_path / f"of-{len(sizes)}"), budget=100), 0
        for n, size in enumerate(sizes):
            for _ in range(2):                           # each batch is run again
                job.process(batch(spark, at, lines[at:at + size]), n)
            at += size
        found, = job.alerts().collect()
        assert (found.bid_id, float(found.spend), found.alert_ts.minute) == ("d", 101.0, 4)
