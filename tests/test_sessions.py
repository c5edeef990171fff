"""Sessionization against a brute-force replay, including bucket edges."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from bidlake.operators.sessions import assign_sessions, live_per_hour, session_bounds, sessionize
from bidlake.plans import sessions as plans
from bidlake.streaming.sessions import closed_sessions

T0 = dt.datetime(2013, 6, 10, 0, 0, 0)


def brute_sessions(events, gap_s=1800):
    out = {}
    by_user = {}
    for u, ts, b in events:
        by_user.setdefault(u, []).append((ts, b))
    for u, evs in by_user.items():
        evs.sort()
        start = prev = None
        for ts, b in evs:
            if prev is None or (ts - prev).total_seconds() > gap_s:
                start = ts
            out.setdefault((u, start), []).append((ts, b))
            prev = ts
    return {k: (max(t for t, _ in v), len(v), min(v)[1], max(v)[1]) for k, v in out.items()}


def frame(spark, events):
    return spark.createDataFrame(events, "ipinyou_id string, ts timestamp, bid_id string")


def run(spark, events, bucket_seconds):
    got = sessionize(assign_sessions(frame(spark, events), bucket_seconds=bucket_seconds)).collect()
    return {(r["ipinyou_id"], r["ts_start"]): (r["ts_end"], r["event_count"], r["first_bid_id"],
                                               r["last_bid_id"]) for r in got}


def test_gap_of_exactly_thirty_minutes_merges(spark):
    ev = [("u", T0, "a"), ("u", T0 + dt.timedelta(minutes=30), "b"),
          ("u", T0 + dt.timedelta(minutes=60, milliseconds=1), "c"), ("u", T0 + dt.timedelta(minutes=60, milliseconds=1), "c")]
    got = run(spark, ev, 3600)
    assert got == {("u", T0): (T0 + dt.timedelta(minutes=30), 2, "a", "b"),
                   ("u", T0 + dt.timedelta(minutes=60, milliseconds=1)):
                       (T0 + dt.timedelta(minutes=60, milliseconds=1), 2, "c", "c")}


def test_matches_brute_force_for_any_bucket_width(spark):
    rnd = random.Random(7)
    users = ["hot", "NULL", " ", "u1", "u2"]
    events = []
    for i in range(600):
        u = "hot" if rnd.random() < 0.4 else rnd.choice(users)
        gap = rnd.choice([1, 60, 600, 1799, 1800, 1801, 5000, 20000])
        ts = T0 + dt.timedelta(seconds=rnd.randint(0, 200000) if rnd.random() < 0.3 else gap * (i % 40))
        events.append((u, ts, f"b{rnd.randint(0, 50):03d}"))
    events += events[:20]  # repeated records are separate events
    want = brute_sessions(events)
    for width in (60, 1800, 3600, 86400):
        assert run(spark, events, width) == want, width


def test_live_sessions_per_hour(spark):
    s = spark.createDataFrame([("u", T0 + dt.timedelta(minutes=10), T0 + dt.timedelta(minutes=50)),
                               ("v", T0 + dt.timedelta(hours=2), T0 + dt.timedelta(hours=2))],
                              "ipinyou_id string, ts_start timestamp, ts_end timestamp")
    first = F.lit(T0 + dt.timedelta(minutes=10)).cast("timestamp")
    last = F.lit(T0 + dt.timedelta(hours=2)).cast("timestamp")
    got = {r[0]: r[1] for r in live_per_hour(s, first, last).collect()}
    # u: live from 00:10 to 01:20 -> counted at 01:00; v: live at 02:00
    assert got == {T0: 0, T0 + dt.timedelta(hours=1): 1, T0 + dt.timedelta(hours=2): 1}


def test_session_windows_join_at_exactly_the_gap(spark):
    times = [0, 1800, 5400.000001, 3600, 9000]
    events = spark.createDataFrame([("u", T0 + dt.timedelta(seconds=t)) for t in times], "ipinyou_id string, ts timestamp")
    found = sorted((r.ts_start, r.ts_end, r.event_count) for r in closed_sessions(events).collect())
    at = lambda t: T0 + dt.timedelta(seconds=t)
    assert found == [(at(0), at(3600), 3), (at(5400.000001), at(5400.000001), 1), (at(9000), at(9000), 1)]


def test_session_bounds_equal_assigned_sessions(spark):
    draw = random.Random(3)
    events = [(f"u{draw.randint(0, 3)}", T0 + dt.timedelta(seconds=draw.choice([0, 600, 1800, 1801, 7]) * draw.randint(0, 40)), f"b{i % 50}", i)
              for i in range(400)]
    df = spark.createDataFrame(events, "ipinyou_id string, ts timestamp, bid_id string, city int")
    assert sorted(session_bounds(df).collect()) == sorted(sessionize(assign_sessions(df)).collect())


@pytest.mark.parametrize("job", [plans.sessionize, plans.session_length_histogram, plans.closed_sessions, plans.live_session_count,
                                 plans.session_first_touch, plans.session_summary_by_city])
def test_session_jobs_read_the_log_once(spark, sf_small, job, monkeypatch):
    scans = []
    once = session_bounds
    def counted(events, *args, **kwargs):
        plan = once(events, *args, **kwargs)._jdf.queryExecution().executedPlan().toString()
        scans.append(plan.count("FileScan parquet"))
        return once(events, *args, **kwargs)
    monkeypatch.setattr(plans.S, "session_bounds", counted)
    assert job(spark, sf_small).count() > 0 and scans == [1]
