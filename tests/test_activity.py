"""Arrival-order lateness and other statistics against brute force."""

import datetime as dt
import random

from bidlake.operators.activity import late_events
from bidlake.plans.traffic import with_bursts

T0 = dt.datetime(2013, 6, 10)


def test_late_events_match_running_maximum(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(400):
        arrival = T0 + dt.timedelta(seconds=rnd.randint(0, 20000))
        ts = arrival - dt.timedelta(seconds=rnd.choice([0, 5, 3000, 4000, 9000]))
        rows.append((rnd.randint(0, 3), i, f"b{i}", ts, arrival))
    rows += rows[:10]  # identical copies
    df = spark.createDataFrame(rows, "partition int, offset bigint, bid_id string, ts timestamp, arrival_ts timestamp")
    order = sorted(set(rows), key=lambda r: (r[4], r[0], r[1]))
    seen, want = None, {}
    for r in order:
        if seen is not None and (seen - r[3]).total_seconds() > 3600:
            want[(r[0], r[1])] = seen
        seen = r[3] if seen is None else max(seen, r[3])
    got = late_events(df, 3_600_000, bucket_seconds=300).collect()
    copies = {k: sum(1 for r in rows if (r[0], r[1]) == k) for k in want}
    assert len(got) == sum(copies.values())
    for r in got:
        assert want[(r["partition"], r["offset"])] == r["max_seen_ts"]


def test_bursts_equal_a_search_over_all_spans(spark):
    """Made-up events of two users, many at slice borders and with equal times."""
    draw = random.Random(5)
    start = dt.datetime(2013, 6, 10, 23)
    events = [(draw.choice("ab"), start + dt.timedelta(seconds=draw.choice([60, 97, 600]) * draw.randint(0, 90)), i) for i in range(260)]
    found = with_bursts(spark.createDataFrame(events, "ipinyou_id string, ts timestamp, n int"), 600, 5)
    def invalid(user, ts):
        starts = [t for u, t, _ in events if u == user and 0 <= (ts - t).total_seconds() <= 600]
        return any(sum(u == user and 0 <= (t - s).total_seconds() <= 600 for u, t, _ in events) > 5 for s in starts)
    want = {n: invalid(u, t) for u, t, n in events}
    assert {r.n: r.invalid for r in found.collect()} == want and len(set(want.values())) == 2
