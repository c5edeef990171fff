"""Reports without reference SQL, checked against brute force over the documents."""

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from bidlake.plans import activity, reports
from bidlake.plans.pipeline import BidLog


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def docs(spark, folder):
    rows = BidLog(spark, folder).daily_documents(
        columns=["ext_user_agent", "ext_log_type", "ad_slot_id", "paying_price"]).collect()
    return rows


def ranked(counter, k):
    return sorted(counter.items(), key=lambda kv: (-kv[1], kv[0]))[:k]


@pytest.mark.parametrize("job,field", [("top_operating_systems", "os_name"), ("top_devices", "device"),
                                       ("top_browsers", "ua_family")])
def test_top_terms(spark, folder, docs, job, field):
    want = ranked(Counter(r["ext_user_agent"][field] for r in docs), 5)
    got = getattr(reports, job)(spark, folder).orderBy("rank").collect()
    assert [(r[field], r["doc_count"]) for r in got] == want
    assert [r["rank"] for r in got] == list(range(1, len(want) + 1))


def test_top_browsers_by_device(spark, folder, docs):
    devices = sorted({r["ext_user_agent"]["device"] for r in docs}, reverse=True)[:5]
    want = set()
    for d in devices:
        c = Counter(r["ext_user_agent"]["ua_family"] for r in docs if r["ext_user_agent"]["device"] == d)
        for i, (fam, n) in enumerate(ranked(c, 5)):
            want.add((d, devices.index(d) + 1, fam, i + 1, n))
    got = {tuple(r) for r in reports.top_browsers_by_device(spark, folder).collect()}
    assert got == want


def test_top_ad_slots_by_device(spark, folder, docs):
    devices = sorted({r["ext_user_agent"]["device"] for r in docs}, reverse=True)[:5]
    got = reports.top_ad_slots_by_device(spark, folder).collect()
    for d in devices:
        sums, counts = Counter(), Counter()
        for r in docs:
            if r["ext_user_agent"]["device"] == d:
                sums[r["ad_slot_id"]] += r["paying_price"]
                counts[r["ad_slot_id"]] += 1
        avg = sorted(((-sums[s] / counts[s], s) for s in counts))[:10]
        mine = sorted((r["slot_rank"], r["ad_slot_id"], r["avg_paying"]) for r in got if r["device"] == d)
        assert [m[1] for m in mine] == [s for _, s in avg]
        assert all(math.isclose(m[2], -a, rel_tol=1e-9) for m, (a, _) in zip(mine, avg))


def test_approx_percentiles_within_rank_error(spark, folder, docs):
    by_type = {}
    for r in docs:
        by_type.setdefault(r["ext_log_type"]["name"], []).append(r["paying_price"])
    got = reports.approx_price_percentiles(spark, folder).collect()
    assert {r["log_type"] for r in got} == set(by_type)
    for r in got:
        values = sorted(by_type[r["log_type"]])
        n = len(values)
        assert r["doc_count"] == n
        for p, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= math.ceil(0.01 * n), (r, col)


def test_approx_users_within_five_percent(spark, folder):
    log = BidLog(spark, folder)
    exact = (log.enricher.with_city(log.valid())
             .groupBy(F.col("ext_city.id").alias("city_id"), F.to_date("ts").alias("event_date"))
             .agg(F.countDistinct("ipinyou_id").alias("n")))
    got = activity.approx_users_per_city_day(spark, folder)
    j = got.join(exact, ["city_id", "event_date"], "full_outer").collect()
    for r in j:
        assert r["n"] is not None and r["approx_users"] is not None
        assert abs(r["approx_users"] - r["n"]) <= max(0.05 * r["n"], 0.5)


def test_dashboard_refresh_has_every_panel(spark, folder):
    panels = {r[0] for r in reports.dashboard_refresh(spark, folder).select("panel").distinct().collect()}
    assert panels == set(reports.DASHBOARD_PANELS)
