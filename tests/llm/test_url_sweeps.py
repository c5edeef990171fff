"""URL rules found by sweeps, against every rule tried on every URL."""

import random

import pytest

from bidlake.llm import urlrules


@pytest.mark.parametrize("sweep_rows", [200_000, 3])
def test_sweeps_find_what_trying_every_rule_finds(spark, monkeypatch, sweep_rows):
    monkeypatch.setattr(urlrules, "SWEEP_ROWS", sweep_rows)
    draw = random.Random(8)
    hosts = ["com", "a.com", "b.a.com", "ba.com", "a-b.com", "x.b.a.com", "net", "a.net", "é.net", "A.Com", "a..com", "com."]
    paths = ["", "/", "/en", "/en/", "/en/a", "/e", "/énorme", "//", "/en/a/b"]
    rules = list({(h.lower(), p): (draw.choice(["allow", "block"]), h, p) for h, p in
                  ((draw.choice(hosts), draw.choice(paths)) for _ in range(40))}.values())
    urls = [f"http://{h}{p}{end}" for h in hosts for p in paths for end in ("", "?q=/en/", "#x")] + [None, "", "no scheme", "http://", "http://a.com/en"]
    # a column that is no part of the job, named like one of its own
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls + urls[:5])], "page_id long, url string, verdict string")
    found = urlrules.judge_urls(pages, spark.createDataFrame(rules, "verdict string, host string, path string"), "none").collect()

    assert len(found) == len(urls) + 5
    for r in found:
        fit = [(len(h + p), h.lower() + p, v) for v, h, p in rules
               if r.host and ("." + r.host).endswith("." + h.lower()) and r.path.startswith(p)]
        want = max(fit, default=(0, None, "none"))
        assert (r.rule, r.verdict) == want[1:], r


def test_no_rules_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    rules = spark.createDataFrame([("block", "com", "/")], "verdict string, host string, path string")
    assert [tuple(r) for r in urlrules.judge_urls(pages, rules.limit(0)).collect()] == [(1, "a.com", "/", None, "allow")]
    assert urlrules.judge_urls(pages.limit(0), rules).count() == 0
