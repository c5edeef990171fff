"""Physical plan checks: broadcasts, pruning, pushdown and no Python in batch jobs."""

from bidlake.plans import activity, ingest, reports, sessions
from bidlake.plans.pipeline import BidLog


def plan_of(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_broadcasts_dictionaries(spark, sf_small):
    plan = plan_of(ingest.enrich_events(spark, sf_small))
    assert plan.count("BroadcastHashJoin") >= 5
    assert "SortMergeJoin" not in plan


def test_batch_jobs_run_no_python(spark, sf_small):
    for job in (ingest.enrich_events, reports.price_stats_by_log_type, sessions.sessionize,
                activity.late_events_beyond_watermark):
        plan = plan_of(job(spark, sf_small))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = ingest.distinct_event_dates(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "bid_log_raw" in line]
    assert scans and all("key" not in line.split("ReadSchema:")[1] for line in scans)


def test_dictionary_records_join_after_the_shuffle(spark, sf_small):
    log = BidLog(spark, sf_small)
    for table, key in ((log.event_table(), "ipinyou_id"), (log.daily_documents(), "event_date"),
                       (log.session_events(["ext_city", "ext_user_tags"]), "ipinyou_id")):
        above, below = plan_of(table).split("== Initial Plan ==")[0].split(f"hashpartitioning({key}", 1)
        assert "BroadcastHashJoin" in above and "BroadcastHashJoin" not in below
