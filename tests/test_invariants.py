"""Laws that hold for any input: counts that must add up."""

import os

import pytest
from pyspark.sql import functions as F

from bidlake.plans import ingest, reports, sessions


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_log_type_counts_sum_to_session_sizes(spark, folder):
    counts = sessions.session_log_type_counts(spark, folder).groupBy("ipinyou_id", "ts_start").agg(
        F.sum("events").alias("n"))
    s = sessions.sessionize(spark, folder).select("ipinyou_id", "ts_start", "event_count")
    bad = s.join(counts, ["ipinyou_id", "ts_start"], "left").where(
        F.coalesce(F.col("n"), F.lit(0)) != F.col("event_count"))
    assert bad.count() == 0


def test_geo_cells_sum_to_documents(spark, folder):
    total = reports.geo_grid_counts(spark, folder).agg(F.sum("doc_count")).first()[0]
    docs = reports.advertiser_daily_spend(spark, folder).agg(F.sum("documents")).first()[0]
    assert total == docs


def test_stage_counts_add_up(spark, folder):
    c = {r["stage"]: r["row_count"] for r in ingest.stage_row_counts(spark, folder).collect()}
    assert c["read"] == c["rejected"] + c["parsed"]
    assert c["parsed"] == c["filtered_out"] + c["valid"]


def test_dictionary_rows_equal_distinct_ids(spark, folder):
    report = ingest.dict_last_wins(spark, folder)
    assert report.count() == report.select("dictionary", "id").distinct().count()
