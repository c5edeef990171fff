"""Every job with reference SQL returns exactly what the SQL states."""

import os

import pytest

from bidlake.plans import (activity, attendance, audiences, bidding, campaigns, ingest, reports, search_index, sessions, streams,
                           tables, traffic, upkeep)
from bidlake.plans.oracles import oracle_queries
from tests.compare import assert_same, duckdb_for

MODULES = [ingest, reports, activity, sessions, attendance, tables, streams, campaigns, upkeep, search_index, traffic, bidding, audiences]
# replayed streams take a while; they are checked on the smallest folder
STREAMS = {"source_raw_stream", "windowed_price_stream", "sliding_log_type_counts", "session_lifecycle", "budget_alerts",
           "retarget_abandoned_clicks"}


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_reference_sql(spark, folder, name):
    if name in STREAMS and folder.endswith("odd"):
        pytest.skip("streams are compared on the smallest folder")
    con = duckdb_for(folder)
    assert_same(job(name)(spark, folder), con, oracle_queries()[name])
