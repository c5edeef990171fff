"""Stored tables are read as they are; interrupted streams resume; limits raise."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from bidlake.operators.attendance import keyword_places
from bidlake.plans import streams, tables
from bidlake.plans.pipeline import BidLog
from bidlake.plans.streams import StreamRun, source_raw_stream
from bidlake.sources.bid_log import read_bid_log
from bidlake.sources.tables import KeyedTable, read_if_stored
from bidlake.sources.topic import append_log
from bidlake.streaming.runner import run_available


def files(spark, path):
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return sorted((r.path, r.modificationTime, r.length) for r in found.drop("content").collect())


def test_range_scan_uses_the_current_row_of_a_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "docs"), ["event_date", "bid_id"], partition_by=["event_date"])
    day = dt.date(2013, 6, 5)
    rows = [(day, "a", dt.datetime(2013, 6, 5, hour), dt.datetime(2013, 6, 5, hour), 0, hour) for hour in (10, 20)]
    table.write_batch(spark.createDataFrame(
        rows, "event_date date, bid_id string, ts timestamp, arrival_ts timestamp, partition int, offset bigint"), 0)
    assert table.scan("2013-06-05 00:00:00", "2013-06-05 12:00:00").count() == 0
    assert table.scan("2013-06-05 12:00:00", "2013-06-05 23:00:00").count() == 1


def test_compaction_only_reads_its_source(spark, sf_small, tmp_path):
    source = str(tmp_path / "events")
    whole = tables.sink_events(spark, sf_small, source)
    before = files(spark, source)
    compacted = tables.event_table_compaction(spark, sf_small, source, str(tmp_path / "compacted"))
    assert files(spark, source) == before
    assert sorted(map(str, compacted.collect())) == sorted(map(str, whole.collect()))


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange")


def test_a_table_of_one_batch_is_read_without_a_shuffle(spark, sf_small, tmp_path):
    documents = tables.sink_daily_documents(spark, sf_small, str(tmp_path / "documents"))
    assert shuffles(documents) == 0
    assert documents.count() == documents.select("event_date", "bid_id").distinct().count() > 0


def test_a_compacted_table_is_read_without_a_shuffle(spark, sf_small):
    assert shuffles(tables.event_table_compaction(spark, sf_small)) == 0


def test_a_table_of_many_batches_is_read_without_shuffling_its_rows(spark, tmp_path):
    """Each key is current in the batch that brought its latest arrival; null is a key like others."""
    table = KeyedTable(spark, str(tmp_path / "t"), ["k"])
    schema = "k string, v int, arrival_ts timestamp, partition int, offset bigint"
    for batch_id, rows in enumerate([[("a", 1, 10), ("b", 2, 30), (None, 3, 10)], [("a", 4, 20), ("b", 5, 20), (None, 6, 20)], [("c", 7, 30)]]):
        table.write_batch(spark.createDataFrame([(k, v, dt.datetime(2013, 6, 5, 0, m), 0, v) for k, v, m in rows], schema), batch_id)
    whole = table.read_whole()
    assert "hashpartitioning" not in whole._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.v for r in whole.collect()) == sorted(r.v for r in table.read().collect()) == [2, 4, 6, 7]


def test_the_live_job_deals_a_batch_once(spark, sf_small, tmp_path, monkeypatch):
    """Documents are made from the stored events where these lie."""
    job = streams.ingest_job(spark, sf_small, str(tmp_path))
    monkeypatch.setattr(job.documents, "dealt", None)
    job.process(read_bid_log(spark, sf_small), 0)
    want = tables.sink_daily_documents(spark, sf_small).select("event_date", "bid_id", "ipinyou_id", "ts")
    assert sorted(tables.read_documents(job.documents).select(*want.columns).collect()) == sorted(want.collect())


def test_a_stored_set_holds_what_its_tables_hold_alone(spark, sf_small, tmp_path):
    """Documents and sessions made from the stored events equal those made from the log."""
    root = tables.write_stored_set(BidLog(spark, sf_small), str(tmp_path / "set"))
    found = [tables.read_events(tables.events_table(spark, f"{root}/events")),
             tables.read_documents(tables.documents_table(spark, f"{root}/documents")),
             tables.read_sessions(tables.sessions_table(spark, f"{root}/sessions"))]
    assert [shuffles(f) for f in found] == [0, 0, 0]
    for got, sink in zip(found, (tables.sink_events, tables.sink_daily_documents, tables.sink_sessions)):
        want = sink(spark, sf_small)
        assert got.columns == want.columns
        plain = lambda df: sorted(str([sorted(v.items(), key=str) if isinstance(v, dict) else v for v in r]) for r in df.collect())
        assert plain(got) == plain(want)


def test_range_scan_only_reads_stored_documents(spark, sf_small, tmp_path):
    root = str(tmp_path / "documents")
    docs = tables.sink_daily_documents(spark, sf_small, root)
    before = files(spark, root)
    found = tables.scan_time_range(spark, sf_small, *tables.DEFAULT_RANGE, root=root)
    low, high = (F.lit(t).cast("timestamp") for t in tables.DEFAULT_RANGE)
    assert found.count() == docs.where(F.col("ts").between(low, high)).count() > 0
    assert files(spark, root) == before


def test_interrupted_staging_goes_on(spark, sf_small, tmp_path):
    run = StreamRun(spark, sf_small, str(tmp_path / "run"))
    log = read_bid_log(spark, sf_small)
    append_log(log.where("arrival_ts < '2013-06-07'"), run.path("topic"), None, run.slice_seconds)
    got = source_raw_stream(spark, sf_small, str(tmp_path / "run"))
    assert sorted(map(str, got.collect())) == sorted(map(str, log.select(*got.columns).collect()))


def test_a_time_limit_raises_and_the_stream_resumes(spark, tmp_path):
    for i in range(3):
        spark.range(i, i + 1).write.mode("append").parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema("id long").option("maxFilesPerTrigger", "1").parquet(str(tmp_path / "in"))
    sink = stream.writeStream.format("parquet").option("path", str(tmp_path / "out"))
    with pytest.raises(TimeoutError):
        run_available(sink, str(tmp_path / "checkpoint"), timeout_s=0.001)
    run_available(sink, str(tmp_path / "checkpoint"))
    assert sorted(r.id for r in spark.read.parquet(str(tmp_path / "out")).collect()) == [0, 1, 2]


def test_only_missing_tables_read_as_missing(spark, tmp_path):
    assert read_if_stored(spark, str(tmp_path / "none")) is None
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("not a Parquet file")
    with pytest.raises(Exception):
        read_if_stored(spark, str(tmp_path / "broken"))


def test_any_keyword_finds_places_without_a_name(spark):
    places = spark.createDataFrame([(1, " ", 10.0, 10.0)], "place_id bigint, name string, latitude double, longitude double")
    found = keyword_places(spark.createDataFrame([(5, "*")], "city_id int, keyword string"),
                           spark.createDataFrame([(5, 10.0, 10.0)], "id int, latitude float, longitude float"),
                           spark.createDataFrame([(5, 1000)], "city_id int, radius_m int"), places)
    assert [r.place_id for r in found.collect()] == [1]
