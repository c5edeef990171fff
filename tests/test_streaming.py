"""Streaming jobs: what the stream itself stored equals the batch definitions, also across restarts."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from bidlake.plans import sessions, streams, tables
from bidlake.plans.pipeline import BidLog
from bidlake.plans.streams import StreamRun
from bidlake.sources.bid_log import read_bid_log
from bidlake.sources.stream import RAW_STREAM_SCHEMA, read_replay
from bidlake.sources.topic import append_log
from bidlake.streaming.admission import Admission
from bidlake.streaming.monitor import OpenSessions
from bidlake.streaming.runner import run_available, run_until_idle
from bidlake.streaming.sessions import closed_sessions

from .test_parsing import line


def rows(df):
    return sorted(str([sorted(v.items(), key=str) if isinstance(v, dict) else v for v in r]) for r in df.collect())


def live_tables(job):
    """What a live job holds: events, documents, sessions and rejects."""
    last = max(int(r[0]) for r in job.spark.read.parquet(f"{job.root}/lines").select("batch_id").distinct().collect())
    open_and_closed = job.sessions.all_sessions(last).drop("first_bid_id")
    return [rows(tables.read_events(job.events)), rows(tables.read_documents(job.documents)), rows(open_and_closed), rows(job.rejects())]


def batch_tables(spark, folder, log):
    """The same tables computed from the whole log."""
    root = streams.shared_dir(spark, "expected")
    found = tables.read_sessions(tables.write_sessions(log, f"{root}/sessions"))
    return [rows(tables.read_events(tables.write_events(log, f"{root}/events"))),
            rows(tables.read_documents(tables.write_documents(log, f"{root}/documents"))), rows(found), rows(log.rejects())]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_live_tables_are_the_same_for_any_source_and_trigger(spark, data_root, tmp_path, name):
    folder = os.path.join(data_root, name)
    want = batch_tables(spark, folder, BidLog(spark, folder))
    # a topic, a batch per arrival slice, stopped and started again
    run = StreamRun(spark, folder, str(tmp_path / "topic-run"))
    log = read_bid_log(spark, folder)
    append_log(log.where("arrival_ts < '2013-06-09'"), run.path("topic"), None, run.slice_seconds)
    job = streams.ingest_job(spark, folder, run.root)
    run_until_idle(job.writer(read_replay(spark, run.path("topic"))), run.path("_checkpoint/ingest"))
    events = streams.bid_stream_ingest(spark, folder, run.root)
    assert live_tables(job) == want and rows(events) == want[0]
    assert spark.read.parquet(job.events.batch_path(1)).rdd.getNumPartitions() > 1

    # files in a folder, all that is available at once
    log.write.parquet(str(tmp_path / "files"))
    other = streams.ingest_job(spark, folder, str(tmp_path / "file-run"))
    files = spark.readStream.schema(RAW_STREAM_SCHEMA).parquet(str(tmp_path / "files"))
    run_available(other.writer(files), other.checkpoint)
    assert live_tables(other) == want


def test_live_job_runs_until_stopped(spark, sf_small, tmp_path):
    job = streams.ingest_job(spark, sf_small, str(tmp_path / "run"))
    run = StreamRun(spark, sf_small, job.root)
    query = job.start(read_replay(spark, run.stage()), every="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive and job.events.read().count() > 0
    finally:
        query.stop()


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stream_emits_every_session_once(spark, data_root, tmp_path, name):
    folder = os.path.join(data_root, name)
    emitted = streams.session_lifecycle(spark, folder, str(tmp_path / "run"))
    want = sessions.sessionize(spark, folder).select("ipinyou_id", "ts_start", "ts_end", "event_count")
    assert rows(emitted.drop("status")) == rows(want)
    again = streams.session_lifecycle(spark, folder, str(tmp_path / "run"))    # resumed: nothing new
    assert rows(again) == rows(emitted)


def test_late_events_are_judged_in_arrival_order(spark, tmp_path):
    times = ["20130611100000000", "20130609100000000", "20130609095959999", "20130612000000000", "20130609235959999"]
    records = [(0, i, dt.datetime(2013, 6, 12, 0, i), None, line(bid=str(i), ts=t)) for i, t in enumerate(times)]
    for sizes in ([5], [1, 2, 2], [1] * 5):
        job, at = Admission(spark, str(tmp_path / f"of-{len(sizes)}")), 0
        for n, size in enumerate(sizes):
            for _ in range(2):                           # each batch is run again
                job.process(spark.createDataFrame(records[at:at + size], RAW_STREAM_SCHEMA), n)
            at += size
        # just 48 hours late is in time
        assert sorted(r.offset for r in job.late_events().collect()) == [2, 4]


def test_several_tasks_read_a_batch_of_a_topic_and_a_restart_repeats_nothing(spark, sf_small, tmp_path):
    run = StreamRun(spark, sf_small, str(tmp_path / "run"))
    batches = []

    def note(batch, batch_id):
        found = batch.withColumn("task", F.spark_partition_id()).select("partition", "offset", "task", "arrival_ts").collect()
        batches.append(found)
        if len(batches) == 2:
            raise RuntimeError("made-up failure after the second batch")

    topic = run.stage()
    with pytest.raises(Exception):
        run_until_idle(read_replay(spark, topic).writeStream.foreachBatch(note), run.path("_checkpoint/notes"))
    run_until_idle(read_replay(spark, topic).writeStream.foreachBatch(note), run.path("_checkpoint/notes"))
    assert len(batches) > 3 and all(len({r.task for r in b}) > 1 for b in batches)
    assert sorted(batches[1]) == sorted(batches[2])      # the failed batch comes again, as it was
    del batches[1]
    assert all(max(r.arrival_ts for r in a) <= min(r.arrival_ts for r in b) for a, b in zip(batches, batches[1:]))
    stored = read_bid_log(spark, sf_small).select("partition", "offset").collect()
    assert sorted((r.partition, r.offset) for b in batches for r in b) == sorted(map(tuple, stored))


def test_raw_stream_is_exactly_once(spark, sf_small, tmp_path):
    got = streams.source_raw_stream(spark, sf_small, str(tmp_path / "raw"))
    again = streams.source_raw_stream(spark, sf_small, str(tmp_path / "raw"))   # resumed: nothing new
    raw = read_bid_log(spark, sf_small).select("partition", "offset", "arrival_ts", "value")
    assert rows(got) == rows(raw) == rows(again)


def test_open_sessions_are_counted_after_every_batch(spark, tmp_path):
    """Made-up events of two days; each batch leaves the sessions open that its watermark has not passed."""
    hours = [[0, 1, 2], [2.25, 49.5], [51, 51.1, 100.5]]
    counts = {}
    listener = OpenSessions(lambda name, batch_id, rows: counts.update({batch_id: rows}) if name == "counted" else None)
    for n, batch in enumerate(hours):
        events = [("u", dt.datetime(2013, 6, 3) + dt.timedelta(hours=h)) for h in batch]
        (spark.createDataFrame(events, "ipinyou_id string, ts timestamp").coalesce(1).write.mode("append").parquet(str(tmp_path / "in")))
    stream = (spark.readStream.schema("ipinyou_id string, ts timestamp").option("maxFilesPerTrigger", "1")
              .parquet(str(tmp_path / "in")).withWatermark("ts", "48 hours"))
    spark.streams.addListener(listener)
    try:
        run_until_idle(closed_sessions(stream).writeStream.queryName("counted").format("noop").outputMode("append"), str(tmp_path / "c"))
        deadline = time.time() + 30
        while (not counts or counts[max(counts)] != 1) and time.time() < deadline:
            time.sleep(0.1)
    finally:
        spark.streams.removeListener(listener)
    # hours 0, 1 and 2; then also 49.5; the third batch closes 0 and 1 and adds 51 and 100.5, after which only that is open
    assert [n for _, n in sorted(counts.items())] == [3, 4, 4, 1]
