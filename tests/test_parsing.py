"""Line parsing, time normalisation, validity and keyword splitting."""

import datetime as dt

from pyspark.sql import functions as F

from bidlake.functions.keywords import split_keywords, usable_keyword
from bidlake.functions.parsing import event_time
from bidlake.operators.parse import filter_valid_events, parse_lines, parsed_events, rejected_lines

# Field values of one well-formed line (made-up ids for the test).
BASE = ["%032x" % 0xB1D, "20130611232904865", "user-one",
        "Opera/9.80 (X11; Linux x86_64) Presto/2.12.388 Version/12.16", "10.20.30.*", "7", "12", "2",
        "news.example", "http://news.example/a", "null", "slot-a", "300", "250",
        "1", "0", "55", "creative-a", "120", "42", "1001", "1"]


def line(**changes):
    f = list(BASE)
    names = {"bid": 0, "ts": 1, "user": 2, "city": 6, "exchange": 7, "width": 12, "paying": 16, "tags": 20, "stream": 21}
    for k, v in changes.items():
        f[names[k]] = v
    return "\t".join(f)


def raw(spark, values):
    rows = [(0, i, dt.datetime(2013, 6, 12), None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "partition int, offset bigint, arrival_ts timestamp, key string, value string")


def reasons(spark, values):
    lines = parse_lines(raw(spark, values))
    return [r["reject_reason"] for r in lines.orderBy("offset").collect()]


def test_compact_time_parses_to_expected_instant(spark):
    df = spark.createDataFrame([("20130611232904865",)], "t string")
    ms = df.select(F.unix_millis(event_time("t"))).first()[0]
    assert ms == 1370993344865


def test_time_forms(spark):
    texts = ["20130611232904865", "1370993344865", "20130230232904865", "2013-06-05 10:11:12",
             "99999999999999999999", "", "201306112329048650", "-1000", "1 370", "2024010100000000"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r["t"]: r["ts"] for r in df.select("t", event_time("t").alias("ts")).collect()}
    assert got["1370993344865"] == dt.datetime(2013, 6, 11, 23, 29, 4, 865000)
    assert got["20130230232904865"] is None          # 30 February
    assert got["2013-06-05 10:11:12"] is None
    assert got["99999999999999999999"] is None       # beyond year 9999
    assert got[""] is None
    assert got["201306112329048650"] is None         # 18 digits
    assert got["-1000"] == dt.datetime(1969, 12, 31, 23, 59, 59)
    assert got["1 370"] is None
    # not starting with 201, so read as epoch milliseconds, which lie past year 9999
    assert got["2024010100000000"] is None
    assert got["20130611232904865"] == dt.datetime(2013, 6, 11, 23, 29, 4, 865000)


def test_reject_reasons_in_order(spark):
    values = [None, "", "a\tb", line(ts="2013-02-30"), line(width="300px"), line(paying="5O"),
              line(exchange="128"), line(stream="1\r"), line(tags="28216299549x"), line(),
              line() + "\textra", line(paying="12.34565")]
    assert reasons(spark, values) == ["empty", "empty", "short", "bad_time", "bad_number", "bad_number",
                                      "bad_number", "bad_number", "bad_number", None, None, None]


def test_fields_are_typed_and_text_kept(spark):
    values = [line(user='a"b'), line(paying="12.34565")]
    ev = parsed_events(parse_lines(raw(spark, values))).orderBy("offset").collect()
    assert ev[0]["ipinyou_id"] == 'a"b'
    assert ev[0]["anonymous_url"] == "null"
    assert ev[0]["ad_exchange"] == 2 and ev[0]["user_tags"] == 1001
    assert str(ev[1]["paying_price"]) == "12.3457"


def test_rejects_carry_position_and_reason(spark):
    rej = rejected_lines(parse_lines(raw(spark, ["x", line()]))).collect()
    assert [(r["offset"], r["reason"]) for r in rej] == [(0, "short")]


def test_validity_is_exact(spark):
    users = [None, "", "null", "NULL", " ", "u1"]
    values = [line(user=u) if u is not None else line() for u in users]
    df = parsed_events(parse_lines(raw(spark, values)))
    df = df.withColumn("ipinyou_id", F.when(F.col("offset") == 0, F.lit(None)).otherwise(F.col("ipinyou_id")))
    kept = sorted(r["ipinyou_id"] for r in filter_valid_events(df).collect())
    assert kept == [" ", "NULL", "u1"]
    streams = parsed_events(parse_lines(raw(spark, [line(stream="0"), line(stream="-3")])))
    assert [r["stream_id"] for r in filter_valid_events(streams).collect()] == [-3]


def test_keyword_split(spark):
    df = spark.createDataFrame([("a,,b,,",), (",",), ("",), (None,), ("Cars, auto",)], "k string")
    got = [r[0] for r in df.select(split_keywords(F.col("k"))).collect()]
    assert got == [["a", "", "b"], [], [""], [], ["Cars", " auto"]]


def test_usable_keywords(spark):
    df = spark.createDataFrame([("*",), ("ab",), ("car",), ("mp3",), ("4x4",), ("über",)], "k string")
    got = [r[0] for r in df.where(usable_keyword(F.col("k"))).collect()]
    assert got == ["*", "car", "über"]
