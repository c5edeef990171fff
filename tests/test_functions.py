"""Geohash, distance and user-agent labelling."""

from pyspark.sql import functions as F

from bidlake.functions.geo import geohash, haversine_m
from bidlake.functions.user_agent import classify_user_agent, with_agent_labels


def test_geohash_known_cells(spark):
    pts = [(40.66429901123047, -73.93849945068359, "dr"), (0.0, 0.0, "s0"), (57.64911, 10.40744, "u4"),
           (-90.0, -180.0, "00"), (90.0, 180.0, "zz")]
    df = spark.createDataFrame(pts, "lat double, lon double, want string")
    got = df.select(geohash(F.col("lat"), F.col("lon"), 2).alias("g"), "want").collect()
    assert all(r["g"] == r["want"] for r in got), got


def test_geohash_longer_precision(spark):
    df = spark.createDataFrame([(57.64911, 10.40744)], "lat double, lon double")
    assert df.select(geohash(F.col("lat"), F.col("lon"), 6)).first()[0] == "u4pruy"


def test_haversine(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0)], "a double, b double, c double, d double")
    d = df.select(haversine_m(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert abs(d - 111194.93) < 1.0


def test_user_agent_labels(spark):
    agents = [
        ("Mozilla/5.0 (Windows NT 6.1) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/41.0.2228.0 Safari/537.36",
         ("Browser", "Chrome", "Windows 7", "Computer")),
        ("", ("unknown", "Unknown", "Unknown", "Unknown")),
        ("Mozilla/5.0 (compatible; MSIE 10.0; Windows NT 6.1; WOW64; Trident/6.0)",
         ("Browser", "Internet Explorer", "Windows 7", "Computer")),
        ("Mozilla/5.0 (Windows NT 5.1) AppleWebKit/537.1 (KHTML, like Gecko) Chrome/27.0.1453.94 Safari/537.1",
         ("Browser", "Chrome", "Windows XP", "Computer")),
        ("Mozilla/5.0 (compatible; Googlebot/2.1; +http://www.google.com/bot.html)",
         ("Robot", "Robot/Spider", "Unknown", "Unknown")),
        ("Mozilla/5.0 (iPad; CPU OS 6_1 like Mac OS X) AppleWebKit/536.26 (KHTML, like Gecko) Version/6.0 "
         "Mobile/10B141 Safari/8536.25", ("Browser (mobile)", "Safari", "iOS (iPad)", "Tablet")),
    ]
    df = spark.createDataFrame([(a,) for a, _ in agents] + [(None,)], "ua string")
    got = [tuple(r[0]) for r in df.select(classify_user_agent("ua")).collect()]
    assert got[:-1] == [want for _, want in agents]
    assert got[-1] == ("unknown", "Unknown", "Unknown", "Unknown")


def test_user_agent_rules_are_mostly_plain_text(spark):
    # a regular expression costs far more than looking for a text, and every event is labelled
    assert str(classify_user_agent("ua")).upper().count("RLIKE") <= 10


def test_user_agent_words_and_case(spark):
    # agents made up for the test: a word inside a longer one, other case, letters that only look alike in lower case
    agents = [("Mozilla/5.0 (X11; Linux) Bottle/1", ("Browser", "Unknown", "Linux", "Computer")),
              ("MY-BOT", ("Robot", "Robot/Spider", "Unknown", "Unknown")),
              ("WGET/1.2", ("Downloading tool", "Downloading tool", "Unknown", "Unknown")),
              ("see wget/1.2", ("unknown", "Unknown", "Unknown", "Unknown")),
              ("Dalvi\u212a/1.6", ("unknown", "Unknown", "Unknown", "Unknown"))]
    df = spark.createDataFrame([(a,) for a, _ in agents], "ua string")
    assert [tuple(r.labels) for r in with_agent_labels(df, "ua", "labels").collect()] == [want for _, want in agents]
    assert [tuple(r[0]) for r in df.select(classify_user_agent("ua")).collect()] == [want for _, want in agents]
