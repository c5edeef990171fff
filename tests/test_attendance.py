"""Place search and attendance against brute force on small made-up data."""

import json
import math
import datetime as dt

from pyspark.sql import functions as F

from bidlake.operators.attendance import (city_date_attendance, city_date_keywords, keyword_attendance,
                                          keyword_places, place_attendance)

R = 6371000.0


def hav(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    x = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * R * math.asin(min(1.0, math.sqrt(x)))


def test_keyword_places_match_brute_force(spark):
    cities = [(1, 40.5, -74.0), (2, 0.25, 179.9), (3, 70.0, 20.0)]
    radius = {1: 27000, 2: 50000, 3: 90000}
    names = ["Cars  Bar", " cars Garden ", "Dogs Café", "CARS Hall", "pizza place", "Über Cars"]
    places = []
    pid = 100
    for cid, lat, lon in cities:
        for k in range(70):
            dlat = (k % 10 - 5) * 0.06
            dlon = (k // 10 - 3) * 0.09
            plon = lon + dlon
            plon = plon - 360 if plon >= 180 else plon
            places.append((pid, names[k % len(names)], lat + dlat, plon))
            pid += 1
    places.append((pid, "Cars Nowhere", None, None))
    pairs = [(1, "cars"), (1, " Cars "), (1, "*"), (2, "cars"), (2, "*"), (3, "über"), (1, "dogs café")]
    pairs_df = spark.createDataFrame(pairs, "city_id int, keyword string")
    cities_df = spark.createDataFrame(cities, "id int, latitude float, longitude float")
    radius_df = spark.createDataFrame(list(radius.items()), "city_id int, radius_m int")
    places_df = spark.createDataFrame(places, "place_id bigint, name string, latitude double, longitude double")
    got = {}
    for r in keyword_places(pairs_df, cities_df, radius_df, places_df).collect():
        got.setdefault((r["city_id"], r["keyword"]), []).append((r["rank"], r["place_id"], r["distance_m"]))

    want = {}
    for cid, kw in pairs:
        clat, clon = [(float(F32(c[1])), float(F32(c[2]))) for c in cities if c[0] == cid][0]
        token = kw.strip().lower()
        cand = []
        for p, name, lat, lon in places:
            if lat is None:
                continue
            if kw != "*" and token not in name.lower().split():
                continue
            d = hav(clat, clon, lat, lon)
            if d <= radius[cid]:
                cand.append((d, p))
        cand.sort()
        if cand:
            want[(cid, kw)] = [(i + 1, p, d) for i, (d, p) in enumerate(cand[:50])]
    assert sorted(got) == sorted(want)
    for k in want:
        g = sorted(got[k])
        assert [x[:2] for x in g] == [x[:2] for x in want[k]], k
        assert all(abs(a[2] - b[2]) < 1e-6 for a, b in zip(g, want[k]))


def F32(x):
    import struct
    return struct.unpack("f", struct.pack("f", x))[0]


def test_attendance_chain(spark):
    d = dt.date(2013, 6, 10)
    tag_ids = spark.createDataFrame([(1, d, [10, 11, 99]), (2, d, [])],
                                    "city_id int, event_date date, tag_ids array<bigint>")
    tags = spark.createDataFrame([(10, ["cars", "ab", "mp3", "*"]), (11, ["cars", "Dogs"])],
                                 "id bigint, keywords array<string>")
    dk = city_date_keywords(tag_ids, tags)
    assert {r[0]: r[2] for r in dk.collect()} == {1: ["*", "Dogs", "cars"], 2: []}

    found = spark.createDataFrame([(1, "cars", 7, 1.0, 1), (1, "cars", 8, 2.0, 2), (1, "*", 7, 1.0, 1)],
                                  "city_id int, keyword string, place_id bigint, distance_m double, rank int")
    # made-up stored responses: an older fetch, a newer one, a copy, and a body without events
    t1, t2 = dt.datetime(2013, 6, 17, 1), dt.datetime(2013, 6, 17, 2)
    body = lambda counts: json.dumps({"id": "7", "events": {"data": [
        {"id": str(i), "name": "x", "start_time": "2013-06-20T23:00:00+0000", **({"attending_count": c} if c is not None else {})}
        for i, c in enumerate(counts)]}})
    pages = spark.createDataFrame([(7, t1, body([100])), (7, t2, body([5, None, 6])), (7, t2, body([5, None, 6])),
                                   (8, t1, json.dumps({"id": "8"}))],
                                  "place_id bigint, fetched_at timestamp, body string")
    att = place_attendance(pages)
    assert {r[0]: r[1] for r in att.collect()} == {7: 11}
    ka = keyword_attendance(found, att)
    assert {(r[0], r[1]): (r[2], r[3]) for r in ka.collect()} == {(1, "cars"): (2, 11), (1, "*"): (1, 11)}
    cda = city_date_attendance(dk, ka).collect()
    got = {r[0]: (r[2], [tuple(x) for x in r[3]]) for r in cda}
    assert got == {1: (22, [("*", 11), ("cars", 11)]), 2: (0, [])}
