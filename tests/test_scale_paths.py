"""Ways that only large or lopsided data take, compared with the plain ones."""

import random

from pyspark.sql import functions as F

from bidlake.operators import attendance as A
from bidlake.operators.enrich import Enricher
from bidlake.operators.percentiles import exact_percentiles
from bidlake.sources.dictionaries import Dictionaries


def test_percentiles_equal_sparks_own_where_every_price_differs(spark, tmp_path):
    draw = random.Random(3)
    rows = [("even", float(i) * 1.7) for i in range(5000)] + [("odd", draw.lognormvariate(0, 12)) for _ in range(3001)]
    rows += [(None, -1e308), (None, 1e308), (None, 3.0), ("one", 7.5), ("none", None), ("same", 2.0), ("same", 2.0), ("even", None)]
    spark.createDataFrame(rows, "name string, value double").write.parquet(str(tmp_path / "values"))
    values, shares = spark.read.parquet(str(tmp_path / "values")), [0.0, 0.25, 0.5, 0.99, 1.0]
    want = values.groupBy("name").agg(F.percentile("value", shares).alias("p"))
    for bins in (64, 4096):
        got = {r[0]: r[1] for r in exact_percentiles(values, shares, bins).collect()}
        assert got == {r[0]: r[1] or [None] * 5 for r in want.collect()}


def test_a_common_tag_is_spread_over_tasks_when_the_dictionary_is_too_large_to_broadcast(spark, sf_small):
    dicts = Dictionaries(spark, sf_small)
    ids = [r.id for r in dicts.user_tags.select("id").orderBy("id").collect()]
    tag = F.when(F.col("id") % 2 == 0, F.lit(ids[0])).when(F.col("id") % 7 == 0, F.lit(None)).when(F.col("id") % 5 == 0, F.lit(-5))
    events = spark.range(40000).select(
        F.col("id").alias("bid_id"), tag.otherwise(F.array(*map(F.lit, ids))[(F.col("id") % len(ids)).cast("int")]).alias("user_tags"))
    conf = {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    old = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        joined = Enricher(dicts, broadcast_max_rows=0).with_user_tags(events, flag_miss=True)
        sizes = sorted(r["count"] for r in joined.groupBy(F.spark_partition_id().alias("task")).count().collect())
        assert len(sizes) == 8 and sizes[-1] < 2 * sizes[4]
        assert sorted(map(str, joined.collect())) == sorted(map(str, Enricher(dicts).with_user_tags(events, flag_miss=True).collect()))
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_the_nearest_places_of_a_dense_city_are_found_in_few_cells(spark):
    draw = random.Random(4)
    places = spark.createDataFrame([(i, "Any Place", 50 + draw.gauss(0, 0.2), 179.95 + draw.gauss(0, 0.3)) for i in range(8000)],
                                   "place_id long, name string, latitude double, longitude double")
    places = places.withColumn("longitude", F.when(F.col("longitude") >= 180, F.col("longitude") - 360).otherwise(F.col("longitude")))
    pairs = spark.createDataFrame([(1, "*"), (2, "*")], "city_id int, keyword string")
    cities = spark.createDataFrame([(1, 50.0, 179.97), (2, 50.9, 179.0)], "id int, latitude float, longitude float")
    radius = spark.createDataFrame([(1, 60000), (2, 60000)], "city_id int, radius_m int")
    located = A.located_places(places, A.FINE_DEG)
    areas = A.search_areas(pairs, cities, radius, A.FINE_DEG)
    candidates = lambda cells: cells.where("city_id = 1").join(located, ["cell_lat", "cell_lon"]).count()
    assert candidates(A.nearest_cells(areas, located, 50)) * 4 < candidates(areas)

    distance = A.haversine_m(F.col("c.latitude").cast("double"), F.col("c.longitude").cast("double"), F.col("p.latitude"), F.col("p.longitude"))
    every = cities.alias("c").crossJoin(places.alias("p")).select("id", distance.alias("d"), "place_id").where("d <= 60000").collect()
    want = {(c, p) for c in (1, 2) for _, p in sorted((r.d, r.place_id) for r in every if r.id == c)[:50]}
    got = {(r.city_id, r.place_id) for r in A.keyword_places(pairs, cities, radius, places).collect()}
    assert got == want and len(want) > 50
