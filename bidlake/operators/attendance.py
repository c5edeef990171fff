"""Keyword attendance: which events near a city match the keywords its
visitors' user tags carry, and how many people attend them.

The chain is city-day tag ids -> city-day keywords -> places per city and
keyword -> attendance per city and keyword -> attendance per city-day.
Place search is an equi-join on (name token, grid cell): a city's search
circle is covered by the grid cells of its bounding box, so only places in
those cells are compared, and the great-circle test is then exact.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_M, haversine_m
from ..functions.keywords import usable_keyword
from ..sources.places import flatten_events, latest_pages

MAX_PLACES = 50
# Grid cell edge in degrees for the place search join.
CELL_DEG = 0.5
# Finer cells, to search outwards from a city for places of any name.
FINE_DEG = 0.05
ANY_PLACE = "*"
WS = r"(?U)\s+"


def city_date_keywords(tag_ids: DataFrame, tags: DataFrame) -> DataFrame:
    """Usable keywords of each city-day's tags, distinct and sorted.

    ``tag_ids``: ``(city_id, event_date, tag_ids)``; ``tags``: the last-wins
    tag dictionary ``(id, keywords, ...)``.  Unknown ids add nothing; a
    city-day whose tags give no usable keyword keeps an empty list.
    """
    exploded = tag_ids.select("city_id", "event_date", F.explode_outer("tag_ids").alias("tag_id"))
    kw = (exploded.join(tags.select(F.col("id").alias("tag_id"), "keywords"), "tag_id", "left")
          .select("city_id", "event_date", F.explode_outer("keywords").alias("keyword")))
    kept = F.when(usable_keyword(F.col("keyword")), F.col("keyword"))
    return (kw.groupBy("city_id", "event_date")
            .agg(F.array_sort(F.collect_set(kept)).alias("keywords")))


def _around(cell_deg: float) -> int:
    """Cells around a circle of latitude."""
    return int(round(360 / cell_deg))


def _cell(lat, lon, cell_deg: float):
    return (F.floor((lat + F.lit(90.0)) / F.lit(cell_deg)).cast("int"),
            F.pmod(F.floor((lon + F.lit(180.0)) / F.lit(cell_deg)).cast("int"), F.lit(_around(cell_deg))))


def search_areas(pairs: DataFrame, cities: DataFrame, radius: DataFrame, cell_deg: float = CELL_DEG) -> DataFrame:
    """Each (city, keyword) pair with its centre, radius and covering grid cells."""
    centre = cities.select(F.col("id").alias("city_id"), F.col("latitude").cast("double").alias("c_lat"),
                           F.col("longitude").cast("double").alias("c_lon"))
    p = (pairs.join(centre, "city_id").join(radius, "city_id")
         .where(F.col("c_lat").isNotNull() & F.col("c_lon").isNotNull() & F.col("radius_m").isNotNull()))
    ang = F.col("radius_m") / F.lit(EARTH_RADIUS_M)                       # radians
    dlat = F.degrees(ang) * F.lit(1.01) + F.lit(1e-9)
    cos_lat = F.cos(F.radians(F.col("c_lat")))
    ratio = F.sin(ang) / cos_lat
    # longitude half-width of the circle; the whole circle of longitudes
    # when the search area reaches a pole
    dlon = F.when((F.abs(F.col("c_lat")) + dlat >= F.lit(90.0)) | (ratio >= F.lit(1.0)), F.lit(180.0)) \
        .otherwise(F.degrees(F.asin(ratio)) * F.lit(1.01) + F.lit(1e-9))
    lat_lo = F.floor((F.greatest(F.col("c_lat") - dlat, F.lit(-90.0)) + F.lit(90.0)) / F.lit(cell_deg)).cast("int")
    lat_hi = F.floor((F.least(F.col("c_lat") + dlat, F.lit(90.0)) + F.lit(90.0)) / F.lit(cell_deg)).cast("int")
    lon_lo = F.floor((F.col("c_lon") - dlon + F.lit(180.0)) / F.lit(cell_deg)).cast("int")
    lon_hi = F.floor((F.col("c_lon") + dlon + F.lit(180.0)) / F.lit(cell_deg)).cast("int")
    lon_hi = F.least(lon_hi, lon_lo + F.lit(_around(cell_deg) - 1))
    return (p.withColumn("cell_lat", F.explode(F.sequence(lat_lo, lat_hi)))
            .withColumn("_lon_i", F.explode(F.sequence(lon_lo, lon_hi)))
            .withColumn("cell_lon", F.pmod(F.col("_lon_i"), F.lit(_around(cell_deg)))).drop("_lon_i"))


def located_places(places: DataFrame, cell_deg: float = CELL_DEG) -> DataFrame:
    """Places with coordinates and the grid cell they lie in."""
    cell_lat, cell_lon = _cell(F.col("latitude"), F.col("longitude"), cell_deg)
    located = places.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return located.select("place_id", "name", F.col("latitude").alias("p_lat"), F.col("longitude").alias("p_lon"),
                          cell_lat.alias("cell_lat"), cell_lon.alias("cell_lon"))


def place_tokens(places: DataFrame) -> DataFrame:
    """Places with coordinates, one row per distinct lower-cased name token."""
    tokens = F.array_distinct(F.filter(F.split(F.lower("name"), WS), lambda t: t != ""))
    return located_places(places).withColumn("token", F.explode(tokens)).drop("name")


def nearest_cells(areas: DataFrame, places: DataFrame, enough: int, cell_deg: float = FINE_DEG) -> DataFrame:
    """The cells of each search area that can hold one of its ``enough`` nearest places.

    Going outwards, the cells that lie wholly within some distance hold ``enough``
    places; a cell that begins beyond that distance cannot matter.  Only counts per cell
    are needed to tell.
    """
    counts = places.groupBy("cell_lat", "cell_lon").agg(F.count("*").alias("_places"))
    middle = haversine_m(F.col("c_lat"), F.col("c_lon"), (F.col("cell_lat") + 0.5) * cell_deg - 90, (F.col("cell_lon") + 0.5) * cell_deg - 180)
    # from the middle of a cell to any point of it: half a cell along each axis at most
    reach = F.lit(EARTH_RADIUS_M) * F.radians(F.lit(cell_deg))
    area = Window.partitionBy("city_id", "keyword")
    outwards = area.orderBy("_middle", "cell_lat", "cell_lon").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (areas.join(counts, ["cell_lat", "cell_lon"]).withColumn("_middle", middle)
            .withColumn("_so_far", F.sum("_places").over(outwards))
            .withColumn("_certain", F.min(F.when(F.col("_so_far") >= enough, F.col("_middle") + reach)).over(area))
            .where(F.col("_certain").isNull() | (F.col("_middle") - reach <= F.col("_certain")))
            .drop("_places", "_middle", "_so_far", "_certain"))


def keyword_places(pairs: DataFrame, cities: DataFrame, radius: DataFrame, places: DataFrame,
                   max_places: int = MAX_PLACES) -> DataFrame:
    """Up to ``max_places`` nearest matching places per (city, keyword).

    ``*`` matches any place: those pairs join on the grid cell alone, against
    one row per place, and search the nearest cells only.  Other keywords join on
    (token, cell).
    """
    areas = search_areas(pairs, cities, radius)
    areas = areas.withColumn("token", F.lower(F.regexp_replace("keyword", r"(?U)^\s+|\s+$", "")))
    toks = place_tokens(places)
    located = located_places(places, FINE_DEG).drop("name")
    by_token = (areas.where(F.col("keyword") != ANY_PLACE)
                .join(toks, ["token", "cell_lat", "cell_lon"]))
    around = search_areas(pairs.where(F.col("keyword") == ANY_PLACE), cities, radius, FINE_DEG)
    any_place = nearest_cells(around, located, max_places).join(located, ["cell_lat", "cell_lon"])
    cols = ["city_id", "keyword", "place_id", "c_lat", "c_lon", "radius_m", "p_lat", "p_lon"]
    # a place sits in one cell, a search area lists each cell once and a
    # place's tokens are distinct, so every candidate appears once
    cand = by_token.select(*cols).unionByName(any_place.select(*cols))
    dist = haversine_m(F.col("c_lat"), F.col("c_lon"), F.col("p_lat"), F.col("p_lon"))
    near = (cand.withColumn("distance_m", dist).where(F.col("distance_m") <= F.col("radius_m"))
            .select("city_id", "keyword", "place_id", "distance_m"))
    w = Window.partitionBy("city_id", "keyword").orderBy("distance_m", "place_id")
    return (near.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= max_places))


def place_attendance(pages: DataFrame) -> DataFrame:
    """Total attendance of the events in each place's latest response."""
    events = flatten_events(latest_pages(pages))
    return (events.groupBy("place_id")
            .agg(F.sum(F.coalesce(F.col("attending_count"), F.lit(0))).cast("bigint").alias("attendance")))


def keyword_attendance(found: DataFrame, attendance: DataFrame) -> DataFrame:
    """Places and summed attendance per (city, keyword); a place without a
    stored response, or whose response lists no events, adds 0."""
    j = found.join(attendance, "place_id", "left")
    return (j.groupBy("city_id", "keyword")
            .agg(F.count("*").alias("places"),
                 F.sum(F.coalesce(F.col("attendance"), F.lit(0))).cast("bigint").alias("attendance")))


def city_date_attendance(day_keywords: DataFrame, kw_attendance: DataFrame) -> DataFrame:
    """Per city-day: total attendance and sorted (keyword, attendance) pairs.

    A place matching two keywords counts in both.  City-days whose keywords
    found nothing keep a total of 0 and an empty list.
    """
    pairs = (day_keywords.select("city_id", "event_date", F.explode("keywords").alias("keyword"))
             .join(kw_attendance.select("city_id", "keyword", "attendance"), ["city_id", "keyword"]))
    per_day = (pairs.groupBy("city_id", "event_date")
               .agg(F.sum("attendance").alias("total_attendance"),
                    F.array_sort(F.collect_list(F.struct("keyword", "attendance"))).alias("keyword_attendance")))
    empty = F.array().cast("array<struct<keyword:string,attendance:bigint>>")
    return (day_keywords.select("city_id", "event_date").join(per_day, ["city_id", "event_date"], "left")
            .select("city_id", "event_date",
                    F.coalesce(F.col("total_attendance"), F.lit(0)).cast("bigint").alias("total_attendance"),
                    F.coalesce(F.col("keyword_attendance"), empty).alias("keyword_attendance")))


EVENT_RANK = ["_quiet", "start_time", "place_id", "event_id"]


def upcoming_events(events: DataFrame, as_of) -> DataFrame:
    """Events that start after ``as_of``, once per place and event id, with ``_quiet`` to rank them by.

    ``_quiet`` is the negated attendance, so that the best attended sorts first.
    """
    quiet = -F.coalesce(F.col("attending_count"), F.lit(0)).cast("bigint")
    best = F.min(F.struct(quiet.alias("_quiet"), "start_time", "event_name", "attending_count"))
    return (events.where(F.col("start_time") > as_of).groupBy("place_id", "event_id").agg(best.alias("_e"))
            .select("place_id", "event_id", "_e.*"))


def best_events(candidates: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` best attended distinct events per ``keys``, with their ``rank``."""
    columns = ["place_id", "event_id", "_quiet", "start_time", "event_name", "attending_count"]
    w = Window.partitionBy(*keys).orderBy(*EVENT_RANK)
    return (candidates.select(*keys, *columns).distinct()
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k))


def recommend_events(user_tags: DataFrame, keywords: DataFrame, found: DataFrame, upcoming: DataFrame,
                     k: int = 5) -> DataFrame:
    """Up to ``k`` events per user, found through the keywords of the user's tags near the user's city.

    ``user_tags``: ``(ipinyou_id, city_id, tag_id)``; ``keywords``: ``(tag_id,
    keyword)``; ``found``: places per ``(city_id, keyword)``.  A user's best events
    are among the best of each keyword, so the lists are cut to ``k`` per city and
    keyword, then per city and tag, before they meet the users.
    """
    of_keyword = best_events(found.join(upcoming, "place_id"), ["city_id", "keyword"], k).drop("rank")
    wanted = user_tags.select("city_id", "tag_id").distinct()
    of_tag = best_events(wanted.join(keywords, "tag_id").join(of_keyword, ["city_id", "keyword"]),
                         ["city_id", "tag_id"], k).drop("rank")
    return (best_events(user_tags.join(of_tag, ["city_id", "tag_id"]), ["ipinyou_id"], k)
            .select("ipinyou_id", "place_id", "event_id", "rank", "event_name", "start_time", "attending_count"))
