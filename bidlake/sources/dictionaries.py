"""The five lookup dictionaries that enrich bid events.

Each stored dictionary keeps the source file's ``line_no`` (header = line 1),
so "the last duplicate wins" is well defined.  Loaders bind columns by name
and cast to the enrichment types; ``last_wins`` keeps one row per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keywords import split_keywords
from ..session import table_path

DICTIONARY_TABLES = ["dict_states", "dict_cities", "dict_log_types",
                     "dict_ad_exchanges", "dict_user_tags"]


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def load_states(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _read(spark, data_dir, "dict_states")
    return d.select(F.col("id").cast("int").alias("id"), F.col("state").cast("string").alias("name"),
                    F.col("population").cast("int").alias("population"),
                    F.col("gsp").cast("int").alias("gsp"), F.col("line_no").cast("int").alias("line_no"))


def load_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _read(spark, data_dir, "dict_cities")
    return d.select(F.col("id").cast("int").alias("id"), F.col("city").cast("string").alias("name"),
                    F.col("state_id").cast("int").alias("state_id"),
                    F.col("population").cast("int").alias("population"),
                    F.col("area").cast("float").alias("area"),
                    F.col("density").cast("float").alias("density"),
                    F.col("latitude").cast("float").alias("latitude"),
                    F.col("longitude").cast("float").alias("longitude"),
                    F.col("line_no").cast("int").alias("line_no"))


def load_log_types(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _read(spark, data_dir, "dict_log_types")
    return d.select(F.col("stream_id").cast("int").alias("id"), F.col("type").cast("string").alias("name"),
                    F.col("line_no").cast("int").alias("line_no"))


def load_ad_exchanges(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _read(spark, data_dir, "dict_ad_exchanges")
    return d.select(F.col("id").cast("tinyint").alias("id"), F.col("name").cast("string").alias("name"),
                    F.col("description").cast("string").alias("description"),
                    F.col("line_no").cast("int").alias("line_no"))


def load_user_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _read(spark, data_dir, "dict_user_tags")
    return d.select(F.col("id").cast("bigint").alias("id"),
                    split_keywords(F.col("keyword_value")).alias("keywords"),
                    F.col("keyword_status").alias("status"),
                    F.col("pricing_type").alias("pricing_type"),
                    F.col("keyword_match_type").alias("match_type"),
                    F.col("destination_url").alias("destination_url"),
                    F.col("line_no").cast("int").alias("line_no"))


LOADERS = {
    "dict_states": load_states,
    "dict_cities": load_cities,
    "dict_log_types": load_log_types,
    "dict_ad_exchanges": load_ad_exchanges,
    "dict_user_tags": load_user_tags,
}


def last_wins(d: DataFrame, key: str = "id") -> DataFrame:
    """One row per id: the one with the greatest ``line_no``.

    ``max_by`` over a struct keeps this a single aggregate with a partial
    (map-side) step; no window sort over the whole dictionary is needed.
    """
    others = [c for c in d.columns if c != key]
    packed = F.struct(*[F.col(c) for c in others])
    return (d.groupBy(key)
            .agg(F.max_by(packed, F.col("line_no")).alias("_row"))
            .select(key, *[F.col("_row")[c].alias(c) for c in others]))


# Last-wins dictionaries already loaded, by (Spark application, folder, name).
_LOADED: dict[tuple[str, str, str], DataFrame] = {}
# Row counts of loaded dictionaries, by (application, data folder).
SIZES: dict[tuple[str, str], dict[str, int]] = {}


class Dictionaries:
    """The five last-wins dictionaries of one data folder, loaded lazily."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        return LOADERS[name](self.spark, self.data_dir)

    def latest(self, name: str) -> DataFrame:
        """The last-wins dictionary, cached in executor memory.

        Dictionaries are fixed-size and loaded once per session, as lookups
        against them run in every job; Spark's cache matches any later plan
        that reads the same dictionary, so it is resolved only once.  Call
        :meth:`refresh` after replacing a dictionary file.
        """
        key = (self.spark.sparkContext.applicationId, self.data_dir, name)
        if key not in _LOADED:
            _LOADED[key] = last_wins(self.raw(name)).persist()
        return _LOADED[key]

    def refresh(self) -> None:
        """Load and measure the dictionaries again on next use."""
        SIZES.pop((self.spark.sparkContext.applicationId, self.data_dir), None)
        for name in DICTIONARY_TABLES:
            cached = _LOADED.pop((self.spark.sparkContext.applicationId, self.data_dir, name), None)
            if cached is not None:
                cached.unpersist()

    @property
    def states(self) -> DataFrame:
        return self.latest("dict_states")

    @property
    def cities(self) -> DataFrame:
        return self.latest("dict_cities")

    @property
    def log_types(self) -> DataFrame:
        return self.latest("dict_log_types")

    @property
    def ad_exchanges(self) -> DataFrame:
        return self.latest("dict_ad_exchanges")

    @property
    def user_tags(self) -> DataFrame:
        return self.latest("dict_user_tags")


def dict_last_wins_report(dicts: Dictionaries) -> DataFrame:
    """For every dictionary: each distinct id and the winning ``line_no``."""
    parts = []
    for name in DICTIONARY_TABLES:
        d = dicts.raw(name)
        parts.append(d.groupBy("id").agg(F.max("line_no").alias("line_no"))
                     .select(F.lit(name).alias("dictionary"), F.col("id").cast("bigint").alias("id"),
                             "line_no"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
