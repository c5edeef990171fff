"""Enrich valid events with the five dictionaries and user-agent labels.

Every lookup is a many-to-one LEFT join on the last-wins dictionary, so the
event row count never changes; a miss replaces the whole record with a
default (the event's own key column is left as it is).  Dictionaries are
small, fixed-size tables: each one is broadcast only after its row count is
checked against a bound.  The tag dictionary can outgrow it; then only the records
of tags that many events have are broadcast, and the others are joined by a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.user_agent import with_agent_labels
from ..sources.dictionaries import DICTIONARY_TABLES, SIZES, Dictionaries

# Largest dictionary (rows) that is shipped to every task as a broadcast.
BROADCAST_MAX_ROWS = 500_000
# A key that at least this share of the events has is frequent; there are at most 1 / share.
FREQUENT_SHARE = 0.001
# Tasks over which events with a frequent key are dealt.
SPREAD = 10_000

CITY_TYPE = ("struct<id:int,name:string,state_id:int,population:int,area:float,"
             "density:float,latitude:float,longitude:float>")
STATE_TYPE = "struct<id:int,name:string,population:int,gsp:int>"
LOG_TYPE_TYPE = "struct<id:int,name:string>"
AD_EXCHANGE_TYPE = "struct<id:tinyint,name:string,description:string>"
USER_TAGS_TYPE = ("struct<id:bigint,keywords:array<string>,status:string,pricing_type:string,"
                  "match_type:string,destination_url:string>")
USER_AGENT_TYPE = "struct<ua_type:string,ua_family:string,os_name:string,device:string>"

ENRICHED_STRUCTS = ["ext_city", "ext_state", "ext_log_type", "ext_ad_exchange",
                    "ext_user_tags", "ext_user_agent"]


def _default(sql: str, type_name: str) -> Column:
    return F.expr(sql).cast(type_name)


# Records used when a lookup misses.
DEFAULT_CITY_SQL = "named_struct('id', 0, 'name', '', 'state_id', 0, 'population', 0, " \
                   "'area', 0.0, 'density', 0.0, 'latitude', 0.0, 'longitude', 0.0)"
DEFAULT_STATE_SQL = "named_struct('id', 0, 'name', 'unknown', 'population', 0, 'gsp', 0)"
DEFAULT_LOG_TYPE_SQL = "named_struct('id', 0, 'name', '')"
DEFAULT_AD_EXCHANGE_SQL = "named_struct('id', 0, 'name', '', 'description', '')"
DEFAULT_USER_TAGS_SQL = "named_struct('id', 0, 'keywords', array(), 'status', '', " \
                        "'pricing_type', '', 'match_type', '', 'destination_url', '')"


class Enricher:
    """Lookups against one folder's dictionaries, with checked broadcasts."""

    def __init__(self, dicts: Dictionaries, broadcast_max_rows: int = BROADCAST_MAX_ROWS):
        self.dicts = dicts
        self.broadcast_max_rows = broadcast_max_rows

    def sizes(self) -> dict[str, int]:
        """Row counts of the last-wins dictionaries, from one small job.

        Dictionaries are loaded once per session (see ``Dictionaries``), so
        the counts are measured once per folder and reused.
        """
        key = self._key()
        if key not in SIZES:
            parts = [self.dicts.latest(n).select(F.lit(n).alias("d")) for n in DICTIONARY_TABLES]
            u = parts[0]
            for p in parts[1:]:
                u = u.unionByName(p)
            SIZES[key] = {r["d"]: r["n"] for r in u.groupBy("d").agg(F.count("*").alias("n")).collect()}
        return SIZES[key]

    def _key(self) -> tuple[str, str]:
        return (self.dicts.spark.sparkContext.applicationId, self.dicts.data_dir)

    def dimension(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` with a broadcast hint when dictionary ``name`` is within the row bound."""
        if self.sizes().get(name, 0) <= self.broadcast_max_rows:
            return F.broadcast(df)
        return df

    def city_dim(self) -> DataFrame:
        c = self.dicts.cities
        return self.dimension("dict_cities", c.select(
            F.col("id").alias("_city_key"),
            F.struct("id", "name", "state_id", "population", "area", "density", "latitude",
                     "longitude").cast(CITY_TYPE).alias("_city")))

    def state_dim(self) -> DataFrame:
        s = self.dicts.states
        return self.dimension("dict_states", s.select(
            F.col("id").alias("_state_key"),
            F.struct("id", "name", "population", "gsp").cast(STATE_TYPE).alias("_state")))

    def log_type_dim(self) -> DataFrame:
        t = self.dicts.log_types
        return self.dimension("dict_log_types", t.select(
            F.col("id").alias("_log_type_key"),
            F.struct("id", "name").cast(LOG_TYPE_TYPE).alias("_log_type")))

    def ad_exchange_dim(self) -> DataFrame:
        x = self.dicts.ad_exchanges
        return self.dimension("dict_ad_exchanges", x.select(
            F.col("id").alias("_ad_exchange_key"),
            F.struct("id", "name", "description").cast(AD_EXCHANGE_TYPE).alias("_ad_exchange")))

    def user_tags_dim(self) -> DataFrame:
        g = self.dicts.user_tags
        return self.dimension("dict_user_tags", g.select(
            F.col("id").alias("_user_tags_key"),
            F.struct("id", "keywords", "status", "pricing_type", "match_type",
                     "destination_url").cast(USER_TAGS_TYPE).alias("_user_tags")))

    # -- single lookups -------------------------------------------------
    def _lookup(self, events: DataFrame, dim: DataFrame, key: Column, name: str,
                default_sql: str, type_name: str, flag_miss: bool) -> DataFrame:
        j = events.join(dim, key == F.col(f"_{name}_key"), "left")
        cols = [F.col(f"`{c}`") for c in events.columns]
        cols.append(F.coalesce(F.col(f"_{name}"), _default(default_sql, type_name)).alias(f"ext_{name}"))
        if flag_miss:
            cols.append(F.col(f"_{name}").isNull().alias(f"{name}_miss"))
        return j.select(*cols)

    def with_city(self, events: DataFrame, flag_miss: bool = False) -> DataFrame:
        return self._lookup(events, self.city_dim(), F.col("city"), "city",
                            DEFAULT_CITY_SQL, CITY_TYPE, flag_miss)

    def with_state(self, events: DataFrame, flag_miss: bool = False) -> DataFrame:
        """Needs ``ext_city``: the state comes from the matched city's state id,
        which is 0 for an unknown city; the event's ``region`` is not used."""
        return self._lookup(events, self.state_dim(), F.col("ext_city.state_id"), "state",
                            DEFAULT_STATE_SQL, STATE_TYPE, flag_miss)

    def with_log_type(self, events: DataFrame, flag_miss: bool = False) -> DataFrame:
        return self._lookup(events, self.log_type_dim(), F.col("stream_id"), "log_type",
                            DEFAULT_LOG_TYPE_SQL, LOG_TYPE_TYPE, flag_miss)

    def with_ad_exchange(self, events: DataFrame, flag_miss: bool = False) -> DataFrame:
        return self._lookup(events, self.ad_exchange_dim(), F.col("ad_exchange"), "ad_exchange",
                            DEFAULT_AD_EXCHANGE_SQL, AD_EXCHANGE_TYPE, flag_miss)

    def _split_lookup(self, events: DataFrame, dim: DataFrame, key: str, name: str, default_sql: str, type_name: str,
                      flag_miss: bool) -> DataFrame:
        """A lookup in a dictionary too large to broadcast, for events of which many may share a key.

        One pass over the events finds the frequent keys, whose records are broadcast.
        All events are then shuffled to the other records: by key, or, if they have a
        frequent one, evenly.
        """
        frequent = [k for k in events.stat.freqItems([key], FREQUENT_SHARE).first()[0] if k is not None]
        is_frequent = F.coalesce(F.col(key).isin(frequent), F.lit(True))
        plain = [c for c, t in events.dtypes if not t.startswith(("map", "struct", "array"))]
        # records have turn 0, put so that the planner does not take it for a constant and drop it from the key
        dim = dim.withColumn("_turn", F.pmod(F.xxhash64(f"_{name}_key"), F.lit(1)))
        turn = F.when(is_frequent, F.pmod(F.xxhash64(*plain), F.lit(SPREAD)) + 1).otherwise(F.lit(0).cast("bigint"))
        few = dim.where(F.col(f"_{name}_key").isin(frequent)).select(F.col(f"_{name}_key").alias("_few_key"), F.col(f"_{name}").alias("_few"))
        j = (events.join(F.broadcast(few), F.col(key) == F.col("_few_key"), "left")
             .join(dim, (F.col(key) == F.col(f"_{name}_key")) & (turn == F.col("_turn")), "left"))
        record = F.coalesce("_few", f"_{name}")
        cols = [*(F.col(f"`{c}`") for c in events.columns), F.coalesce(record, _default(default_sql, type_name)).alias(f"ext_{name}")]
        return j.select(*cols, *([record.isNull().alias(f"{name}_miss")] if flag_miss else []))

    def with_user_tags(self, events: DataFrame, flag_miss: bool = False) -> DataFrame:
        if self.sizes().get("dict_user_tags", 0) > self.broadcast_max_rows and not events.isStreaming:
            return self._split_lookup(events, self.user_tags_dim(), "user_tags", "user_tags",
                                      DEFAULT_USER_TAGS_SQL, USER_TAGS_TYPE, flag_miss)
        return self._lookup(events, self.user_tags_dim(), F.col("user_tags"), "user_tags",
                            DEFAULT_USER_TAGS_SQL, USER_TAGS_TYPE, flag_miss)

    @staticmethod
    def with_user_agent(events: DataFrame) -> DataFrame:
        return with_agent_labels(events, "user_agent", "ext_user_agent")

    def enrich(self, events: DataFrame, flag_misses: bool = False, only=None) -> DataFrame:
        """The six enrichments, appended in the bundle's column order.

        ``only`` names the ``ext_*`` records a caller needs; lookups whose
        record is not needed are not joined at all (the state needs the
        city).  With ``flag_misses`` each lookup also leaves a
        ``<name>_miss`` flag.
        """
        wanted = set(ENRICHED_STRUCTS if only is None else only)
        if "ext_state" in wanted:
            wanted.add("ext_city")
        out = events
        steps = [("ext_city", self.with_city), ("ext_state", self.with_state),
                 ("ext_log_type", self.with_log_type), ("ext_ad_exchange", self.with_ad_exchange),
                 ("ext_user_tags", self.with_user_tags)]
        for name, step in steps:
            if name in wanted:
                out = step(out, flag_misses)
        if "ext_user_agent" in wanted:
            out = self.with_user_agent(out)
        structs = [c for c in ENRICHED_STRUCTS if c in wanted]
        flags = [f"{n}_miss" for n in MISS_NAMES if f"ext_{n}" in wanted] if flag_misses else []
        return out.select(*events.columns, *structs, *flags)


# Dictionary names as reported by miss statistics, in lookup order.
MISS_NAMES = ["city", "state", "log_type", "ad_exchange", "user_tags"]
