"""The shared ingest chain: raw records -> parsed -> valid -> enriched.

:class:`BidLog` names each stage of the chain for one data folder.  Stages
are lazy DataFrames; Spark plans the whole chain with the final query, so
filters and column pruning reach the Parquet scan and the dictionary joins
are planned with the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.documents import latest_by_day, search_documents
from ..operators.enrich import Enricher
from ..operators.keyed import latest_per_key
from ..operators.parse import EVENT_COLUMNS, parse_lines, parsed_events, rejected_lines, valid_events
from ..operators.sessions import assign_sessions
from ..session import ensure_conf
from ..sources.bid_log import read_bid_log
from ..sources.dictionaries import Dictionaries
from ..sources.tables import staged

POSITION = ("partition", "offset")
ARRIVAL = ("partition", "offset", "arrival_ts")
EVENT_KEY = ["ipinyou_id", "ts", "bid_id"]
ARRIVAL_ORDER = ["arrival_ts", "partition", "offset"]


# Document columns derived from an enrichment record.
DERIVED_FROM = {"location": "ext_city", "keywords": "ext_user_tags"}
# Event column that each enrichment record is looked up by.
LOOKUP_COLUMN = {"ext_state": "city", "ext_city": "city", "ext_log_type": "stream_id",
                 "ext_ad_exchange": "ad_exchange", "ext_user_tags": "user_tags", "ext_user_agent": "user_agent"}


def needed_records(columns) -> list[str]:
    """The ``ext_*`` records a list of document columns depends on."""
    out = []
    for c in columns:
        rec = DERIVED_FROM.get(c, c)
        if rec.startswith("ext_") and rec not in out:
            out.append(rec)
    return out


class BidLog:
    """Stages of the bid-log chain over one folder's stored tables."""

    def __init__(self, spark: SparkSession, data_dir: str, raw: DataFrame | None = None):
        ensure_conf(spark)
        self.spark = spark
        self.data_dir = data_dir
        self.raw = raw if raw is not None else read_bid_log(spark, data_dir)
        self.dicts = Dictionaries(spark, data_dir)
        self.enricher = Enricher(self.dicts)

    def lines(self) -> DataFrame:
        return parse_lines(self.raw)

    def parsed(self, extra=POSITION) -> DataFrame:
        return parsed_events(parse_lines(self.raw, keep=ARRIVAL), extra=extra)

    def rejects(self) -> DataFrame:
        return rejected_lines(self.lines())

    def valid(self, extra=POSITION) -> DataFrame:
        return valid_events(self.raw, extra=extra)

    def enriched(self, extra=POSITION, flag_misses: bool = False, only=None) -> DataFrame:
        return self.enricher.enrich(self.valid(extra=extra), flag_misses=flag_misses, only=only)

    def documents(self, extra=POSITION, only=None) -> DataFrame:
        return search_documents(self.enriched(extra=extra, only=only))

    def daily_documents(self, columns=None) -> DataFrame:
        """One search document per (UTC date, bid id); ``columns`` prunes the
        payload and skips the dictionary lookups no listed column needs.

        The latest event is picked before the lookups, so the shuffle carries
        dictionary ids, not records."""
        events = self.valid(extra=ARRIVAL)
        if columns is None:
            return search_documents(self.enricher.enrich(latest_by_day(events)))
        records = needed_records(columns)
        narrow = [*(c for c in columns if c in EVENT_COLUMNS), *(LOOKUP_COLUMN[r] for r in records if r in LOOKUP_COLUMN)]
        docs = search_documents(self.enricher.enrich(latest_by_day(events, narrow), only=records))
        return docs.select(*dict.fromkeys(["event_date", "bid_id", *columns]))

    def session_events(self, records) -> DataFrame:
        """Valid events with the start of their session and the ``ext_*`` records
        listed, which are looked up after the session windows."""
        return self.with_records(self.session_ids(records), records)

    def session_ids(self, records, valid: DataFrame | None = None) -> DataFrame:
        """Valid events with the start of their session and what ``records`` are looked up by.

        ``valid`` are these events, where they are stored already; agent labels stored with
        them are kept, as they take longer to find than any other record.
        """
        labelled = {"ext_user_agent"} & set(valid.columns if valid is not None else [])
        ids = list(dict.fromkeys(r if r in labelled else LOOKUP_COLUMN[r] for r in records))
        if valid is None:
            # the session windows read the events twice; the log is parsed once
            valid = staged(self.spark, self.valid().select(*EVENT_KEY, *ids), "session-input")
        return assign_sessions(valid.select(*EVENT_KEY, *ids))

    def with_records(self, events: DataFrame, records) -> DataFrame:
        missing = [r for r in records if r not in events.columns]
        return self.enricher.enrich(events, only=missing).select(*EVENT_KEY, "ts_start", *records)

    def event_table(self) -> DataFrame:
        """Rows of the keyed event table: latest arrival per (user, ts, bid id)."""
        latest = self.enricher.enrich(latest_per_key(self.valid(extra=ARRIVAL), EVENT_KEY, ARRIVAL_ORDER))
        rest = [c for c in EVENT_COLUMNS if c not in EVENT_KEY]
        structs = [c for c in latest.columns if c.startswith("ext_")]
        return latest.select(*EVENT_KEY, *rest, *structs)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the same chain, over the stored tables registered
# as views under their names.  Tests compare the Spark jobs with it.  Each
# constant is one SELECT, combined with ``with_stages``.
# ---------------------------------------------------------------------------

_INT = "CASE WHEN regexp_full_match(f[{i}], '-?[0-9]+') THEN try_cast(f[{i}] AS {t}) END"
_PRICE = r"CASE WHEN regexp_full_match(f[{i}], '[+-]?[0-9]+(\.[0-9]+)?') THEN try_cast(f[{i}] AS DECIMAL(18,4)) END"

PARSED_LINES_SQL = f"""
SELECT "partition", "offset", arrival_ts, value, reject_reason, bid_id, ts, ipinyou_id, user_agent, ip, region,
       city, ad_exchange, domain, url, anonymous_url, ad_slot_id, ad_slot_width, ad_slot_height,
       ad_slot_visibility, ad_slot_format, paying_price, creative_id, bidding_price, advertiser_id, user_tags,
       stream_id
FROM (
  SELECT *,
    CASE WHEN value IS NULL OR value = '' THEN 'empty'
         WHEN n < 22 THEN 'short'
         WHEN ts IS NULL THEN 'bad_time'
         WHEN region IS NULL OR city IS NULL OR ad_exchange IS NULL OR ad_slot_width IS NULL
           OR ad_slot_height IS NULL OR ad_slot_visibility IS NULL OR ad_slot_format IS NULL
           OR paying_price IS NULL OR bidding_price IS NULL OR advertiser_id IS NULL
           OR user_tags IS NULL OR stream_id IS NULL THEN 'bad_number' END AS reject_reason
  FROM (
    SELECT "partition", "offset", timezone('UTC', arrival_ts) AS arrival_ts, value, len(f) AS n,
      f[1] AS bid_id,
      CASE WHEN f[2] LIKE '201%' THEN
             CASE WHEN regexp_full_match(f[2], '[0-9]{{17}}') THEN try_strptime(f[2], '%Y%m%d%H%M%S%g') END
           WHEN regexp_full_match(f[2], '-?[0-9]+')
                AND try_cast(f[2] AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
             THEN make_timestamp(try_cast(f[2] AS BIGINT) * 1000) END AS ts,
      f[3] AS ipinyou_id, f[4] AS user_agent, f[5] AS ip,
      {_INT.format(i=6, t="INTEGER")} AS region, {_INT.format(i=7, t="INTEGER")} AS city,
      {_INT.format(i=8, t="TINYINT")} AS ad_exchange,
      f[9] AS domain, f[10] AS url, f[11] AS anonymous_url, f[12] AS ad_slot_id,
      {_INT.format(i=13, t="INTEGER")} AS ad_slot_width, {_INT.format(i=14, t="INTEGER")} AS ad_slot_height,
      {_INT.format(i=15, t="INTEGER")} AS ad_slot_visibility, {_INT.format(i=16, t="INTEGER")} AS ad_slot_format,
      {_PRICE.format(i=17)} AS paying_price, f[18] AS creative_id, {_PRICE.format(i=19)} AS bidding_price,
      {_INT.format(i=20, t="INTEGER")} AS advertiser_id, {_INT.format(i=21, t="BIGINT")} AS user_tags,
      {_INT.format(i=22, t="INTEGER")} AS stream_id
    FROM (SELECT *, string_split(value, chr(9)) AS f FROM bid_log_raw)
  )
)
"""

VALID_EVENTS_SQL = """
SELECT * EXCLUDE (value, reject_reason) FROM parsed_lines
WHERE reject_reason IS NULL AND ipinyou_id IS NOT NULL AND ipinyou_id <> '' AND ipinyou_id <> 'null'
  AND stream_id <> 0
"""

# Keyword split of the tag dictionary: trailing empty strings dropped.
TAG_KEYWORDS_SQL = ("CASE WHEN keyword_value IS NULL OR regexp_full_match(keyword_value, ',+') THEN []::VARCHAR[] "
                    "ELSE string_split(regexp_replace(keyword_value, ',+$', ''), ',') END")

LATEST_CITIES_SQL = "SELECT * FROM dict_cities QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1"
LATEST_STATES_SQL = "SELECT * FROM dict_states QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1"
LATEST_LOG_TYPES_SQL = ("SELECT * FROM dict_log_types "
                        "QUALIFY row_number() OVER (PARTITION BY stream_id ORDER BY line_no DESC) = 1")
LATEST_EXCHANGES_SQL = ("SELECT * FROM dict_ad_exchanges "
                        "QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1")
LATEST_TAGS_SQL = (f"SELECT id, {TAG_KEYWORDS_SQL} AS keywords FROM dict_user_tags "
                   "QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1")

# Valid events with the dictionary fields the reports read, flattened.
ENRICHED_FLAT_SQL = """
SELECT v.*,
  coalesce(c.id, 0) AS city_id, CASE WHEN c.id IS NULL THEN '' ELSE c.city END AS city_name,
  CASE WHEN c.id IS NULL THEN 0.0 ELSE CAST(c.latitude AS DOUBLE) END AS lat,
  CASE WHEN c.id IS NULL THEN 0.0 ELSE CAST(c.longitude AS DOUBLE) END AS lon,
  coalesce(s.id, 0) AS state_id,
  coalesce(l.stream_id, 0) AS log_type_id, CASE WHEN l.stream_id IS NULL THEN '' ELSE l.type END AS log_type_name,
  coalesce(x.id, 0)::TINYINT AS exchange_id, CASE WHEN x.id IS NULL THEN '' ELSE x.name END AS exchange_name,
  CASE WHEN t.id IS NULL THEN []::VARCHAR[] ELSE t.keywords END AS keywords,
  c.id IS NULL AS city_miss, s.id IS NULL AS state_miss, l.stream_id IS NULL AS log_type_miss,
  x.id IS NULL AS ad_exchange_miss, t.id IS NULL AS user_tags_miss
FROM valid_events v
LEFT JOIN latest_cities c ON v.city = c.id
LEFT JOIN latest_states s ON (CASE WHEN c.id IS NULL THEN 0 ELSE c.state_id END) = s.id
LEFT JOIN latest_log_types l ON v.stream_id = l.stream_id
LEFT JOIN latest_exchanges x ON v.ad_exchange = x.id
LEFT JOIN latest_tags t ON v.user_tags = t.id
"""

DAILY_DOCUMENTS_FLAT_SQL = """
SELECT * REPLACE (CAST(paying_price AS DOUBLE) AS paying_price, CAST(bidding_price AS DOUBLE) AS bidding_price),
       CAST(ts AS DATE) AS event_date
FROM enriched_flat
QUALIFY row_number() OVER (PARTITION BY CAST(ts AS DATE), bid_id
                           ORDER BY arrival_ts DESC, "partition" DESC, "offset" DESC) = 1
"""

STAGES_SQL = [
    ("parsed_lines", PARSED_LINES_SQL),
    ("valid_events", VALID_EVENTS_SQL),
    ("latest_cities", LATEST_CITIES_SQL),
    ("latest_states", LATEST_STATES_SQL),
    ("latest_log_types", LATEST_LOG_TYPES_SQL),
    ("latest_exchanges", LATEST_EXCHANGES_SQL),
    ("latest_tags", LATEST_TAGS_SQL),
    ("enriched_flat", ENRICHED_FLAT_SQL),
    ("daily_documents", DAILY_DOCUMENTS_FLAT_SQL),
]


def with_stages(select_sql: str, extra: list[tuple[str, str]] | None = None) -> str:
    """``select_sql`` preceded by the chain's stages (and ``extra`` named
    SELECTs after them) as common table expressions."""
    ctes = ",\n".join(f"{name} AS ({sql})" for name, sql in [*STAGES_SQL, *(extra or [])])
    return f"WITH {ctes}\n{select_sql}"
