"""Index of the reference SQL kept beside each job, by query name."""

from __future__ import annotations

from . import activity, attendance, audiences, bidding, campaigns, ingest, reports, search_index, sessions, streams, tables, traffic, upkeep


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL over the stored tables registered as views."""
    return {
        "dedupe_replayed_records": ingest.DEDUPE_REPLAYED_RECORDS_SQL,
        "parse_bid_log": ingest.PARSE_BID_LOG_SQL,
        "parse_rejects_by_reason": ingest.PARSE_REJECTS_BY_REASON_SQL,
        "normalize_event_time": ingest.NORMALIZE_EVENT_TIME_SQL,
        "filter_valid_events": ingest.FILTER_VALID_EVENTS_SQL,
        "distinct_event_dates": ingest.DISTINCT_EVENT_DATES_SQL,
        "enrichment_miss_rates": ingest.ENRICHMENT_MISS_RATES_SQL,
        "stage_row_counts": ingest.STAGE_ROW_COUNTS_SQL,
        "arrival_lag_profile": ingest.ARRIVAL_LAG_PROFILE_SQL,
        "load_tag_dictionary": ingest.LOAD_TAG_DICTIONARY_SQL,
        "load_city_dictionary": ingest.LOAD_CITY_DICTIONARY_SQL,
        "load_state_dictionary": ingest.LOAD_STATE_DICTIONARY_SQL,
        "load_log_type_dictionary": ingest.LOAD_LOG_TYPE_DICTIONARY_SQL,
        "load_exchange_dictionary": ingest.LOAD_EXCHANGE_DICTIONARY_SQL,
        "dict_last_wins": ingest.DICT_LAST_WINS_SQL,
        "city_search_radius": ingest.CITY_SEARCH_RADIUS_SQL,
        "price_stats_by_log_type": reports.PRICE_STATS_BY_LOG_TYPE_SQL,
        "prices_over_time": reports.PRICES_OVER_TIME_SQL,
        "log_types_over_time": reports.LOG_TYPES_OVER_TIME_SQL,
        "advertiser_daily_spend": reports.ADVERTISER_DAILY_SPEND_SQL,
        "exchange_bid_margin": reports.EXCHANGE_BID_MARGIN_SQL,
        "ad_slot_size_mix": reports.AD_SLOT_SIZE_MIX_SQL,
        "keyword_trend_by_day": reports.KEYWORD_TREND_BY_DAY_SQL,
        "keyword_spend_by_day": reports.KEYWORD_SPEND_BY_DAY_SQL,
        "top_keywords_by_city": reports.TOP_KEYWORDS_BY_CITY_SQL,
        "heavy_users": activity.HEAVY_USERS_SQL,
        "user_daily_activity": activity.USER_DAILY_ACTIVITY_SQL,
        "duplicate_bid_ids": activity.DUPLICATE_BID_IDS_SQL,
        "approx_top_domains": activity.APPROX_TOP_DOMAINS_SQL,
        "approx_users_per_city_day": activity.APPROX_USERS_PER_CITY_DAY_SQL,
        "city_date_tag_ids": activity.CITY_DATE_TAG_IDS_SQL,
        "late_events_beyond_watermark": activity.LATE_EVENTS_BEYOND_WATERMARK_SQL,
        "sessionize": sessions.SESSIONIZE_SQL,
        "closed_sessions": sessions.CLOSED_SESSIONS_SQL,
        "session_length_histogram": sessions.SESSION_LENGTH_HISTOGRAM_SQL,
        "session_keyword_counts": sessions.SESSION_KEYWORD_COUNTS_SQL,
        "session_log_type_counts": sessions.SESSION_LOG_TYPE_COUNTS_SQL,
        "session_first_touch": sessions.SESSION_FIRST_TOUCH_SQL,
        "session_summary_by_city": sessions.SESSION_SUMMARY_BY_CITY_SQL,
        "live_session_count": sessions.LIVE_SESSION_COUNT_SQL,
        "city_date_keywords": attendance.CITY_DATE_KEYWORDS_SQL,
        "flatten_place_events": attendance.FLATTEN_PLACE_EVENTS_SQL,
        "keyword_places": attendance.KEYWORD_PLACES_SQL,
        "keyword_attendance": attendance.KEYWORD_ATTENDANCE_SQL,
        "recommend_local_events": attendance.RECOMMEND_LOCAL_EVENTS_SQL,
        "geo_grid_counts": reports.GEO_GRID_COUNTS_SQL,
        "user_timeline": tables.USER_TIMELINE_SQL,
        "campaign_performance": campaigns.CAMPAIGN_PERFORMANCE_SQL,
        "conversion_attribution": campaigns.CONVERSION_ATTRIBUTION_SQL,
        "erase_users": upkeep.ERASE_USERS_SQL,
        "invalid_traffic_refunds": traffic.INVALID_TRAFFIC_REFUNDS_SQL,
        "search_index_load": search_index.SEARCH_INDEX_LOAD_SQL,
        "bid_strategy_replay": bidding.BID_STRATEGY_REPLAY_SQL,
        "lookalike_audience": audiences.LOOKALIKE_AUDIENCE_SQL,
        "retarget_abandoned_clicks": streams.RETARGET_ABANDONED_CLICKS_SQL,
        "source_raw_stream": streams.SOURCE_RAW_STREAM_SQL,
        "budget_alerts": streams.BUDGET_ALERTS_SQL,
        "windowed_price_stream": streams.WINDOWED_PRICE_STREAM_SQL,
        "sliding_log_type_counts": streams.SLIDING_LOG_TYPE_COUNTS_SQL,
        "session_lifecycle": streams.SESSION_LIFECYCLE_SQL,
    }
