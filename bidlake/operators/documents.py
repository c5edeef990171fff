"""Search documents: the flat, query-friendly form of enriched events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .keyed import latest_per_key


def search_documents(enriched: DataFrame) -> DataFrame:
    """Prices as doubles, comma-joined keywords and the city's geo point.

    An unknown city has the default record, so it sits at (0, 0).
    """
    cols = []
    for c in enriched.columns:
        if c in ("paying_price", "bidding_price"):
            cols.append(F.col(c).cast("double").alias(c))
        else:
            cols.append(F.col(c))
    extra = []
    if "ext_user_tags" in enriched.columns:
        extra.append(F.array_join(F.col("ext_user_tags.keywords"), ",").alias("keywords"))
    if "ext_city" in enriched.columns:
        extra.append(F.struct(F.col("ext_city.latitude").cast("double").alias("lat"),
                              F.col("ext_city.longitude").cast("double").alias("lon")).alias("location"))
    return enriched.select(*cols, *extra)


def event_date(ts_col: str = "ts"):
    """UTC calendar date of an instant (the session time zone is UTC)."""
    return F.to_date(F.col(ts_col))


def latest_by_day(events: DataFrame, columns=None) -> DataFrame:
    """One event per ``(event_date, bid_id)``, the latest arrival winning.

    ``events`` must carry ``arrival_ts``, ``partition`` and ``offset``; they
    decide the winner and are dropped from the result.  ``columns`` limits the
    payload carried through the de-duplicating shuffle to what a report needs
    (the aggregate packs the payload, so Catalyst cannot prune it on its own).
    """
    key, order = ["event_date", "bid_id"], ["arrival_ts", "partition", "offset"]
    payload = [c for c in (events.columns if columns is None else dict.fromkeys(columns)) if c not in key + order]
    return latest_per_key(events.select(event_date().alias("event_date"), "bid_id", *order, *payload), key, order)
