"""Bring stored documents back in line with the stored events after writes that failed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.documents import event_date, search_documents
from ..operators.keyed import latest_per_key
from ..sources.tables import POSITION_ORDER, KeyedTable, staged
from .tables import DOCUMENT_KEY, document_columns


def digest(columns: list[str]) -> Column:
    """32 bytes that stand for the values of ``columns``: equal for equal rows, where null equals null."""
    options = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return F.unhex(F.sha2(F.to_json(F.struct(*columns), options), 256))


def repair_daily_documents(events: KeyedTable, documents: KeyedTable) -> DataFrame:
    """Store the documents that are missing or outdated, and return one row for each.

    Columns: event_date, bid_id, problem (``missing`` or ``outdated``), and ipinyou_id
    and ts of the right document.  The event table is only read.  Right documents are
    added as a batch of their own, which no live batch or rewrite of the log replaces;
    as they come from later arrivals than the outdated ones, readers prefer them.  If
    all documents are right, nothing is written.
    """
    spark = events.spark
    current = events.read().drop("batch_id").withColumn("event_date", event_date())
    right = latest_per_key(search_documents(current), DOCUMENT_KEY, POSITION_ORDER, drop_order=False)
    stored = documents.read()
    compared = [c for c in document_columns(stored) if c not in DOCUMENT_KEY]
    # only digests of the stored documents are shuffled to the right ones
    held = stored.select(*DOCUMENT_KEY, digest(compared).alias("_held"))
    problem = F.when(F.col("_held").isNull(), "missing").when(digest(compared) != F.col("_held"), "outdated")
    wrong = staged(spark, right.join(held, DOCUMENT_KEY, "left").withColumn("problem", problem).drop("_held")
                   .where(F.col("problem").isNotNull()), "wrong-documents")
    if not wrong.isEmpty():
        last = documents.stored().agg(F.min(F.col("batch_id").cast("int"))).first()[0]
        documents.write_batch(wrong.drop("problem"), min(last if last is not None else 0, -1) - 1)
    return wrong.select(*DOCUMENT_KEY, "problem", "ipinyou_id", "ts")
