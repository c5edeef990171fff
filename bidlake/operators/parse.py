"""Parse raw bid-log lines into typed events and keep the valid ones.

A line is 22 tab-separated fields with no header or quoting; fields after
the 22nd are ignored.  The line is split once, every field is parsed once
with strict SQL expressions, and the first failing check becomes the line's
reject reason, so the accepted events and the rejects come from the same
scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import event_time_sql, strict_int_sql, strict_price_sql

# Field positions and types of a bid-log line, in order.
EVENT_FIELDS = [
    ("bid_id", "string"),
    ("ts", "timestamp"),
    ("ipinyou_id", "string"),
    ("user_agent", "string"),
    ("ip", "string"),
    ("region", "int"),
    ("city", "int"),
    ("ad_exchange", "tinyint"),
    ("domain", "string"),
    ("url", "string"),
    ("anonymous_url", "string"),
    ("ad_slot_id", "string"),
    ("ad_slot_width", "int"),
    ("ad_slot_height", "int"),
    ("ad_slot_visibility", "int"),
    ("ad_slot_format", "int"),
    ("paying_price", "decimal(18,4)"),
    ("creative_id", "string"),
    ("bidding_price", "decimal(18,4)"),
    ("advertiser_id", "int"),
    ("user_tags", "bigint"),
    ("stream_id", "int"),
]
EVENT_COLUMNS = [name for name, _ in EVENT_FIELDS]
FIELD_COUNT = len(EVENT_FIELDS)
NUMERIC_FIELDS = [name for name, t in EVENT_FIELDS if t not in ("string", "timestamp")]

# Reject reasons, in the order they are checked.
REASON_EMPTY = "empty"
REASON_SHORT = "short"
REASON_BAD_TIME = "bad_time"
REASON_BAD_NUMBER = "bad_number"
REJECT_REASONS = [REASON_EMPTY, REASON_SHORT, REASON_BAD_TIME, REASON_BAD_NUMBER]


def _typed_field_sql(pos: int, type_name: str) -> str:
    raw = f"get(_f, {pos})"
    if type_name == "string":
        return raw
    if type_name == "timestamp":
        return event_time_sql(raw)
    if type_name.startswith("decimal"):
        return strict_price_sql(raw)
    return strict_int_sql(raw, type_name)


def typed_fields_sql() -> str:
    """One struct of the 22 typed fields of the split line ``_f``."""
    parts = ", ".join(f"'{name}', {_typed_field_sql(i, t)}" for i, (name, t) in enumerate(EVENT_FIELDS))
    return f"named_struct({parts})"


def reject_reason_sql() -> str:
    """The first reason a parsed line fails, or NULL."""
    bad_number = " OR ".join(f"{name} IS NULL" for name in NUMERIC_FIELDS)
    return (f"CASE WHEN value IS NULL OR value = '' THEN '{REASON_EMPTY}' "
            f"WHEN _n < {FIELD_COUNT} THEN '{REASON_SHORT}' "
            f"WHEN ts IS NULL THEN '{REASON_BAD_TIME}' "
            f"WHEN {bad_number} THEN '{REASON_BAD_NUMBER}' END")


def parse_lines(raw: DataFrame, keep: tuple[str, ...] = ("partition", "offset", "arrival_ts")) -> DataFrame:
    """Typed fields plus ``reject_reason`` (NULL for a line that parses).

    ``keep`` are raw columns carried through unchanged (stream position and
    arrival time are needed downstream for latest-wins upserts).

    The line is split once and every field is parsed once.  Both steps sit
    in single-row generators (``inline`` of a one-element array): a filter
    on the reject reason cannot be pushed below a generator's output, so
    Catalyst does not inline the split and the parsing expressions into
    that filter, where each field reference would split the line again.
    """
    keep_cols = [F.col(c) for c in keep]
    split = raw.select(*keep_cols, F.col("value"),
                       F.expr("inline(array(named_struct('_f', split(value, '\\t', -1))))"))
    staged = split.select(*[F.col(c) for c in keep], F.col("value"), F.expr("size(_f) AS _n"),
                          F.expr(f"inline(array({typed_fields_sql()}))"))
    return staged.withColumn("reject_reason", F.expr(reject_reason_sql())).drop("_n")


def parsed_events(lines: DataFrame, extra: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Lines that parse, as ``extra`` columns then the 22 typed fields."""
    return (lines.where(F.col("reject_reason").isNull())
            .select(*extra, *EVENT_COLUMNS))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that fail, with their position, text and first failing reason."""
    return (lines.where(F.col("reject_reason").isNotNull())
            .select("partition", "offset", "value", F.col("reject_reason").alias("reason")))


def is_valid_event() -> Column:
    """A parsed event names a user and has a nonzero log type.

    Exact, case-sensitive and untrimmed: ``'NULL'`` and ``' '`` are users,
    negative log types are kept.
    """
    user = F.col("ipinyou_id")
    return user.isNotNull() & (user != "") & (user != "null") & (F.col("stream_id") != 0)


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Keep the parsed events that count: see :func:`is_valid_event`."""
    return events.where(is_valid_event())


def valid_events(raw: DataFrame, extra: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """Raw records -> valid typed events, repeats included."""
    keep = tuple(dict.fromkeys(("partition", "offset", "arrival_ts") + tuple(extra)))
    return filter_valid_events(parsed_events(parse_lines(raw, keep=keep), extra=extra))
