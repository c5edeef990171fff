"""Strict text-to-value parsing for bid-log fields.

Spark's casts are lenient (``try_cast(' 1' as int)`` is 1), so every numeric
field is first checked against an exact pattern and only then cast with
``try_cast``, which turns range overflow into NULL.  A NULL result therefore
means "the field does not parse".

The builders return Spark SQL expression text over a field expression
(``get(_f, 5)``, or a column name), so a whole line's parse is declared with
a handful of calls and Spark parses the expressions on the JVM side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns a field must match in full before it is cast.  ``\z`` (not ``$``)
# anchors at the very end, so a trailing carriage return fails the match.
INTEGER_PATTERN = r"^-?[0-9]+\z"
PRICE_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
COMPACT_TIME_PATTERN = r"^[0-9]{17}\z"

# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z,
# the range a timestamp column can hold.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999

PRICE_TYPE = "decimal(18,4)"


def _lit(pattern: str) -> str:
    """A SQL string literal holding ``pattern`` (backslashes escaped)."""
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def strict_int_sql(field: str, type_name: str = "int") -> str:
    """Optional minus sign and ASCII digits, within the type's range."""
    return f"CASE WHEN {field} RLIKE {_lit(INTEGER_PATTERN)} THEN try_cast({field} AS {type_name}) END"


def strict_price_sql(field: str) -> str:
    """Digits with optional sign and fraction, rounded half-up to 4 places."""
    return f"CASE WHEN {field} RLIKE {_lit(PRICE_PATTERN)} THEN try_cast({field} AS {PRICE_TYPE}) END"


def event_time_sql(field: str) -> str:
    """Instant of a bid-log time field, or NULL when it does not parse.

    Text starting with ``201`` must be a compact UTC ``yyyyMMddHHmmssSSS``
    of exactly 17 digits and a real calendar date.  Any other text must be
    epoch milliseconds (optional minus sign, digits) inside 0001-9999; the
    bounds are checked before ``timestamp_millis``, which would raise.
    """
    compact = (f"CASE WHEN {field} RLIKE {_lit(COMPACT_TIME_PATTERN)} THEN try_to_timestamp("
               f"concat(substr({field}, 1, 14), '.', substr({field}, 15, 3), 'Z'), 'yyyyMMddHHmmss.SSSX') END")
    millis = strict_int_sql(field, "bigint")
    epoch = (f"timestamp_millis(CASE WHEN ({millis}) BETWEEN {MIN_EPOCH_MS} AND {MAX_EPOCH_MS} "
             f"THEN ({millis}) END)")
    return f"CASE WHEN startswith({field}, '201') THEN {compact} ELSE {epoch} END"


def strict_int(column: str, type_name: str = "int") -> Column:
    return F.expr(strict_int_sql(f"`{column}`", type_name))


def strict_price(column: str) -> Column:
    return F.expr(strict_price_sql(f"`{column}`"))


def event_time(column: str) -> Column:
    """:func:`event_time_sql` over a named column."""
    return F.expr(event_time_sql(f"`{column}`"))
