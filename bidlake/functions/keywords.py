"""Keyword-list handling for the user-tag dictionary."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_keywords(value: Column) -> Column:
    """Split a comma-separated keyword list the way the tag files are read.

    Trailing empty strings are removed and nothing else changes (no trim, no
    case change, no de-duplication): ``'a,,b,,'`` gives ``['a', '', 'b']``,
    ``','`` gives ``[]``, ``''`` gives ``['']`` and NULL gives ``[]``.
    """
    empty = F.array().cast("array<string>")
    stripped = F.regexp_replace(value, ",+\\z", "")
    return (F.when(value.isNull(), empty)
            .when(value.rlike("^,+\\z"), empty)
            .otherwise(F.split(stripped, ",", -1)))


def usable_keyword(k: Column) -> Column:
    """A keyword worth searching for: ``*``, or over 2 characters and no digit."""
    return (k == F.lit("*")) | ((F.length(k) > 2) & ~k.rlike("[0-9]"))
