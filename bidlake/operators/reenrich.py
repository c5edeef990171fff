"""Bring stored records up to date with changed dictionaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .enrich import Enricher

# Records that come from a dictionary, and the flag that says whether one changed.
CHANGE_FLAGS = {"ext_city": "city_changed", "ext_state": "state_changed", "ext_log_type": "log_type_changed",
                "ext_ad_exchange": "ad_exchange_changed", "ext_user_tags": "user_tags_changed"}


def any_changed() -> Column:
    """True where at least one record of :func:`reenriched` differs from the stored one."""
    return F.greatest(*CHANGE_FLAGS.values())


def reenriched(stored: DataFrame, enricher: Enricher) -> DataFrame:
    """``stored`` with the records that the current dictionaries give, and the change flags.

    A record counts as changed if any field differs; null equals null.
    """
    old = stored.withColumnsRenamed({c: f"_old_{c}" for c in CHANGE_FLAGS})
    new = enricher.enrich(old, only=list(CHANGE_FLAGS))
    flags = [(~F.col(c).eqNullSafe(F.col(f"_old_{c}"))).alias(flag) for c, flag in CHANGE_FLAGS.items()]
    return new.select(*stored.columns, *flags)
