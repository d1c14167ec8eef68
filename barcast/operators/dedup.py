"""First-arrival deduplication of bars.

A fetch re-sends a trailing window of dates, so one (symbol, date) arrives many times,
sometimes with revised values. The first arrival (smallest ``ingest_seq``) wins and
later copies are dropped even when they differ. A NULL date is one key per symbol.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_bars(df: DataFrame, keys: tuple[str, ...] = ("symbol", "date"), order: str = "ingest_seq") -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order``, all columns unchanged.

    Written as a grouped ``min_by`` per column rather than a window: the aggregate is
    combined map-side, so a key delivered a great many times (a hot index re-fetched
    all day) is reduced before the shuffle and never lands whole in one task. Every
    buffer is a primitive, so Spark keeps it in its hash aggregate. It is idempotent.
    """
    others = [c for c in df.columns if c not in keys]
    aggs = [
        (F.min(order) if c == order else F.min_by(c, order)).alias(c)
        for c in others
    ]
    return df.groupBy(*keys).agg(*aggs).select(*df.columns)
