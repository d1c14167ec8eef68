"""The joined layer: clean bars paired with the published technical rows.

Only series that have published rows are joined; the others are reported. The bars
side is deduplicated by first arrival and the published side is reduced to one row
per (symbol, date) (smallest ``ingest_seq``), so the left join is one-to-one. Clashing
columns are suffixed; the bars' own prices and both arrival stamps are dropped, and
the published prices are kept as ``*_b`` without coalescing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from barcast.operators.dedup import dedup_bars
from barcast.operators.joins import drop_shadowed, join_features, series_with_features, series_without_features
from barcast.schema import BAR_COLUMNS, JOINED_COLUMNS


def joined_dataset(bars: DataFrame, archive: DataFrame) -> DataFrame:
    """Clean bars of series with published rows, left-joined to those rows by date."""
    clean = dedup_bars(series_with_features(bars.select(*BAR_COLUMNS), archive))
    published = dedup_bars(archive)
    joined = join_features(clean, published)
    pruned = drop_shadowed(joined, published.columns).drop("ingest_seq_b")
    return pruned.select(*JOINED_COLUMNS)


def skipped_series(bars: DataFrame, archive: DataFrame) -> DataFrame:
    """Series with landed bars but no published rows: skipped by the join."""
    return series_without_features(bars, archive)
