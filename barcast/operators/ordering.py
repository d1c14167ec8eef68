"""Chronological orderings exposed as positions.

A sorted DataFrame loses its order as soon as it is written or shuffled, so orderings
are returned as an explicit ``pos`` column (1-based within each series).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.operators.indicators import POS, numbered


def sort_chronological(df: DataFrame) -> DataFrame:
    """Add ``pos``: position within the symbol by ascending date, the NULL date last.

    Computed with the bucketed row numbering, so a long series is numbered in parallel.
    """
    return numbered(df, "date").withColumnRenamed(POS, "pos")


def latest_first(df: DataFrame, limit: int | None = None) -> DataFrame:
    """Add ``pos`` = 1 for the newest bar of each symbol, counting back in time.

    NULL dates come after every real date; equal dates keep arrival order. With a
    ``limit``, only the newest ``limit`` bars of each symbol are kept: Spark plans the
    rank filter as a per-partition group limit, so each task keeps only ``limit`` rows
    per symbol before the shuffle. Without one, every row is numbered in (symbol,
    year) buckets, so a long series is not numbered by a single task.
    """
    if limit is None:
        return numbered(df, "date_desc").withColumnRenamed(POS, "pos")
    w = Window.partitionBy("symbol").orderBy(F.col("date").desc_nulls_last(), F.col("ingest_seq").asc())
    return df.withColumn("pos", F.row_number().over(w).cast("long")).where(F.col("pos") <= limit)
