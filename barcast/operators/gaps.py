"""Trading days that series lack, as date ranges to fetch again.

There is no exchange calendar in the data, so the series vote: a date is a trading day when
at least half of the series that span it have a bar on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barcast.operators.indicators import date_bucket, shift_columns
from barcast.session import cut_lineage


def _running(days: DataFrame, column: str, total: str) -> DataFrame:
    """Add ``total``: the sum of ``column`` over all dates up to each one, year by year."""
    by_year = days.groupBy("_year").agg(F.sum(column).alias("_sum"))
    before = Window.orderBy("_year").rowsBetween(Window.unboundedPreceding, -1)  # a row for each year
    offsets = by_year.select("_year", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_year").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return days.join(offsets, "_year").withColumn(total, F.col("_offset") + F.sum(column).over(within)).drop("_offset")


def trading_days(present: DataFrame) -> DataFrame:
    """``date, trading, upto`` of every date in ``present`` (distinct ``symbol, date``).

    ``upto`` counts the trading days up to the date, itself included.
    """
    spans = present.groupBy("symbol").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    days = present.join(spans, "symbol").groupBy("date").agg(
        F.count("*").alias("_bars"), F.count_if(F.col("date") == F.col("_first")).alias("_starts"),
        F.count_if(F.col("date") == F.col("_last")).alias("_ends")).withColumn("_year", date_bucket())
    # Series that span a date: those begun by then, less those that ended before it.
    days = _running(_running(cut_lineage(days), "_starts", "_begun"), "_ends", "_ended")
    spanning = F.col("_begun") - F.col("_ended") + F.col("_ends")
    days = cut_lineage(days.withColumn("trading", (2 * F.col("_bars") >= spanning).cast("long")))
    return _running(days, "trading", "upto").select("date", F.col("trading") == 1, "upto").toDF("date", "trading", "upto")


def refetch_plan(bars: DataFrame, watchlist: DataFrame) -> DataFrame:
    """``symbol, first_missing, last_missing, missing_days``: one row for each gap of a series.

    A gap lies between two bars of a series that follow one another. A series on the active watchlist also
    lacks the trading days after its newest bar. Trading days are numbered, so a gap is the
    range of numbers between two bars, and no row is made for a missing day.
    """
    present = cut_lineage(bars.where("date is not null").select("symbol", "date").distinct())
    days = cut_lineage(trading_days(present))
    total = F.broadcast(days.agg(F.max("upto").alias("_total")))  # one row
    before = F.col("upto") - F.col("trading").cast("long")
    rows = shift_columns(present.join(days.select("date", "upto", before.alias("before")), "date"), (), 1, ("before",), 1)
    active = watchlist.where("active").select("symbol", F.lit(True).alias("_active")).distinct()
    rows = rows.join(active, "symbol", "left").join(total)
    end = F.coalesce("next1_before", F.when(F.col("_active"), F.col("_total")))
    gaps = rows.select("symbol", (F.col("upto") + 1).alias("_from"), end.alias("_to")).where("_to >= _from")
    numbers = days.where("trading")
    return (gaps.join(numbers.select(F.col("upto").alias("_from"), F.col("date").alias("first_missing")), "_from")
            .join(numbers.select(F.col("upto").alias("_to"), F.col("date").alias("last_missing")), "_to")
            .select("symbol", "first_missing", "last_missing", (F.col("_to") - F.col("_from") + 1).cast("long").alias("missing_days")))
