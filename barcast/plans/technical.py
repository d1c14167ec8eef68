"""The technical layer: sixteen derived columns for every clean bar of every series.

For each series ordered by date (NULL date last, gaps in the calendar ignored):

* ``sma_n``, n in 7, 14, 21, 30: mean close of the last n rows, NULL unless all n exist;
* ``ema_n``: exponential average of close, span n, by its recurrence;
* ``pivot`` and two support and resistance levels from the bar's own high, low, close;
* ``price_wrt_vol``: (volume - previous volume) / (close - previous open), IEEE division;
* ``change``: high - low;
* ``target_n7d``: mean of open, high, low, close of the bar seven rows ahead (the label).

The layer is built from a map-side-combined dedup and a row numbering in (symbol,
year) buckets, checkpointed once to the shared checkpoint folder; then one blocked
window pass computes every row-framed column, and the blocked EMA scan adds its averages.

A kept layer need not be computed anew when bars arrive: ``continue_technical`` goes on
from the averages stored with the last bars before the first new one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barcast.functions import bar_range, pivot_point, resistance1, resistance2, row_mean, support1, support2
from barcast.operators.dedup import dedup_bars
from barcast.operators.indicators import POS, date_bucket, numbered, price_wrt_vol_column, shift_exprs, sma_columns
from barcast.operators.sequence import DEFAULT_BLOCK_ROWS, blocked_ema, windowed_over_blocks
from barcast.session import cut_lineage
from barcast.schema import (
    BAR_COLUMNS,
    EMA_COLUMNS,
    EMA_SPANS,
    OHLC,
    SMA_COLUMNS,
    SMA_WINDOWS,
    TARGET_HORIZON,
    TECHNICAL_COLUMNS,
    TECHNICAL_SCHEMA,
)
from barcast.sources.landing import table_exists

# Columns of a kept layer: the technical ones, each bar's position in its series, the position
# of the last close known up to it, and the year and group of series that its files are kept by.
CONTINUED_SCHEMA = T.StructType([*TECHNICAL_SCHEMA.fields, *[T.StructField(c, T.LongType()) for c in ("position", "close_position", "year", "series_group")]])
SERIES_GROUPS = 32
REACH = max(*SMA_WINDOWS, TARGET_HORIZON + 1) - 1  # earlier bars that new ones depend on, or change


def _level_columns() -> dict:
    pivot = pivot_point()
    return {
        "pivot": pivot,
        "resistance1": resistance1(pivot),
        "support1": support1(pivot),
        "resistance2": resistance2(pivot),
        "support2": support2(pivot),
    }


def _date_ordered_columns(w: Window, with_averages: bool) -> dict:
    back = {"_prev_volume": ("volume", 1), "_prev_open": ("open", 1)}
    cols = shift_exprs(w, back, {})
    cols["_target"] = F.lead(row_mean(*OHLC), TARGET_HORIZON).over(w)
    if with_averages:
        cols.update(sma_columns(w, "close", SMA_WINDOWS))
    return cols


def _finish(df: DataFrame, *others: str) -> DataFrame:
    levels = _level_columns()
    return df.select(
        *BAR_COLUMNS,
        *SMA_COLUMNS,
        *EMA_COLUMNS,
        *[e.alias(n) for n, e in levels.items()],
        price_wrt_vol_column(F.col("volume"), F.col("_prev_volume"), F.col("close"), F.col("_prev_open")).alias(
            "price_wrt_vol"
        ),
        bar_range().alias("change"),
        F.col("_target").alias("target_n7d"),
        *others,
    )


def add_technical_columns(clean: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add the sixteen derived columns to clean bars (unique per symbol and date)."""
    rows = cut_lineage(numbered(clean, "date"))
    windowed = windowed_over_blocks(
        rows, "symbol", POS, lambda w: _date_ordered_columns(w, True),
        before=max(SMA_WINDOWS) - 1, after=TARGET_HORIZON, block_rows=block_rows,
    )
    with_ema = blocked_ema(windowed, "symbol", POS, "close", EMA_SPANS, block_rows, summary_source=rows)
    return _finish(with_ema).select(*TECHNICAL_COLUMNS)


def technical_features(bars: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Deduplicate landed bars (first arrival wins) and add the technical columns."""
    return add_technical_columns(dedup_bars(bars.select(*BAR_COLUMNS)), block_rows)


def technical_features_as_ingested(bars: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """The same columns in the original order of work.

    Moving averages run over every landed row of a series in arrival order (repeated
    dates and NULL-date rows included) and each kept row carries the value computed at
    its own position; rows are then reduced to the first arrival per date, and the
    remaining columns are computed by date. On a series delivered once, in date order,
    this equals ``technical_features``.
    """
    landed = cut_lineage(numbered(bars.select(*BAR_COLUMNS), "arrival"))
    averaged = windowed_over_blocks(
        landed, "symbol", POS, lambda w: sma_columns(w, "close", SMA_WINDOWS),
        before=max(SMA_WINDOWS) - 1, after=0, block_rows=block_rows,
    )
    averaged = blocked_ema(averaged, "symbol", POS, "close", EMA_SPANS, block_rows, summary_source=landed).drop(POS)
    clean = dedup_bars(averaged.select(*BAR_COLUMNS, *SMA_COLUMNS, *EMA_COLUMNS))
    rows = numbered(clean, "date", counted=landed.select("symbol", "date").distinct())
    windowed = windowed_over_blocks(
        rows, "symbol", POS, lambda w: _date_ordered_columns(w, False),
        before=1, after=TARGET_HORIZON, block_rows=block_rows,
    )
    return _finish(windowed).select(*TECHNICAL_COLUMNS)


def _series_group() -> Column:
    return F.pmod(F.xxhash64("symbol"), F.lit(SERIES_GROUPS)).cast("long")


def continue_technical(spark: SparkSession, path: str, bars: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> None:
    """Bring the technical layer kept at ``path`` up to date with newly landed ``bars``.

    Afterwards the layer holds what ``technical_features`` gives for all bars it ever got. Files are
    kept by year and group of series, so their number doesn't grow with that of the series. For each series with a
    bar that the layer lacks, only the years from the first such bar on are computed again, and the year before while
    it holds bars within reach of a moving average: a new day touches the newest year, a backfill everything behind it.
    The other series of a group are copied as they are. Exponential averages go on from the stored ones. Bars delivered
    again change nothing, unless they arrived before the stored copy and so win. A run that was stopped is repeated
    with the same bars.
    """
    stored = spark.createDataFrame([], CONTINUED_SCHEMA)
    if table_exists(spark, path):
        stored = spark.read.schema(CONTINUED_SCHEMA).parquet(path).select(*CONTINUED_SCHEMA.fieldNames())
    place = F.struct(F.col("date").isNull().alias("undated"), "date")  # the bar without a date is last
    fresh = dedup_bars(bars.select(*BAR_COLUMNS)).withColumn("year", date_bucket())
    known = stored.select("symbol", "year", F.col("date").alias("_date"), F.col("ingest_seq").alias("_seq"))
    same = (fresh["symbol"] == known["symbol"]) & (fresh["year"] == known["year"]) & fresh["date"].eqNullSafe(known["_date"])
    # A stored copy of the same arrival counts as new: the run that stored it may have stopped halfway.
    fresh = cut_lineage(fresh.join(known, same, "left").where("_seq is null or ingest_seq <= _seq").select(fresh["*"]))
    since = fresh.groupBy("symbol").agg(F.min(place).alias("_since"), F.min("year").alias("_since_year"))

    # Years to read: from the first new bar on, and as many before as hold the bars within reach.
    newer = Window.partitionBy("symbol").orderBy(F.desc("year")).rowsBetween(Window.unboundedPreceding, -1)
    first = stored.join(since.withColumnRenamed("_since_year", "year"), ["symbol", "year"]).where(place < F.col("_since"))
    first = first.groupBy("symbol", "year").agg(F.count("*").alias("_ahead"))
    earlier = F.when(F.col("year") < F.col("_since_year"), F.col("count")).when(F.col("year") == F.col("_since_year"), F.col("_ahead"))
    years = (stored.groupBy("symbol", "year").count().join(since, "symbol").join(first, ["symbol", "year"], "left")
             .withColumn("_between", F.coalesce(F.sum(earlier).over(newer), F.lit(0)))
             .where((F.col("year") >= F.col("_since_year")) | (F.col("_between") < REACH)).select("symbol", "year", "_since"))
    old = cut_lineage(stored.join(years, ["symbol", "year"]).withColumn("_before", place < F.col("_since")))

    settled = [*SMA_COLUMNS, *EMA_COLUMNS, "price_wrt_vol", "close_position"]
    before = old.where("_before").select(*BAR_COLUMNS, F.struct(*settled).alias("_kept"), "position")
    behind = dedup_bars(old.where("not _before").select(*BAR_COLUMNS).unionByName(fresh.select(*BAR_COLUMNS)))
    state = before.groupBy("symbol").agg((F.min("position") - 1).alias("_offset"), F.max_by("_kept", "position").alias("_state"))
    rows = numbered(before.drop("position").unionByName(behind, allowMissingColumns=True))
    rows = cut_lineage(rows.withColumn("_close", F.when(F.col("_kept").isNull(), F.col("close"))))
    start = state.select("symbol", (F.col("_state.close_position") - F.col("_offset")).alias("last_pos"), *[f"_state.{c}" for c in EMA_COLUMNS])
    windowed = windowed_over_blocks(
        rows, "symbol", POS, lambda w: _date_ordered_columns(w, True), before=max(SMA_WINDOWS) - 1, after=TARGET_HORIZON, block_rows=block_rows,
    )
    averaged = blocked_ema(windowed, "symbol", POS, "_close", EMA_SPANS, block_rows, EMA_COLUMNS, summary_source=rows,
                           start=start, last_name="_last")
    averaged = averaged.join(state.select("symbol", "_offset"), "symbol", "left").withColumn("_offset", F.coalesce("_offset", F.lit(0)))
    averaged = averaged.withColumn("position", F.col(POS) + F.col("_offset")).withColumn("close_position", F.col("_last") + F.col("_offset"))
    done = _finish(averaged, "position", "close_position", "_kept").withColumn("year", date_bucket())
    done = done.withColumns({c: F.when(F.col("_kept").isNull(), F.col(c)).otherwise(F.col(f"_kept.{c}")) for c in settled}).drop("_kept")
    done = cut_lineage(done.withColumn("series_group", _series_group()))
    # What else lies in the files to be replaced, stored before they are.
    touched = done.select("symbol", "series_group", "year").distinct()
    files = touched.select("series_group", "year").distinct()
    others = cut_lineage(stored.join(files, ["series_group", "year"], "left_semi").join(touched, ["symbol", "year"], "left_anti"))
    done.select(*others.columns).unionByName(others).hint("rebalance", "series_group", "year").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("series_group", "year").parquet(path)
