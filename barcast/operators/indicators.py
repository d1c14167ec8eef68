"""Technical indicators over each series, counted in rows (bars), never in calendar days.

Every function takes bars with ``symbol``, ``ingest_seq`` and ``date`` and returns them
with new columns. ``order="date"`` walks each series by date with the NULL date last
(the clean-bar order); ``order="arrival"`` walks it by ``ingest_seq``. Rows are
numbered and processed in bounded blocks (see ``barcast.operators.sequence``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.functions import ieee_divide, row_mean
from barcast.operators.sequence import DEFAULT_BLOCK_ROWS, blocked_ema, number_rows, windowed_over_blocks
from barcast.schema import EMA_SPANS, OHLC, SEQ_SHIFT, SMA_WINDOWS, TARGET_HORIZON

POS = "_pos"
# Bucket for NULL dates: after every real year, so the NULL-date row is last.
_NULL_DATE_BUCKET = 1_000_000


def date_bucket(column: str = "date") -> Column:
    """The year of a date, and a later one for the NULL date."""
    return F.coalesce(F.year(column), F.lit(_NULL_DATE_BUCKET)).cast("long")


def _order(order: str, tie: list[Column]) -> tuple[list[Column], Column]:
    if order == "date":
        cols = [F.col("date").asc_nulls_last(), *tie]
        bucket = date_bucket()
    elif order == "date_desc":
        cols = [F.col("date").desc_nulls_last(), *tie]
        bucket = F.coalesce(-F.year("date"), F.lit(_NULL_DATE_BUCKET)).cast("long")
    elif order == "arrival":
        cols = [F.col("ingest_seq").asc()]
        bucket = F.shiftright(F.col("ingest_seq"), SEQ_SHIFT)
    else:
        raise ValueError(f"unknown order {order!r}")
    return cols, bucket


def numbered(df: DataFrame, order: str = "date", keys: Sequence[str] = ("symbol",), counted: DataFrame | None = None) -> DataFrame:
    """Add the 1-based position of every row within ``keys`` (the symbol), as ``_pos``.

    Orders: ``date`` (ascending, NULL last), ``date_desc`` (newest first, NULL last)
    and ``arrival`` (by ``ingest_seq``); date ties keep arrival order.
    ``counted`` is a cheaper frame with as many rows in each series and year (see ``number_rows``).
    """
    tie = [F.col("ingest_seq").asc()] if "ingest_seq" in df.columns else []
    cols, bucket = _order(order, tie)
    return number_rows(df, list(keys), cols, bucket, POS, counted)


def sma_columns(w: Window, column: str = "close", windows: Sequence[int] = SMA_WINDOWS) -> dict[str, Column]:
    """Mean of the last n values; NULL unless all n rows exist and are non-null."""
    out = {}
    for n in windows:
        frame = w.rowsBetween(1 - n, 0)
        out[f"sma_{n}"] = F.when(F.count(column).over(frame) == n, F.avg(column).over(frame))
    return out


def shift_exprs(w: Window, back: dict[str, tuple[str, int]], ahead: dict[str, tuple[str, int]]) -> dict[str, Column]:
    out = {name: F.lag(c, k).over(w) for name, (c, k) in back.items()}
    out.update({name: F.lead(c, k).over(w) for name, (c, k) in ahead.items()})
    return out


def _reach(windows: Sequence[int]) -> int:
    return max(windows) - 1 if windows else 0


def sma(df: DataFrame, column: str = "close", windows: Sequence[int] = SMA_WINDOWS,
        order: str = "date", block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Simple moving averages ``sma_n`` of ``column`` over the last n rows."""
    rows = numbered(df, order)
    out = windowed_over_blocks(rows, "symbol", POS, lambda w: sma_columns(w, column, windows),
                               before=_reach(windows), after=0, block_rows=block_rows)
    return out.drop("_block", POS)


def ema(df: DataFrame, column: str = "close", spans: Sequence[int] = EMA_SPANS,
        order: str = "date", block_rows: int = DEFAULT_BLOCK_ROWS, **scan_options) -> DataFrame:
    """Exponential moving averages ``ema_n`` (a = 2/(n+1)), defined by their recurrence.

    NULL before the first non-null value and equal to it there; a NULL value repeats the
    previous average; a gap of g rows weighs the old average by (1-a)**g. No warm-up.
    ``scan_options`` (``prefix_fanout``, ``prefix_levels``) tune how block maps are
    combined; results do not depend on them.
    """
    rows = numbered(df, order)
    return blocked_ema(rows, "symbol", POS, column, spans, block_rows, **scan_options).drop(POS)


def shift_columns(df: DataFrame, back: Sequence[str] = ("volume", "open"), back_periods: int = 1,
                  ahead: Sequence[str] = tuple(OHLC), ahead_periods: int = TARGET_HORIZON,
                  block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """``prev_<c>`` = value ``back_periods`` rows earlier, ``next<k>_<c>`` = ``ahead_periods`` later.

    NULL past the series edge or where the source value is NULL.
    """
    rows = numbered(df, "date")
    back_map = {f"prev_{c}": (c, back_periods) for c in back}
    ahead_map = {f"next{ahead_periods}_{c}": (c, ahead_periods) for c in ahead}
    out = windowed_over_blocks(rows, "symbol", POS, lambda w: shift_exprs(w, back_map, ahead_map),
                               before=back_periods, after=ahead_periods, block_rows=block_rows)
    return out.drop("_block", POS)


def price_wrt_vol_column(volume: Column, prev_volume: Column, close: Column, prev_open: Column) -> Column:
    """(volume - previous volume) / (close - previous open), IEEE division."""
    return ieee_divide(volume - prev_volume, close - prev_open)


def price_wrt_vol(df: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Volume change over the gap between close and the previous bar's open."""
    shifted = shift_columns(df, ("volume", "open"), 1, (), TARGET_HORIZON, block_rows)
    return shifted.withColumn(
        "price_wrt_vol",
        price_wrt_vol_column(F.col("volume"), F.col("prev_volume"), F.col("close"), F.col("prev_open")),
    ).drop("prev_volume", "prev_open")


def forward_target(df: DataFrame, horizon: int = TARGET_HORIZON, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """``target_n7d``: mean of the non-null open, high, low, close of the row ``horizon`` ahead.

    One bar's mean, not a mean over ``horizon`` bars. NULL on the last ``horizon`` rows.
    """
    rows = numbered(df, "date")
    out = windowed_over_blocks(
        rows, "symbol", POS,
        lambda w: {"target_n7d": F.lead(row_mean(*OHLC), horizon).over(w)},
        before=0, after=horizon, block_rows=block_rows,
    )
    return out.drop("_block", POS)
