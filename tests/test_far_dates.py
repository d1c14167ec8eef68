"""Bars on valid but distant dates, and date text that only looks valid."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from barcast.functions.dates import coerce_timestamp
from barcast.operators.sequence import blocked_ema


@pytest.mark.parametrize("block_rows", [2, 3, 100])
def test_averages_keep_rows_on_far_dates(spark, block_rows):
    closes = [None, 10.0, None, 12.0, 11.0, None, None, 15.0]
    dates = ["1600-01-01 00:00:00"] + [f"2024-01-0{d} 00:00:00" for d in range(1, 7)] + ["9999-12-31 00:00:00"]
    rows = spark.createDataFrame([("a", k + 1, d, c) for k, (d, c) in enumerate(zip(dates, closes))],
                                 "symbol string, pos long, text string, close double")
    bars = rows.select("symbol", "pos", F.col("text").cast("timestamp_ntz").alias("date"), "close")
    got = blocked_ema(bars, "symbol", "pos", "close", [7], block_rows=block_rows).orderBy("pos").select(
        F.col("date").cast("string").alias("date"), "ema_7").collect()
    assert [r.date for r in got] == dates
    expected = pd.Series(closes, dtype=float).ewm(span=7, adjust=False).mean()
    assert [r.ema_7 for r in got][1:] == pytest.approx(expected.tolist()[1:], rel=1e-12)
    assert pd.isna(got[0].ema_7)


def test_trailing_line_end_is_not_a_date(spark):
    rows = spark.createDataFrame([("2024-01-05\n",), ("2024-01-05",)], "text string")
    assert [r[0] is None for r in rows.select(coerce_timestamp("text")).collect()] == [True, False]
