"""Indicators on small series with closed-form answers and the edge cases of each rule."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from barcast.functions import coerce_timestamp, ieee_divide, row_mean
from barcast.operators import indicators
from barcast.operators.dedup import dedup_bars
from barcast.plans.technical import technical_features, technical_features_as_ingested
from barcast.schema import BARS_SCHEMA, TECHNICAL_COLUMNS

START = dt.datetime(2024, 1, 1)


def ramp_rows(n=50, symbol="RAMP", weekdays_only=False, seq_base=0):
    rows, day = [], START
    for i in range(n):
        if weekdays_only:
            while day.weekday() >= 5:
                day += dt.timedelta(days=1)
        rows.append((symbol, seq_base + i, day, 100.0 + 2 * i, 106.0 + 2 * i, 97.0 + 2 * i,
                     103.0 + 2 * i, 103.0 + 2 * i, 1000.0 + 100 * i))
        day += dt.timedelta(days=1)
    return rows


def bars(spark, rows):
    return spark.createDataFrame(rows, BARS_SCHEMA)


def by_seq(df):
    return {r["ingest_seq"]: r for r in df.collect()}


@pytest.mark.parametrize("block_rows", [1 << 16, 31])
def test_linear_ramp(spark, block_rows):
    out = by_seq(technical_features(bars(spark, ramp_rows()), block_rows=block_rows))
    assert len(out) == 50
    for i, r in out.items():
        close = 103.0 + 2 * i
        for n in (7, 14, 21, 30):
            assert (r[f"sma_{n}"] is None) == (i < n - 1)
            if i >= n - 1:
                assert r[f"sma_{n}"] == pytest.approx(close - (n - 1), abs=1e-9)
            expected = close - (n - 1) * (1 - ((n - 1) / (n + 1)) ** i)
            assert r[f"ema_{n}"] == pytest.approx(expected, abs=1e-9)
        assert r["pivot"] == pytest.approx(102 + 2 * i)
        assert r["resistance1"] == pytest.approx(107 + 2 * i)
        assert r["support1"] == pytest.approx(98 + 2 * i)
        assert r["resistance2"] == pytest.approx(111 + 2 * i)
        assert r["support2"] == pytest.approx(93 + 2 * i)
        assert r["change"] == pytest.approx(9.0)
        assert (r["price_wrt_vol"] is None) == (i == 0)
        if i > 0:
            assert r["price_wrt_vol"] == pytest.approx(20.0)
        assert (r["target_n7d"] is None) == (i > 42)
        if i <= 42:
            assert r["target_n7d"] == pytest.approx(115.5 + 2 * i)


def test_calendar_gaps_are_ignored(spark):
    a = by_seq(technical_features(bars(spark, ramp_rows())))
    b = by_seq(technical_features(bars(spark, ramp_rows(weekdays_only=True))))
    for i in a:
        for c in TECHNICAL_COLUMNS[3:]:
            assert a[i][c] == b[i][c] or (a[i][c] is not None and a[i][c] == pytest.approx(b[i][c]))


def test_series_do_not_affect_each_other(spark):
    alone = by_seq(technical_features(bars(spark, ramp_rows())))
    other = [(s, q + 1000, d, o * 3, h * 3, lo * 3, c * 3, a, v) for (s, q, d, o, h, lo, c, a, v) in ramp_rows(symbol="OTHER")]
    mixed = technical_features(bars(spark, ramp_rows() + other)).where(F.col("symbol") == "RAMP")
    assert by_seq(mixed) == alone


def test_dedup_keeps_first_arrival(spark):
    # (day, close) in arrival order: (1,10) (2,20) (1,12) (2,22) (3,30)
    days = [1, 2, 1, 2, 3]
    closes = [10.0, 20.0, 12.0, 22.0, 30.0]
    rows = [("A", i, dt.datetime(2024, 1, d), c, c, c, c, c, 1.0) for i, (d, c) in enumerate(zip(days, closes))]
    rows.append(("A", 9, None, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0))
    rows.append(("A", 10, None, 2.0, 2.0, 2.0, 2.0, 2.0, 1.0))
    out = dedup_bars(bars(spark, rows)).orderBy(F.col("date").asc_nulls_last()).collect()
    assert [r["close"] for r in out] == [10.0, 20.0, 30.0, 1.0]
    again = dedup_bars(dedup_bars(bars(spark, rows)))
    assert again.count() == 4


def test_arrival_order_averages(spark):
    days = [1, 2, 1, 2, 3]
    closes = [10.0, 20.0, 12.0, 22.0, 30.0]
    rows = [("A", i, dt.datetime(2024, 1, d), c, c, c, c, c, 1.0) for i, (d, c) in enumerate(zip(days, closes))]
    clean = indicators.sma(dedup_bars(bars(spark, rows)), windows=(2,)).orderBy("date").collect()
    assert [r["sma_2"] for r in clean] == [None, 15.0, 25.0]
    as_ingested = technical_features_as_ingested(bars(spark, rows)).orderBy("date")
    # Over arrival order with duplicates, sma_7 needs seven rows; check the 2-row case directly.
    arrival = indicators.sma(bars(spark, rows), windows=(2,), order="arrival")
    kept = arrival.join(dedup_bars(bars(spark, rows)).select("ingest_seq"), "ingest_seq").orderBy("date")
    assert [r["sma_2"] for r in kept.collect()] == [None, 15.0, 26.0]
    assert as_ingested.count() == 3


def test_ema_over_a_gap(spark):
    closes = [None, 10.0, None, 20.0]
    rows = [("A", i, dt.datetime(2024, 1, i + 1), c, c, c, c, c, 1.0) for i, c in enumerate(closes)]
    out = indicators.ema(bars(spark, rows), spans=(7,)).orderBy("date").collect()
    got = [r["ema_7"] for r in out]
    assert got[0] is None and got[1] == 10.0 and got[2] == 10.0
    assert got[3] == pytest.approx(13.076923, abs=1e-6)


@pytest.mark.parametrize("block_rows", [1 << 16, 3])
def test_ema_blocks_match_sequential(spark, block_rows):
    closes = [None, None, 5.0, None, 7.0, 8.0, None, None, None, 3.0, 4.0, None, 9.0]
    rows = [("A", i, dt.datetime(2024, 1, i + 1), c, c, c, c, c, 1.0) for i, c in enumerate(closes)]
    out = indicators.ema(bars(spark, rows), spans=(7, 30), block_rows=block_rows).orderBy("date").collect()
    for span in (7, 30):
        a = 2 / (span + 1)
        y, last, expect = None, None, []
        for i, x in enumerate(closes):
            if x is not None:
                if y is None:
                    y = x
                else:
                    r = (1 - a) ** (i - last)
                    y = (r * y + a * x) / (r + a)
                last = i
            expect.append(y)
        got = [r[f"ema_{span}"] for r in out]
        for g, e in zip(got, expect):
            assert (g is None and e is None) or g == pytest.approx(e, rel=1e-12)


def test_sma_over_a_gap(spark):
    closes = [10.0, 20.0, None, 40.0, 50.0]
    rows = [("A", i, dt.datetime(2024, 1, i + 1), c, c, c, c, c, 1.0) for i, c in enumerate(closes)]
    out = indicators.sma(bars(spark, rows), windows=(2,)).orderBy("date").collect()
    assert [r["sma_2"] for r in out] == [None, 15.0, None, None, 45.0]


def test_null_date_row_is_last(spark):
    rows = ramp_rows(10)
    rows.append(("RAMP", 99, None, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0))
    out = indicators.shift_columns(bars(spark, rows)).where(F.col("date").isNull()).collect()
    assert out[0]["prev_open"] == 100.0 + 2 * 9


def test_ieee_divide_and_row_mean(spark):
    df = spark.createDataFrame(
        [(5.0, 0.0), (-5.0, 0.0), (0.0, 0.0), (5.0, None), (6.0, 3.0)], "n double, d double"
    )
    got = [r[0] for r in df.select(ieee_divide("n", "d")).collect()]
    assert got[0] == math.inf and got[1] == -math.inf and got[2] is None and got[3] is None and got[4] == 2.0
    m = spark.createDataFrame([(10.0, None, 8.0, 12.0), (None, None, None, None)], "a double, b double, c double, d double")
    assert [r[0] for r in m.select(row_mean("a", "b", "c", "d")).collect()] == [10.0, None]


def test_coerce_timestamp_rejects_junk(spark):
    texts = ["2024-01-05", "2024-01-05 13:14:15", "2023-02-30", "0000-00-00 00:00:00", "N/A", "", None,
             " 2024-01-05", "2024-01-05 24:00:00", "2024-1-5", "2024-01-05T00:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(coerce_timestamp("t")).collect()]
    assert got[0] == dt.datetime(2024, 1, 5) and got[1] == dt.datetime(2024, 1, 5, 13, 14, 15)
    assert all(g is None for g in got[2:])
