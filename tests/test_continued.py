"""The kept technical layer, continued as bars arrive, against computing it from all bars."""

from __future__ import annotations

import datetime as dt
import random

from barcast.plans.technical import continue_technical, technical_features
from barcast.schema import BARS_SCHEMA, TECHNICAL_SCHEMA
from barcast.session import new_work_dir
from barcast.sources.layers import read_layer
from tests.compare import assert_frames_match

START = dt.datetime(2021, 1, 1)


def bars(spark, arrivals, seed=0):
    """Bars of (symbol, ingest_seq, day) with random prices, some of them missing."""
    draw = random.Random(seed)

    def price():
        return None if draw.random() < 0.1 else round(draw.uniform(50, 150), 2)

    return [(s, seq, None if day is None else START + dt.timedelta(day), *[price() for _ in range(6)]) for s, seq, day in arrivals]


def check(spark, deliveries, block_rows=64):
    path = new_work_dir(spark, "continued-test")
    landed = []
    for rows in deliveries:
        landed += rows
        continue_technical(spark, path, spark.createDataFrame(rows, BARS_SCHEMA), block_rows)
        expected = technical_features(spark.createDataFrame(landed, BARS_SCHEMA)).toPandas()
        assert_frames_match(read_layer(spark, path, TECHNICAL_SCHEMA).toPandas(), expected)
    return path


def test_new_days_backfills_and_repeats_equal_a_full_run(spark):
    first = bars(spark, [("a", n, 3 * n) for n in range(200)] + [("b", 500 + n, 90 * n) for n in range(40)] + [("a", 999, None)])
    days = bars(spark, [("a", 1000 + n, 600 + n) for n in range(3)] + [("c", 1100, 5)], seed=1)
    again = bars(spark, [("a", 2000 + n, 3 * n) for n in range(200)] + [("b", 2500, 90 * 40)], seed=2)
    backfill = bars(spark, [("a", 3000, 301), ("b", 3001, 90 * 20 + 1), ("c", 3002, None)], seed=3)
    sooner = bars(spark, [("a", -1, 450)], seed=4)  # arrived before the stored copy, landed after it
    check(spark, [first, days, again, backfill, sooner, sooner])


def test_average_continues_behind_a_long_run_of_missing_closes(spark):
    rows = bars(spark, [("a", n, n) for n in range(500)])
    gap = [r[:6] + (None,) + r[7:] if 20 <= i < 480 else r for i, r in enumerate(rows)]
    check(spark, [gap[:450], gap[450:470], gap[470:]])


def test_a_new_day_leaves_earlier_years_alone(spark):
    rows = bars(spark, [("a", n, n) for n in range(900)])
    path = new_work_dir(spark, "continued-test")

    def files():
        read = spark.read.parquet(path).selectExpr("year", "_metadata.file_path as file").distinct().collect()
        return {(r.year, r.file) for r in read}

    continue_technical(spark, path, spark.createDataFrame(rows[:899], BARS_SCHEMA))
    before = files()
    continue_technical(spark, path, spark.createDataFrame(rows[899:], BARS_SCHEMA))
    assert {year for year, _ in before - files()} == {2023}


def test_files_are_shared_by_series_and_the_others_keep_their_rows(spark):
    rows = bars(spark, [(f"s{k}", 10 * k + n, n) for k in range(80) for n in range(3)])
    path = check(spark, [rows, bars(spark, [("s7", 5000, 3)], seed=1)])
    files = spark.read.parquet(path).selectExpr("_metadata.file_path as file").distinct()
    assert files.count() <= 32  # one for each group of series in the only year
