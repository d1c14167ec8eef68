"""Joins to the published layer, listings and reports on rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from barcast import jobs
from barcast.operators import joins, ordering
from barcast.plans.joined import joined_dataset
from barcast.schema import BARS_SCHEMA, DERIVED_COLUMNS, JOINED_COLUMNS, TECHNICAL_SCHEMA
from barcast.session import new_work_dir

D1, D2, D3 = (dt.datetime(2024, 1, d) for d in (1, 2, 3))


def bar(symbol, seq, date, close=10.0):
    return (symbol, seq, date, close, close, close, close, close, 100.0)


def published(symbol, seq, date, close=20.0):
    return (symbol, seq, date, close, close, close, close, close, 200.0, *([1.5] * len(DERIVED_COLUMNS)))


def test_unmatched_row_is_kept_with_nulls(spark):
    bars = spark.createDataFrame([bar("A", 1, D1), bar("A", 2, D2), bar("B", 3, D1)], BARS_SCHEMA)
    archive = spark.createDataFrame([published("A", 1, D1)], TECHNICAL_SCHEMA)
    out = joined_dataset(bars, archive)
    assert out.columns == JOINED_COLUMNS
    rows = {r["date"]: r for r in out.collect()}
    assert set(rows) == {D1, D2}
    assert rows[D1]["close_b"] == 20.0 and rows[D1]["pivot"] == 1.5
    assert all(rows[D2][c] is None for c in JOINED_COLUMNS[2:])
    missing = joins.series_without_features(bars, archive).collect()
    assert [r["symbol"] for r in missing] == ["B"]


def test_null_dates_match_each_other(spark):
    bars = spark.createDataFrame([bar("A", 1, None)], BARS_SCHEMA)
    archive = spark.createDataFrame([published("A", 7, None)], TECHNICAL_SCHEMA)
    out = joins.join_features(bars, archive).collect()
    assert len(out) == 1 and out[0]["ingest_seq_b"] == 7


def test_repeated_right_rows_repeat_the_left(spark):
    bars = spark.createDataFrame([bar("A", 1, D1)], BARS_SCHEMA)
    archive = spark.createDataFrame([published("A", 1, D1), published("A", 2, D1, 21.0)], TECHNICAL_SCHEMA)
    assert joins.join_features(bars, archive).count() == 2
    assert joined_dataset(bars, archive).first()["close_b"] == 20.0


def test_latest_first_and_chronological(spark):
    bars = spark.createDataFrame([bar("A", i, dt.datetime(2024, 1, 1 + i)) for i in range(8)]
                                 + [bar("A", 9, None)], BARS_SCHEMA)
    newest = ordering.latest_first(bars, 5).orderBy("pos").collect()
    assert [r["pos"] for r in newest] == [1, 2, 3, 4, 5]
    assert newest[0]["date"] == dt.datetime(2024, 1, 8)
    every = ordering.latest_first(bars).orderBy("pos").collect()
    assert every[-1]["date"] is None and len(every) == 9
    chrono = ordering.sort_chronological(bars).orderBy("pos").collect()
    assert chrono[0]["date"] == D1 and chrono[-1]["date"] is None


def test_remaining_columns_follow_the_stored_file(spark, sf0001):
    folder = new_work_dir(spark, "changed-archive")
    for name in ("quote_batches", "fetch_manifest", "watchlist"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    archive = spark.read.parquet(f"{sf0001}/technical_archive.parquet")
    archive.drop("change", "volume").withColumn("spread", F.lit(1.0)).write.parquet(f"{folder}/technical_archive.parquet")
    before, after = ([r["column_name"] for r in jobs.drop_shadowed(spark, f).orderBy("pos").collect()] for f in (sf0001, folder))
    assert set(before) - set(after) == {"change", "volume_b"} and set(after) - set(before) == {"spread", "volume"}
