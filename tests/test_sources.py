"""Round trips through the stored layers, the CSV export, snapshot files and streams."""

from __future__ import annotations

import datetime as dt
import os
import sqlite3
import tempfile
import time

import pandas as pd

from barcast.schema import BARS_SCHEMA
from barcast.session import new_work_dir
from barcast.sources import landing
from barcast.sources.layers import read_layer, replace_series, scan_series

D = [dt.datetime(2024, 1, d) for d in range(1, 6)]


def bar(symbol, seq, date, close=10.0):
    return (symbol, seq, date, close, close, close, close, close, 100.0)


def test_append_creates_and_never_merges(spark):
    path = new_work_dir(spark, "append-test")
    df = spark.createDataFrame([bar("A", 1, D[0]), bar("A", 2, D[0])], BARS_SCHEMA)
    landing.append_bars(df, path)
    landing.append_bars(df, path)
    assert landing.read_bars(spark, path).count() == 4


def test_replace_one_series_spares_the_rest(spark):
    path = new_work_dir(spark, "replace-test")
    replace_series(spark.createDataFrame([bar("A", 1, D[0]), bar("B", 2, D[0])], BARS_SCHEMA), path)
    replace_series(spark.createDataFrame([bar("A", 3, D[1], 11.0)], BARS_SCHEMA), path)
    rows = {r["symbol"]: r for r in read_layer(spark, path, BARS_SCHEMA).collect()}
    assert rows["A"]["ingest_seq"] == 3 and rows["B"]["ingest_seq"] == 2


def test_scan_series_prunes_partitions(spark):
    path = new_work_dir(spark, "scan-test")
    replace_series(spark.createDataFrame([bar("A", 1, D[0]), bar("B", 2, D[0]), bar("a", 3, D[0])], BARS_SCHEMA), path)
    scanned = scan_series(spark, path, BARS_SCHEMA, ["A"])
    assert [r["ingest_seq"] for r in scanned.collect()] == [1]
    plan = scanned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "symbol" in plan


def _files(path, sub):
    folder = os.path.join(path.replace("file:", ""), sub)
    return [os.path.join(folder, f) for f in os.listdir(folder)]


def _quote_file(folder, batch_id, ticker, dates, mtime):
    pdf = pd.DataFrame({
        "batch_id": pd.Series([batch_id] * len(dates), dtype="int64"),
        "line_no": pd.Series(range(len(dates)), dtype="int32"),
        "ticker": [ticker] * len(dates), "date": dates,
        **{c: [10.0 + i for i in range(len(dates))] for c in ["open", "high", "low", "close", "adj_close", "volume"]},
        "received_at": pd.Series([dt.datetime(2024, 2, 1)] * len(dates), dtype="datetime64[us]"),
    })
    path = os.path.join(folder, f"b{batch_id:05d}.parquet")
    pdf.to_parquet(path, index=False, coerce_timestamps="us")
    os.utime(path, (mtime, mtime))


def test_landing_completes_a_half_stored_batch(spark, odd):
    from barcast.sources.tables import Inputs

    i = Inputs(spark, odd)
    tables = i.quote_batches, i.fetch_manifest, i.watchlist
    expected = landing.land_bars(*tables)
    path = new_work_dir(spark, "half-landed")
    landing.append_bars(expected.where("ingest_seq % 2 = 0"), path)
    for _ in range(2):
        landing.land_new_batches(spark, path, *tables)
        stored = landing.read_bars(spark, path)
        assert stored.count() == expected.count()
        assert stored.exceptAll(expected).isEmpty()


def test_ingest_bars_from_csv_and_json_matches_parquet(spark, odd):
    """Delivered files in CSV or JSON land exactly like the same lines in Parquet."""
    from barcast.sources.tables import Inputs

    inputs = Inputs(spark, odd)
    expected = landing.land_bars(inputs.quote_batches, inputs.fetch_manifest, inputs.watchlist)
    for fmt in ("csv", "json"):
        path = new_work_dir(spark, f"delivered-{fmt}")
        writer = inputs.quote_batches.write.mode("overwrite").format(fmt)
        if fmt == "csv":
            writer = writer.option("header", True)
        writer.save(path)
        landed = landing.ingest_bars(spark, path, inputs.fetch_manifest, inputs.watchlist, fmt)
        assert landed.count() == expected.count()
        assert landed.exceptAll(expected).count() == 0
