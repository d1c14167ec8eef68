"""Training data rules and the per-series forests, on series built here."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from barcast.plans import training
from barcast.schema import DERIVED_COLUMNS, JOINED_COLUMNS, JOINED_SCHEMA


def joined_rows(symbol, n, label_shift=5.0, inf_at=None, start=dt.datetime(2023, 1, 2)):
    """A learnable series: every feature follows a ramp and the label is close + shift."""
    rows = []
    for i in range(n):
        close = 100.0 + i + (i % 7) * 0.5
        values = {c: close for c in JOINED_COLUMNS[2:]}
        values["volume_b"] = 1000.0 + 10 * i
        values["price_wrt_vol"] = math.inf if inf_at == i else float(i % 5)
        values["target_n7d"] = close + label_shift
        rows.append((symbol, start + dt.timedelta(days=i), *[values[c] for c in JOINED_COLUMNS[2:]]))
    return rows


def symbols(forests):
    return {r["symbol"] for r in forests.collect()}


def joined_df(spark, rows):
    return spark.createDataFrame(rows, JOINED_SCHEMA)


def test_prepare_drops_missing_keeps_infinity(spark):
    rows = joined_rows("A", 5, inf_at=1)
    gap = list(rows[2])
    gap[JOINED_COLUMNS.index("sma_7")] = None
    nan = list(rows[3])
    nan[JOINED_COLUMNS.index("ema_7")] = float("nan")
    prepared = training.prepare_training(joined_df(spark, [rows[0], rows[1], tuple(gap), tuple(nan), rows[4]]))
    got = prepared.orderBy("date").collect()
    assert [r["pos"] for r in got] == [1, 2, 3]
    assert got[1]["price_wrt_vol"] == math.inf


def test_status_and_exact_split(spark):
    rows = joined_rows("GOOD", 53) + joined_rows("SHORT", 1) + joined_rows("BAD", 20, inf_at=4)
    joined = joined_df(spark, rows + [("EMPTY", dt.datetime(2023, 1, 2), *([None] * (len(JOINED_COLUMNS) - 2)))])
    prepared = training.prepare_training(joined)
    status = {r["symbol"]: r for r in training.training_status(joined, prepared).collect()}
    assert status["GOOD"]["status"] == "ok" and status["GOOD"]["reason"] is None
    assert (status["GOOD"]["n_train"], status["GOOD"]["n_test"]) == (42, 11)
    assert status["SHORT"]["status"] == "failed" and status["SHORT"]["reason"]
    assert status["BAD"]["status"] == "failed"
    assert status["EMPTY"]["status"] == "failed" and status["EMPTY"]["n_test"] == 0
    split = training.split_train_test(prepared).where(F.col("symbol") == "GOOD")
    assert split.where(F.col("split") == "test").count() == 11
    again = training.split_train_test(prepared.repartition(5)).where(F.col("symbol") == "GOOD")
    assert sorted(split.where("split = 'test'").select("date").collect()) == \
        sorted(again.where("split = 'test'").select("date").collect())


def test_assemble_features_order(spark):
    joined = joined_df(spark, joined_rows("A", 3))
    row = training.assemble_features(training.prepare_training(joined)).orderBy("date").first()
    assert len(row["features"]) == 21
    assert row["label"] == row["features"][3] + 5.0
    assert DERIVED_COLUMNS[-1] == "target_n7d"


def test_changes_of_the_test_set_are_counted(spark):
    day = dt.datetime(2024, 1, 1)
    rows = lambda *splits: spark.createDataFrame([("A", day + dt.timedelta(k), s) for k, s in enumerate(splits)], "symbol string, date timestamp_ntz, split string")
    changes = training.split_changes(rows("test", "train", "test", "train"), rows("test", "test", "train", "train", "test"))
    assert sorted((r.date.day, r.split_before, r.split_after) for r in changes.collect()) == [
        (1, "test", "test"), (2, "train", "test"), (3, "test", "train"), (5, None, "test")]
    assert training.split_change_counts(changes).collect() == [("A", 1, 1, 2)]
