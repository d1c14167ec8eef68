"""How often rows are shuffled, stored and read on their way through the larger plans."""

from __future__ import annotations

import datetime as dt
import re

from barcast.plans import technical
from barcast.schema import BARS_SCHEMA, TECHNICAL_SCHEMA
from barcast.sources.layers import read_layer, replace_series


def _bars(spark):
    return spark.createDataFrame([(s, d, dt.datetime(2024, 1, 1) + dt.timedelta(d), *[float(d + 1)] * 6) for s in "AB" for d in range(40)], BARS_SCHEMA)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_averages_join_their_rows_without_a_shuffle(spark):
    assert not re.search(r"hashpartitioning\(symbol#\d+, _pos#", _plan(technical.technical_features(_bars(spark))))


def test_averages_by_arrival_store_landed_rows_alone(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(technical, "cut_lineage", lambda df: stored.append(df.columns) or df)
    assert technical.technical_features_as_ingested(_bars(spark)).count() == 80
    assert len(stored) == 1


def test_series_are_replaced_from_where_they_lie(spark, tmp_path):
    layer = technical.technical_features(_bars(spark))
    for rows in (layer, layer.where("symbol = 'B'").withColumn("close", layer["close"] + 1)):
        replace_series(rows, f"{tmp_path}/layer", together=True)
    kept = read_layer(spark, f"{tmp_path}/layer", TECHNICAL_SCHEMA).groupBy("symbol").sum("close").collect()
    assert dict(kept) == {"A": 820.0, "B": 860.0}
