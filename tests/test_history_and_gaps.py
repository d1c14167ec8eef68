"""Versions of bars and gaps of series, on rows built here."""

from __future__ import annotations

import datetime as dt

from barcast.operators.dedup import dedup_bars
from barcast.operators.gaps import refetch_plan
from barcast.operators.history import bar_versions, bars_as_of
from barcast.schema import BARS_SCHEMA, SEQ_SHIFT, WATCHLIST_SCHEMA

START = dt.datetime(2024, 12, 25)


def bar(symbol, batch, day, close=1.0):
    date = None if day is None else START + dt.timedelta(day)
    return (symbol, batch << SEQ_SHIFT, date, 1.0, 1.0, None, close, 1.0, 1.0)


def test_versions_keep_corrections_and_give_back_earlier_states(spark):
    # Batches 300 and 600 lie in other stretches than the first ones.
    closes = [(1, 5.0), (2, 5.0), (3, None), (4, None), (300, None), (301, 5.0), (600, 5.0), (601, 6.0)]
    rows = [bar("a", b, 0, c) for b, c in closes] + [bar("a", 2, 1, 7.0), bar("a", 1, None), bar("b", 9, 0)]
    bars = spark.createDataFrame(rows, BARS_SCHEMA)
    versions = bar_versions(bars)
    found = [(r.version, r.close, r.valid_from >> SEQ_SHIFT, r.valid_to and r.valid_to >> SEQ_SHIFT)
             for r in versions.where("symbol = 'a' and close is distinct from 7").orderBy("version").collect()]
    assert found == [(1, 5.0, 1, 3), (2, None, 3, 301), (3, 5.0, 301, 601), (4, 6.0, 601, None)]

    first = versions.where("version = 1").selectExpr("symbol", "date", "close", "valid_from")
    kept = dedup_bars(bars).where("date is not null").select("symbol", "date", "close", "ingest_seq")
    assert sorted(map(str, first.toPandas().values)) == sorted(map(str, kept.toPandas().values))
    state = {(r.symbol, r.date): r.close for r in bars_as_of(versions, 4 << SEQ_SHIFT).collect()}
    assert state == {("a", START): None, ("a", START + dt.timedelta(1)): 7.0}

    cut = 300 << SEQ_SHIFT
    later = bar_versions(bars.where(f"ingest_seq > {cut}"), bar_versions(bars.where(f"ingest_seq <= {cut}")))
    assert sorted(map(str, later.collect())) == sorted(map(str, versions.collect()))


def test_gaps_are_ranges_of_missed_trading_days(spark):
    days = {"a": range(10), "b": range(10), "c": [0, 3, 4, 7], "d": [2, 5], "e": [20, None]}  # d is no longer tracked
    rows = [bar(s, n, d) for s, ds in days.items() for n, d in enumerate(ds)]
    watch = [(s.upper(), s, "equity", None, None, s != "d", START.date()) for s in days]
    bars, watchlist = spark.createDataFrame(rows + rows, BARS_SCHEMA), spark.createDataFrame(watch, WATCHLIST_SCHEMA)
    found = {(r.symbol, (r.first_missing - START).days, (r.last_missing - START).days, r.missing_days)
             for r in refetch_plan(bars, watchlist).collect()}
    # Day 20 is a trading day too: only e spans it.
    assert found == {("a", 20, 20, 1), ("b", 20, 20, 1), ("c", 1, 2, 2), ("c", 5, 6, 2), ("c", 8, 20, 3), ("d", 3, 4, 2)}
    assert refetch_plan(bars.limit(0), watchlist).count() == 0
