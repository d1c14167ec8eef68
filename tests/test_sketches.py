"""Approximate monitoring statistics against exact answers computed by brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from barcast import jobs
from barcast.operators import sketches


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_quantiles_lie_within_the_rank_bound(spark, request, tables):
    folder = request.getfixturevalue(tables)
    layer = jobs.technical_features(spark, folder)
    got = sketches.approx_quantiles(layer).toPandas()
    rows = layer.select("symbol", "change", "price_wrt_vol").toPandas()
    assert len(got) == rows["symbol"].nunique() * 2 * 3
    for (symbol, column), g in got.groupby(["symbol", "column_name"]):
        values = rows.loc[rows["symbol"] == symbol, column].astype(float).to_numpy()
        values = np.sort(values[np.isfinite(values)])
        m = len(values)
        for q, v in zip(g["q"], g["value"]):
            if m == 0:
                assert v is None or (isinstance(v, float) and math.isnan(v))
                continue
            target = math.ceil(q * m)
            # 1-based ranks held by v (ties span a range of ranks).
            lo = int(np.searchsorted(values, v, side="left")) + 1
            hi = int(np.searchsorted(values, v, side="right"))
            assert hi >= lo, (symbol, column, q, v)
            assert lo - 0.01 * m <= target <= hi + 0.01 * m, (symbol, column, q, v, lo, hi, target)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_distinct_dates_within_five_percent(spark, request, tables):
    folder = request.getfixturevalue(tables)
    got = jobs.approx_distinct_dates(spark, folder).toPandas().set_index("symbol")["approx_dates"]
    bars = jobs.ingest_bar_batches(spark, folder).select("symbol", "date").toPandas()
    exact = bars.dropna(subset=["date"]).groupby("symbol")["date"].nunique()
    for symbol in bars["symbol"].unique():
        want = int(exact.get(symbol, 0))
        assert abs(int(got[symbol]) - want) <= 0.05 * want, (symbol, got[symbol], want)
