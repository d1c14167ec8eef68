"""Laws that hold for any input: order and partitioning blindness, idempotent dedup,
agreement of the two feature variants on clean input, and the blocked EMA scan
against a plain sequential fold."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from barcast.operators import indicators
from barcast.operators.dedup import dedup_bars
from barcast.plans.technical import technical_features, technical_features_as_ingested
from barcast.schema import BARS_SCHEMA, TECHNICAL_COLUMNS

START = dt.datetime(2024, 1, 1)
SLOW = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

price = st.one_of(st.none(), st.floats(min_value=1.0, max_value=500.0, allow_nan=False))


@st.composite
def deliveries(draw):
    """Bars of two series with repeated dates, missing prices and a NULL date."""
    rows = []
    seq = 0
    for symbol in ("A", "B"):
        n = draw(st.integers(min_value=1, max_value=45))
        for _ in range(n):
            day = draw(st.one_of(st.none(), st.integers(min_value=0, max_value=40)))
            date = None if day is None else START + dt.timedelta(days=day)
            o, h, low, c = (draw(price) for _ in range(4))
            v = draw(st.one_of(st.none(), st.floats(min_value=0.0, max_value=1e6, allow_nan=False)))
            rows.append((symbol, seq, date, o, h, low, c, c, v))
            seq += 1
    return rows


def _table(spark, rows, partitions):
    return spark.createDataFrame(rows, BARS_SCHEMA).repartition(partitions)


def _value(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, "inf" if v == float("inf") else "-inf" if v == float("-inf") else f"{v:.9e}")
    return (1, str(v))


def _keyed(df):
    """Rows as comparable tuples, floats to ten significant digits, order-free."""
    return sorted(tuple(_value(v) for v in r) for r in df.select(*TECHNICAL_COLUMNS).collect())


@SLOW
@given(rows=deliveries(), seed=st.randoms(use_true_random=False))
def test_results_ignore_row_order_and_partitioning(spark, rows, seed):
    shuffled = list(rows)
    seed.shuffle(shuffled)
    one = technical_features(_table(spark, rows, 1), block_rows=31)
    many = technical_features(_table(spark, shuffled, 5), block_rows=31)
    assert _keyed(one) == _keyed(many)


@SLOW
@given(rows=deliveries())
def test_dedup_is_idempotent_and_keeps_one_row_per_date(spark, rows):
    once = dedup_bars(_table(spark, rows, 3))
    twice = dedup_bars(once)
    assert sorted(tuple(_value(v) for v in r) for r in once.collect()) == \
        sorted(tuple(_value(v) for v in r) for r in twice.collect())
    keys = {(r[0], r[2]) for r in rows}
    assert once.count() == len(keys)


@SLOW
@given(rows=deliveries())
def test_variants_agree_on_clean_input(spark, rows):
    # Keep the first copy of each date and deliver the series once, in date order.
    first = {}
    for r in rows:
        if r[2] is not None:
            first.setdefault((r[0], r[2]), r)
    clean = sorted(first.values(), key=lambda r: (r[0], r[2]))
    clean = [(r[0], i, *r[2:]) for i, r in enumerate(clean)]
    if not clean:
        return
    a = technical_features(_table(spark, clean, 2), block_rows=32)
    b = technical_features_as_ingested(_table(spark, clean, 3), block_rows=32)
    assert _keyed(a) == _keyed(b)


@SLOW
@given(closes=st.lists(st.one_of(st.none(), st.floats(min_value=1.0, max_value=100.0)), min_size=1, max_size=60),
       block_rows=st.integers(min_value=1, max_value=9),
       fanout=st.integers(min_value=2, max_value=4), levels=st.integers(min_value=1, max_value=3))
def test_blocked_ema_equals_sequential_fold(spark, closes, block_rows, fanout, levels):
    rows = [("A", i, START + dt.timedelta(days=i), c, c, c, c, c, 1.0) for i, c in enumerate(closes)]
    out = indicators.ema(spark.createDataFrame(rows, BARS_SCHEMA), spans=(7, 21), block_rows=block_rows,
                         prefix_fanout=fanout, prefix_levels=levels)
    got = {r["ingest_seq"]: r for r in out.collect()}
    for span in (7, 21):
        a = 2 / (span + 1)
        y, last = None, None
        for i, x in enumerate(closes):
            if x is not None:
                y = x if y is None else ((1 - a) ** (i - last) * y + a * x) / ((1 - a) ** (i - last) + a)
                last = i
            g = got[i][f"ema_{span}"]
            assert (g is None and y is None) or abs(g - y) <= 1e-9 * max(1.0, abs(y))
