"""Joining clean bars to published technical rows.

The published layer is matched on series and date. Clashing column names get
suffixes (``_a`` for the bars side, ``_b`` for the published side); the published
prices are the ones kept downstream, and nothing is coalesced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def series_with_features(bars: DataFrame, features: DataFrame) -> DataFrame:
    """Rows of ``bars`` whose symbol has at least one row in ``features`` (exact match)."""
    have = features.select("symbol").distinct()
    return bars.join(have, "symbol", "left_semi")


def series_without_features(bars: DataFrame, features: DataFrame) -> DataFrame:
    """Symbols of ``bars`` with no row in ``features``: the series a join would skip."""
    have = features.select("symbol").distinct()
    return bars.select("symbol").distinct().join(have, "symbol", "left_anti")


def join_features(left: DataFrame, right: DataFrame, suffixes: tuple[str, str] = ("_a", "_b"),
                  keys: tuple[str, ...] = ("symbol", "date")) -> DataFrame:
    """Left join on ``keys``, NULL keys matching each other, clashing names suffixed.

    Output: the keys, then the left columns, then the right columns, each in their own
    order. A left row with several matching right rows repeats; one with none keeps
    NULLs on the right.
    """
    key_list = list(keys)
    clash = (set(left.columns) & set(right.columns)) - set(key_list)
    left_names = {c: (c + suffixes[0] if c in clash else c) for c in left.columns if c not in key_list}
    right_names = {c: (c + suffixes[1] if c in clash else c) for c in right.columns if c not in key_list}
    lhs = left.select(*key_list, *[F.col(c).alias(n) for c, n in left_names.items()])
    rhs = right.select(*[F.col(k).alias(f"_rk_{k}") for k in key_list],
                       *[F.col(c).alias(n) for c, n in right_names.items()])
    cond = None
    for k in key_list:
        part = lhs[k].eqNullSafe(rhs[f"_rk_{k}"]) if k == "date" else lhs[k] == rhs[f"_rk_{k}"]
        cond = part if cond is None else cond & part
    joined = lhs.join(rhs, cond, "left")
    return joined.select(*key_list, *left_names.values(), *right_names.values())


def drop_shadowed(df: DataFrame, right_columns: list[str], suffix: str = "_a") -> DataFrame:
    """Drop each ``<name><suffix>`` column whose base name is a right-side column."""
    shadowed = [c for c in df.columns if c.endswith(suffix) and c[: -len(suffix)] in right_columns]
    return df.drop(*shadowed)
