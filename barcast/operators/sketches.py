"""Approximate per-series statistics for monitoring (mergeable sketches)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_quantiles(df: DataFrame, columns: Sequence[str] = ("change", "price_wrt_vol"),
                     quantiles: Sequence[float] = (0.01, 0.5, 0.99), accuracy: int = 10000) -> DataFrame:
    """Per (symbol, column, q): an approximate quantile over the finite non-NULL values.

    ``percentile_approx`` keeps a mergeable summary per group, so partial summaries are
    built map-side and merged. Rank error is at most m / ``accuracy``. A column with no
    finite value gives NULL.
    """
    long = df.select(
        "symbol",
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in columns])).alias("p"),
    ).select("symbol", "p.column_name", "p.v")
    finite = F.when(~F.isnan("v") & (F.abs("v") != float("inf")), F.col("v"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    per = long.groupBy("symbol", "column_name").agg(F.percentile_approx(finite, qs, accuracy).alias("values"))
    return per.select(
        "symbol", "column_name",
        F.explode(F.arrays_zip(qs.alias("q"), F.coalesce("values", F.array_repeat(F.lit(None).cast("double"), len(quantiles))).alias("value"))).alias("z"),
    ).select("symbol", "column_name", F.col("z.q").alias("q"), F.col("z.value").alias("value"))


def approx_distinct_dates(bars: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per symbol: HyperLogLog++ estimate of the distinct non-NULL dates."""
    return bars.groupBy("symbol").agg(F.approx_count_distinct("date", rsd).cast("long").alias("approx_dates"))
