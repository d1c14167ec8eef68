"""Row filters: incomplete rows and the trailing period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a NULL or NaN in any column; infinities are values and stay."""
    return df.na.drop("any")


def trailing_period(df: DataFrame, as_of: dt.datetime, years: int = 5, column: str = "date") -> DataFrame:
    """Rows with ``as_of - years`` <= date <= ``as_of`` (calendar years, both ends kept).

    A NULL date is dropped. The bounds are literals, so the filter reaches the Parquet
    scan of a stored layer.
    """
    start = F.lit(as_of).cast("timestamp_ntz") - F.make_interval(F.lit(years))
    return df.where(F.col(column).between(start, F.lit(as_of).cast("timestamp_ntz")))
