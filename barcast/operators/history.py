"""Every delivered version of each bar, and the bars as they stood at any earlier arrival.

The clean bars keep the first arrival of a date and ignore later corrections. The version
history keeps those too: a version holds from the arrival that brought its values until the
arrival that brought others.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barcast.schema import BARS_SCHEMA, PRICE_COLUMNS, SEQ_SHIFT

VERSION_SCHEMA = T.StructType([
    BARS_SCHEMA["symbol"], BARS_SCHEMA["date"], T.StructField("version", T.LongType()), *[BARS_SCHEMA[c] for c in PRICE_COLUMNS],
    T.StructField("valid_from", T.LongType()), T.StructField("valid_to", T.LongType()),
])

STRETCH_BATCHES = 8  # as a power of two: repeats are dropped within so many batches first


def _changes(df: DataFrame, *keys: str) -> DataFrame:
    """Rows whose values differ from the row that arrived just before within ``keys``, and the first."""
    w = Window.partitionBy(*keys).orderBy("valid_from")
    before = F.lag(F.struct(*PRICE_COLUMNS)).over(w)
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_before.{c}")) for c in PRICE_COLUMNS])
    return df.withColumn("_before", before).where(F.col("_before").isNull() | ~same).drop("_before")


def bar_versions(bars: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """``symbol, date, version``, the six values, ``valid_from`` and ``valid_to`` of every version.

    A row begins a version unless all its values equal those of the row that arrived before it, so a return to
    earlier values is a version too. Bars without a date have none. With ``history``, an
    earlier result, the versions go on from there with bars that arrived later.

    A date re-sent all day is thinned within stretches of batches first: of each stretch only changes and
    its first row remain, so the final pass sees little more than the versions themselves.
    """
    columns = ["symbol", "date", *PRICE_COLUMNS, "valid_from"]
    rows = bars.where("date is not null").withColumnRenamed("ingest_seq", "valid_from").select(*columns)
    rows = rows.withColumn("_stretch", F.shiftright("valid_from", SEQ_SHIFT + STRETCH_BATCHES))
    rows = _changes(rows, "symbol", "date", "_stretch").drop("_stretch")
    if history is not None:
        rows = rows.unionByName(history.select(*columns))
    w = Window.partitionBy("symbol", "date").orderBy("valid_from")
    return _changes(rows, "symbol", "date").select(
        "symbol", "date", F.row_number().over(w).cast("long").alias("version"), *PRICE_COLUMNS,
        "valid_from", F.lead("valid_from").over(w).alias("valid_to"))


def bars_as_of(history: DataFrame, ingest_seq: int) -> DataFrame:
    """One bar per series and date landed up to ``ingest_seq``, with the values delivered last by then."""
    held = (F.col("valid_from") <= ingest_seq) & (F.col("valid_to").isNull() | (F.col("valid_to") > ingest_seq))
    return history.where(held).select("symbol", "date", *PRICE_COLUMNS)
