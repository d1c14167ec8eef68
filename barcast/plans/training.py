"""Model-ready rows: cleaning, per-series status, the train/test split and features.

Training takes the joined layer, drops every row with a missing value (infinities are
values and stay), and numbers each series by date. A series trains only when it has
at least two rows and no infinite feature or label; the others are reported with a
reason and never block the rest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barcast.operators.cleaning import drop_incomplete
from barcast.operators.indicators import POS, numbered
from barcast.schema import FEATURE_COLUMNS, JOINED_COLUMNS, LABEL
from barcast.session import cut_lineage

TEST_FRACTION = 0.2
SPLIT_SEED = 42
BUCKET_BITS = 12


def prepare_training(joined: DataFrame) -> DataFrame:
    """Complete joined rows with ``pos``, the 1-based position by date within the symbol."""
    complete = drop_incomplete(joined.select(*JOINED_COLUMNS))
    return numbered(complete, "date").withColumnRenamed(POS, "pos")


def _is_infinite(c: str):
    return F.abs(F.col(c)) == float("inf")


def training_status(joined: DataFrame, prepared: DataFrame, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """One row per symbol of the joined layer: trainable or not, and its split sizes."""
    any_inf = F.lit(False)
    for c in [*FEATURE_COLUMNS, LABEL]:
        any_inf = any_inf | _is_infinite(c)
    per = prepared.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(any_inf.cast("int")).alias("_inf"),
    )
    symbols = joined.select("symbol").distinct()
    rows = symbols.join(per, "symbol", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    n_test = F.ceil(n * F.lit(test_fraction)).cast("long")
    reason = (
        F.when(n < 2, F.concat(F.lit("too few complete rows: "), n.cast("string")))
        .when(F.col("_inf") == 1, F.lit("infinite feature or label value"))
    )
    return rows.select(
        "symbol",
        F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
        (n - n_test).alias("n_train"),
        n_test.alias("n_test"),
        reason.alias("reason"),
    )


def split_train_test(prepared: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``split``: exactly ceil(test_fraction * n) rows per symbol are ``test``.

    The choice is a seeded shuffle: the rows with the lowest hashes of (seed, symbol, date), which
    is uniform, blind to date order and independent of partitioning.
    """
    rows = cut_lineage(prepared)  # read twice
    return with_split(rows, last_test_rows(rows, test_fraction, seed), seed)


def _shuffled(seed: int) -> Column:
    """What the rows of a series are ordered by for the choice of its test rows."""
    return F.struct(F.xxhash64(F.lit(seed), "symbol", "date").alias("hash"), "pos")


def with_split(prepared: DataFrame, last: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``split`` by the last test row of every series."""
    test = _shuffled(seed) <= F.col("_last")
    return prepared.join(last, "symbol", "left").select(*prepared.columns, F.when(test, F.lit("test")).otherwise(F.lit("train")).alias("split"))


def last_test_rows(prepared: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SPLIT_SEED) -> DataFrame:
    """``symbol, _last``: the place of each series' last test row in its shuffled order.

    Rows are counted by the leading bits of their hash and ranked only within the bucket where the test
    rows end, however long the series. Only symbols, dates and positions are read.
    """
    rows = prepared.select("symbol", _shuffled(seed).alias("_last")).withColumn("_bucket", F.shiftright("_last.hash", 64 - BUCKET_BITS))
    series = Window.partitionBy("symbol")
    lower = F.coalesce(F.sum("_n").over(series.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = rows.groupBy("symbol", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    left = counts.select("symbol", "_bucket", "_n", (F.ceil(F.sum("_n").over(series) * F.lit(test_fraction)) - lower).alias("_left"))
    rank = F.row_number().over(Window.partitionBy("symbol", "_bucket").orderBy("_last"))
    ending = rows.join(left.where("_left between 1 and _n").drop("_n"), ["symbol", "_bucket"])
    return ending.withColumn("_rank", rank).where("_rank = _left").select("symbol", "_last")


def split_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """``symbol, date, split_before, split_after`` of rows that are test rows in at least one of two splits.

    A side without the row has null.
    """
    sides = [side.select("symbol", "date", F.col("split").alias(f"split_{name}")) for name, side in (("before", before), ("after", after))]
    return sides[0].join(sides[1], ["symbol", "date"], "full").where("split_before = 'test' or split_after = 'test'")


def split_change_counts(changes: DataFrame) -> DataFrame:
    """Per series: how many test rows were kept, lost and gained from one split to the next."""
    before, after = (F.coalesce(F.col(f"split_{name}") == "test", F.lit(False)) for name in ("before", "after"))
    return changes.groupBy("symbol").agg(F.count_if(before & after).alias("kept"), F.count_if(before & ~after).alias("lost"),
                                         F.count_if(~before & after).alias("gained"))


def assemble_features(prepared: DataFrame) -> DataFrame:
    """``features``: the 21 feature values in column order (infinities kept); ``label``."""
    return prepared.select(
        "symbol", "date",
        F.array(*[F.col(c) for c in FEATURE_COLUMNS]).alias("features"),
        F.col(LABEL).alias("label"),
    )
