"""Stored layers partitioned by series.

Every layer (bars, technical, joined, predictions) is a Parquet dataset partitioned by
``symbol``. Reads of chosen series prune partitions; rewrites replace only the series
present in the new data (dynamic partition overwrite), leaving every other series'
files untouched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_series(df: DataFrame, path: str, mode: str = "overwrite", together: bool = False) -> None:
    """Write ``df`` by symbol; with ``overwrite``, only the symbols in ``df`` are replaced.

    ``REBALANCE(symbol)`` lets adaptive execution split a hot series over several files
    and merge small ones, instead of one writer per series. Where the rows of a series lie
    ``together`` already, they are written from there.
    """
    writer = (df if together else df.hint("rebalance", "symbol")).write.mode(mode).partitionBy("symbol")
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def replace_series(df: DataFrame, path: str, together: bool = False) -> None:
    """Rewrite the stored series present in ``df`` whole; other series keep their files."""
    write_series(df, path, "overwrite", together)


def read_layer(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored layer with its declared schema, in the schema's column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def scan_series(spark: SparkSession, path: str, schema: T.StructType,
                symbols: Sequence[str] | DataFrame | None = None) -> DataFrame:
    """Every row and column of the chosen series of a stored layer.

    A list of symbols becomes an ``IN`` filter on the partition column, so only those
    series' folders are listed and read. A DataFrame of symbols (too many to list) is
    applied as a semi-join, which Spark turns into a dynamic partition-pruning filter.
    """
    layer = read_layer(spark, path, schema)
    if symbols is None:
        return layer
    if isinstance(symbols, DataFrame):
        return layer.join(symbols.select("symbol").distinct(), "symbol", "left_semi")
    return layer.where(F.col("symbol").isin(list(symbols)))
