"""Reading the delivered tables with declared schemas.

The input folder holds one Parquet dataset per table (``<folder>/<name>.parquet``).
Schemas are declared, never inferred, so a drifting file fails loudly instead of
changing column types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from barcast.schema import (
    FETCH_MANIFEST_SCHEMA,
    QUOTE_BATCH_SCHEMA,
    TECHNICAL_SCHEMA,
    WATCHLIST_SCHEMA,
)

SCHEMAS: dict[str, T.StructType] = {
    "quote_batches": QUOTE_BATCH_SCHEMA,
    "fetch_manifest": FETCH_MANIFEST_SCHEMA,
    "watchlist": WATCHLIST_SCHEMA,
    "technical_archive": TECHNICAL_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one delivered table from ``folder`` with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(folder, name))


class Inputs:
    """The delivered tables of one input folder, read lazily."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @property
    def quote_batches(self) -> DataFrame:
        return read_table(self.spark, self.folder, "quote_batches")

    @property
    def fetch_manifest(self) -> DataFrame:
        return read_table(self.spark, self.folder, "fetch_manifest")

    @property
    def watchlist(self) -> DataFrame:
        return read_table(self.spark, self.folder, "watchlist")

    @property
    def technical_archive(self) -> DataFrame:
        return read_table(self.spark, self.folder, "technical_archive")
