"""Landing delivered bar files as the raw bars layer.

A fetch delivers one file per request; its lines land once the fetch log records the
attempt as ``ok``. Each line of a tracked ticker becomes one bar row named by the
watchlist's series name, with arrival order stamped as
``ingest_seq = batch_id * 2**20 + line_no``. Date text is parsed (junk becomes NULL,
the row is kept) and NaN prices become NULL. Repeated (symbol, date) rows all stay:
deduplication is a later step that needs to see every arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions import coerce_timestamp, nan_to_null
from barcast.operators.dedup import dedup_bars
from barcast.schema import BAR_COLUMNS, BARS_SCHEMA, PRICE_COLUMNS, QUOTE_BATCH_SCHEMA, SEQ_SHIFT


def ok_batches(fetch_manifest: DataFrame) -> DataFrame:
    """Batch ids whose fetch attempt is logged with status ``ok``."""
    return fetch_manifest.where(F.col("status") == "ok").select("batch_id").distinct()


def route_tickers(quote_batches: DataFrame, fetch_manifest: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Lines of logged-ok batches whose ticker is tracked, with the series name added.

    Tickers match exactly (case and spaces count); ``active`` does not matter. Lines are
    returned as given: a line sent twice gives two rows and NaN stays NaN.
    """
    tracked = watchlist.select("ticker", "symbol")
    routed = quote_batches.join(ok_batches(fetch_manifest), "batch_id", "left_semi").join(tracked, "ticker", "inner")
    return routed.select(
        "batch_id", "line_no", "ticker", "symbol", "date", *PRICE_COLUMNS, "received_at"
    )


def to_bars(routed: DataFrame) -> DataFrame:
    """Shape routed lines as bar rows: one row per distinct (batch_id, line_no).

    A line sent twice arrives as identical copies; grouping on the arrival stamp with
    ``first`` keeps one. Every buffer is a fixed-width value, so this stays a hash
    aggregate combined map-side.
    """
    stamped = routed.select(
        "symbol",
        (F.col("batch_id") * F.lit(1 << SEQ_SHIFT) + F.col("line_no")).cast("long").alias("ingest_seq"),
        coerce_timestamp("date").alias("date"),
        *[nan_to_null(F.col(c)).alias(c) for c in PRICE_COLUMNS],
    )
    rest = ["date", *PRICE_COLUMNS]
    return (
        stamped.groupBy("symbol", "ingest_seq")
        .agg(*[F.first(c).alias(c) for c in rest])
        .select(*BAR_COLUMNS)
    )


def land_bars(quote_batches: DataFrame, fetch_manifest: DataFrame, watchlist: DataFrame) -> DataFrame:
    """All landed bar rows of the delivered lines (no write)."""
    return to_bars(route_tickers(quote_batches, fetch_manifest, watchlist))


def read_delivered_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Delivered bar files in ``fmt`` (parquet, csv with a header, or json lines).

    The line schema is declared, so every format yields the same columns and types and
    the scan reads only the columns a later step uses.
    """
    reader = spark.read.schema(QUOTE_BATCH_SCHEMA).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("mode", "FAILFAST")
    return reader.load(path)


def ingest_bars(spark: SparkSession, path: str, fetch_manifest: DataFrame, watchlist: DataFrame,
                fmt: str = "parquet") -> DataFrame:
    """Land delivered files read from ``path`` in any supported format (no write)."""
    return land_bars(read_delivered_lines(spark, path, fmt), fetch_manifest, watchlist)


def batch_of(seq_col: str = "ingest_seq"):
    return F.shiftright(F.col(seq_col), SEQ_SHIFT)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its (possibly remote) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))


def read_bars(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored bars layer (partitioned by symbol) in its column order."""
    return spark.read.schema(BARS_SCHEMA).parquet(path).select(*BAR_COLUMNS)


def append_bars(df: DataFrame, path: str) -> None:
    """Append rows to the bars table without any key check, creating it when absent.

    The table is partitioned by symbol so a series can be read alone. ``REBALANCE``
    lets adaptive execution split a hot series over several writers instead of one.
    """
    (
        df.select(*BAR_COLUMNS)
        .hint("rebalance", "symbol")
        .write.mode("append")
        .partitionBy("symbol")
        .parquet(path)
    )


def finished_batches(spark: SparkSession, path: str) -> DataFrame:
    """Batches whose rows are all in the bars table, as noted beside it after each landing."""
    notes = f"{path.rstrip('/')}_finished"
    if not table_exists(spark, notes):
        return spark.createDataFrame([], "batch_id long")
    return spark.read.schema("batch_id long").parquet(notes)


def land_new_batches(spark: SparkSession, path: str, quote_batches: DataFrame,
                     fetch_manifest: DataFrame, watchlist: DataFrame) -> None:
    """Append the landed rows of every logged-ok batch that is not yet wholly in the bars table.

    Batches are noted as finished after their rows are stored. A stop in the middle leaves
    some rows stored and no note, so for batches without one only rows that the table lacks
    are added. A second run appends nothing. A ticker that becomes tracked later lands then.
    """
    kept = table_exists(spark, path)
    waiting = quote_batches.join(finished_batches(spark, path), "batch_id", "left_anti") if kept else quote_batches
    landed = land_bars(waiting, fetch_manifest, watchlist)
    first = 0
    if kept:
        first = route_tickers(waiting, fetch_manifest, watchlist).agg(F.min("batch_id")).first()[0]
        if first is None:
            return
        # Arrival stamps grow with the batch, so files of earlier batches are skipped.
        stored = read_bars(spark, path).where(F.col("ingest_seq") >= first << SEQ_SHIFT)
        landed = landed.join(stored.select("symbol", "ingest_seq"), ["symbol", "ingest_seq"], "left_anti")
    append_bars(landed, path)
    # Every waiting batch with stored rows is complete now; of both tables this reads one column.
    done = read_bars(spark, path).where(F.col("ingest_seq") >= first << SEQ_SHIFT).select(batch_of().alias("batch_id")).distinct()
    if kept:
        done = done.join(waiting.select("batch_id"), "batch_id", "left_semi")
    done.write.mode("append").parquet(f"{path.rstrip('/')}_finished")


def merge_new_bars(spark: SparkSession, path: str, landed: DataFrame) -> None:
    """Merge landed rows into a table holding one row per (symbol, date).

    A row is inserted when its key is absent and ignored when present, so the stored
    first arrival stays and merging the same rows again changes nothing. Within the new
    rows the smallest ``ingest_seq`` wins; a NULL date is one key per symbol.
    """
    fresh = dedup_bars(landed.select(*BAR_COLUMNS))
    if table_exists(spark, path):
        stored = read_bars(spark, path).select("symbol", "date")
        cond = (fresh["symbol"] == stored["symbol"]) & fresh["date"].eqNullSafe(stored["date"])
        fresh = fresh.join(stored, cond, "left_anti")
    append_bars(fresh, path)
