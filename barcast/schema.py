"""Column layouts of the stored layers.

The bars layer keeps one row per delivered line; the technical layer adds sixteen
derived columns; the joined layer pairs clean bars with published technical rows.
The label ``target_n7d`` is always the last column, because training takes the last
column as the label.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close", "volume"]
OHLC = ["open", "high", "low", "close"]

BAR_COLUMNS = ["symbol", "ingest_seq", "date", *PRICE_COLUMNS]

SMA_WINDOWS = (7, 14, 21, 30)
EMA_SPANS = (7, 14, 21, 30)
TARGET_HORIZON = 7

SMA_COLUMNS = [f"sma_{n}" for n in SMA_WINDOWS]
EMA_COLUMNS = [f"ema_{n}" for n in EMA_SPANS]
LEVEL_COLUMNS = ["pivot", "resistance1", "support1", "resistance2", "support2"]

# The sixteen derived columns, in stored order; the label comes last.
DERIVED_COLUMNS = [*SMA_COLUMNS, *EMA_COLUMNS, *LEVEL_COLUMNS, "price_wrt_vol", "change", "target_n7d"]
TECHNICAL_COLUMNS = [*BAR_COLUMNS, *DERIVED_COLUMNS]

RIGHT_PRICE_COLUMNS = [f"{c}_b" for c in PRICE_COLUMNS]
JOINED_COLUMNS = ["symbol", "date", *RIGHT_PRICE_COLUMNS, *DERIVED_COLUMNS]

LABEL = "target_n7d"
# Model features: every joined column except the keys and the label, in column order.
FEATURE_COLUMNS = [c for c in JOINED_COLUMNS if c not in ("symbol", "date", LABEL)]

BARS_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("date", T.TimestampNTZType()),
        *[T.StructField(c, T.DoubleType()) for c in PRICE_COLUMNS],
    ]
)

QUOTE_BATCH_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.StringType()),
        *[T.StructField(c, T.DoubleType()) for c in PRICE_COLUMNS],
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

FETCH_MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("requested_period", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("status", T.StringType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("file_uri", T.StringType()),
        T.StructField("error_text", T.StringType()),
    ]
)

WATCHLIST_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("asset_class", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("added_on", T.DateType()),
    ]
)

TECHNICAL_SCHEMA = T.StructType(
    [
        *BARS_SCHEMA.fields,
        *[T.StructField(c, T.DoubleType()) for c in DERIVED_COLUMNS],
    ]
)

JOINED_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
        *[T.StructField(c, T.DoubleType()) for c in RIGHT_PRICE_COLUMNS],
        *[T.StructField(c, T.DoubleType()) for c in DERIVED_COLUMNS],
    ]
)

# Arrival order: ingest_seq = batch_id * 2**20 + line_no, so batch_id = ingest_seq >> 20.
SEQ_SHIFT = 20
