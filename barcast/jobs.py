"""Runnable jobs: each takes a session and the folder of delivered tables.

Every job reads the delivered tables (``quote_batches``, ``fetch_manifest``,
``watchlist``, ``technical_archive``) from ``folder`` and returns a DataFrame. Jobs that
maintain a stored layer write it under a fresh folder in the shared work root (see
``barcast.session``) and return what was stored, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.functions import bar_range as bar_range_col
from barcast.functions import coerce_timestamp as coerce_timestamp_col
from barcast.functions import ieee_divide as ieee_divide_col
from barcast.functions import pivot_point, resistance1, resistance2, row_mean as row_mean_col, support1, support2
from barcast.model.forests import ForestParams, feature_importance, rmse_by_symbol, score
from barcast.operators import cleaning, gaps, history, indicators, joins, ordering, reports, sketches
from barcast.operators.dedup import dedup_bars as dedup
from barcast.plans import joined as joined_plan
from barcast.plans import daily, forecasting, listing, modelling, technical, training
from barcast.schema import BARS_SCHEMA, FEATURE_COLUMNS, JOINED_SCHEMA, LABEL, OHLC, SEQ_SHIFT, TECHNICAL_SCHEMA
from barcast.session import cut_lineage, new_work_dir
from barcast.sources import landing
from barcast.sources.layers import read_layer, replace_series, scan_series as scan_layer, write_series
from barcast.sources.tables import Inputs, table_path

# Parameters of the jobs below, as a data team would run them.
LATEST_LIMIT = 5
TRAILING_AS_OF = dt.datetime(2024, 6, 28)
TRAILING_YEARS = 5


def _landed(inputs: Inputs) -> DataFrame:
    return landing.land_bars(inputs.quote_batches, inputs.fetch_manifest, inputs.watchlist)


def _clean(inputs: Inputs) -> DataFrame:
    return dedup(_landed(inputs))


def _joined(inputs: Inputs) -> DataFrame:
    return joined_plan.joined_dataset(_landed(inputs), inputs.technical_archive)


def _prepared(inputs: Inputs) -> DataFrame:
    return training.prepare_training(_joined(inputs))


def _stored_bars(spark: SparkSession, inputs: Inputs) -> str:
    path = new_work_dir(spark, "bars") + "/table"  # not there yet, so nothing is looked up in it
    landing.land_new_batches(spark, path, inputs.quote_batches, inputs.fetch_manifest, inputs.watchlist)
    return path


# ---------------------------------------------------------------- landing


def ingest_bar_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Land every logged-ok batch into a new bars table (by series) and return the table."""
    path = _stored_bars(spark, Inputs(spark, folder))
    return landing.read_bars(spark, path)


def route_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of logged-ok batches of tracked tickers, with their series name."""
    i = Inputs(spark, folder)
    return landing.route_tickers(i.quote_batches, i.fetch_manifest, i.watchlist)


def coerce_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered line's date text and its parsed timestamp (NULL when invalid)."""
    q = Inputs(spark, folder).quote_batches
    return q.select("batch_id", "line_no", "date", coerce_timestamp_col("date").alias("date_ts"))


def scan_series(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored bars of the active watchlist series, pruning other series' files.

    The watchlist grows with the number of tickers, so the chosen series are applied as
    a semi-join (dynamic partition pruning) rather than a list built on the driver.
    """
    i = Inputs(spark, folder)
    path = _stored_bars(spark, i)
    # Spark prunes by a comparison; it takes a bare boolean column for unselective.
    active = i.watchlist.where(F.col("active").cast("string") == "true").select("symbol")
    return scan_layer(spark, path, BARS_SCHEMA, active)


def trailing_period(spark: SparkSession, folder: str) -> DataFrame:
    """Landed bars dated within the five years up to the as-of date."""
    return cleaning.trailing_period(_landed(Inputs(spark, folder)), TRAILING_AS_OF, TRAILING_YEARS)


# ---------------------------------------------------------------- clean bars and indicators


def dedup_bars(spark: SparkSession, folder: str) -> DataFrame:
    """One bar per series and date, the first arrival winning."""
    return _clean(Inputs(spark, folder))


def sma(spark: SparkSession, folder: str) -> DataFrame:
    """Simple moving averages of close over 7, 14, 21 and 30 bars."""
    out = indicators.sma(_clean(Inputs(spark, folder)))
    return out.select("symbol", "date", "close", "sma_7", "sma_14", "sma_21", "sma_30")


def ema(spark: SparkSession, folder: str) -> DataFrame:
    """Exponential moving averages of close, spans 7, 14, 21 and 30."""
    out = indicators.ema(_clean(Inputs(spark, folder)))
    return out.select("symbol", "date", "close", "ema_7", "ema_14", "ema_21", "ema_30")


def shift_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Volume and open one bar back; open, high, low, close seven bars ahead."""
    out = indicators.shift_columns(_clean(Inputs(spark, folder)))
    return out.select("symbol", "date", "prev_volume", "prev_open", *[f"next7_{c}" for c in OHLC])


def price_wrt_vol(spark: SparkSession, folder: str) -> DataFrame:
    """Volume change over (close - previous open), IEEE division."""
    return indicators.price_wrt_vol(_clean(Inputs(spark, folder))).select("symbol", "date", "price_wrt_vol")


def forward_target(spark: SparkSession, folder: str) -> DataFrame:
    """The seven-bar-ahead label: one bar's OHLC mean."""
    return indicators.forward_target(_clean(Inputs(spark, folder))).select("symbol", "date", "target_n7d")


def pivot_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot point and support and resistance levels of every landed bar."""
    bars = _landed(Inputs(spark, folder))
    p = pivot_point()
    return bars.select(
        "symbol", "ingest_seq", p.alias("pivot"), resistance1(p).alias("resistance1"), support1(p).alias("support1"),
        resistance2(p).alias("resistance2"), support2(p).alias("support2"),
    )


def bar_range(spark: SparkSession, folder: str) -> DataFrame:
    """High minus low of every landed bar."""
    return _landed(Inputs(spark, folder)).select("symbol", "ingest_seq", bar_range_col().alias("change"))


def row_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of the non-null open, high, low, close of every landed bar."""
    return _landed(Inputs(spark, folder)).select("symbol", "ingest_seq", row_mean_col(*OHLC).alias("ohlc_mean"))


def ieee_divide(spark: SparkSession, folder: str) -> DataFrame:
    """Volume over the bar's body (close - open) with IEEE results for zero bodies."""
    bars = _landed(Inputs(spark, folder))
    return bars.select("symbol", "ingest_seq", ieee_divide_col("volume", F.col("close") - F.col("open")).alias("ratio"))


def sort_chronological(spark: SparkSession, folder: str) -> DataFrame:
    """Clean bars numbered oldest first per series, the NULL date last."""
    return ordering.sort_chronological(_clean(Inputs(spark, folder))).select("symbol", "pos", "date", "close")


def latest_first(spark: SparkSession, folder: str) -> DataFrame:
    """The five newest clean bars of each series, newest first."""
    out = ordering.latest_first(_clean(Inputs(spark, folder)), LATEST_LIMIT)
    return out.select("symbol", "pos", "date", "open", "high", "low", "close", "adj_close", "volume")


# ---------------------------------------------------------------- technical layer


def technical_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the technical layer from the landed bars, store it by series, return it."""
    layer = technical.technical_features(_landed(Inputs(spark, folder)))
    path = new_work_dir(spark, "technical")
    replace_series(layer, path, together=True)
    return read_layer(spark, path, TECHNICAL_SCHEMA)


def technical_features_as_ingested(spark: SparkSession, folder: str) -> DataFrame:
    """Technical columns with averages taken over arrival order, before dedup."""
    return technical.technical_features_as_ingested(_landed(Inputs(spark, folder)))


def latest_features_per_series(spark: SparkSession, folder: str) -> DataFrame:
    """The newest technical row of every series."""
    return reports.latest_per_series(technical.technical_features(_landed(Inputs(spark, folder))))


def archive_vs_recomputed_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Drift between the published technical values and values recomputed from current bars."""
    i = Inputs(spark, folder)
    # The report reads the layer twice: for its values and for its series.
    recomputed = cut_lineage(technical.technical_features(_landed(i)))
    return reports.archive_vs_recomputed_diff(recomputed, i.technical_archive)


def approx_feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 1%, 50% and 99% quantiles of the range and the volume ratio per series."""
    bars = indicators.price_wrt_vol(_clean(Inputs(spark, folder)))
    return sketches.approx_quantiles(bars.withColumn("change", bar_range_col()))


def approx_distinct_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate count of distinct delivered dates per series."""
    return sketches.approx_distinct_dates(_landed(Inputs(spark, folder)))


# ---------------------------------------------------------------- joined layer


def join_features(spark: SparkSession, folder: str) -> DataFrame:
    """Clean bars left-joined to the published rows as given, clashing names suffixed."""
    i = Inputs(spark, folder)
    return joins.join_features(_clean(i), i.technical_archive)


def drop_shadowed(spark: SparkSession, folder: str) -> DataFrame:
    """The columns left after dropping the bars' columns shadowed by published ones."""
    # The columns that the stored file has, whatever a published layer should have.
    archive = spark.read.parquet(table_path(folder, "technical_archive"))
    joined = joins.join_features(_clean(Inputs(spark, folder)), archive)
    kept = joins.drop_shadowed(joined, archive.columns).drop("ingest_seq_b").columns
    return spark.createDataFrame([(n + 1, c) for n, c in enumerate(kept)], "pos int, column_name string")


def series_with_features(spark: SparkSession, folder: str) -> DataFrame:
    """Clean bars of series that have published technical rows."""
    i = Inputs(spark, folder)
    return joins.series_with_features(_clean(i), i.technical_archive)


def series_without_features(spark: SparkSession, folder: str) -> DataFrame:
    """Series with landed bars but no published technical rows."""
    i = Inputs(spark, folder)
    return joins.series_without_features(_landed(i), i.technical_archive)


def joined_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Build the joined layer, store it by series with the skipped series, and return it."""
    i = Inputs(spark, folder)
    bars = _landed(i)
    root = new_work_dir(spark, "joined")
    replace_series(joined_plan.joined_dataset(bars, i.technical_archive), f"{root}/joined")
    joined_plan.skipped_series(bars, i.technical_archive).write.mode("overwrite").parquet(f"{root}/skipped")
    return read_layer(spark, f"{root}/joined", JOINED_SCHEMA)


def feature_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per joined series: rows without a published technical row and their date span."""
    i = Inputs(spark, folder)
    return reports.feature_gap_report(_joined(i), i.technical_archive)


# ---------------------------------------------------------------- training data and models


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Joined rows with no NULL or NaN anywhere (infinities kept)."""
    return cleaning.drop_incomplete(_joined(Inputs(spark, folder)))


def prepare_training(spark: SparkSession, folder: str) -> DataFrame:
    """Model-ready rows numbered by date within each series."""
    return _prepared(Inputs(spark, folder))


def training_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per joined series: trainable or failed (with reason), and its split sizes; stored."""
    i = Inputs(spark, folder)
    joined = _joined(i)
    status = training.training_status(joined, training.prepare_training(joined))
    path = new_work_dir(spark, "status")
    status.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def split_train_test(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded 80/20 split of each series' prepared rows."""
    return training.split_train_test(_prepared(Inputs(spark, folder))).select("symbol", "date", "split")


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 21 feature values and the label of each prepared row."""
    return training.assemble_features(_prepared(Inputs(spark, folder)))


def training_matrix_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write features, label and split of every prepared row by series; return the stored rows."""
    rows = training.split_train_test(_prepared(Inputs(spark, folder)))
    matrix = rows.select(
        "symbol", "date", "split",
        F.array(*[F.col(c) for c in FEATURE_COLUMNS]).alias("features"),
        F.col(LABEL).alias("label"),
    )
    path = new_work_dir(spark, "training-matrix")
    write_series(matrix, path)
    return spark.read.schema(matrix.schema).parquet(path).select("symbol", "date", "split", "features", "label")


def _trained(spark: SparkSession, folder: str, models_root: str | None = None) -> modelling.TrainedSeries:
    i = Inputs(spark, folder)
    joined = _joined(i)
    return modelling.train_and_score(spark, joined, training.prepare_training(joined), ForestParams(), models_root)


def train_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Fit one 100-tree forest per trainable series; report its size and training error."""
    run = _trained(spark, folder)
    train_err = rmse_by_symbol(run.predictions.where(F.col("split") == "train"))
    sizes = run.forests.select(  # before the join, which would move whole forests
        "symbol", F.size("trees").alias("num_trees"), F.lit(len(FEATURE_COLUMNS)).alias("num_features"), F.col("rows").alias("train_rows"))
    return sizes.join(train_err.select("symbol", F.col("rmse").alias("train_rmse")), "symbol")


def predict_series(spark: SparkSession, folder: str) -> DataFrame:
    """Every prepared row of each trained series scored by its own model."""
    run = _trained(spark, folder)
    return run.predictions.select("symbol", "date", "split", "prediction")


def save_models(spark: SparkSession, folder: str) -> DataFrame:
    """Store one model per series, reload it, and score with both copies."""
    root = new_work_dir(spark, "models")
    run = _trained(spark, folder, root)
    reloaded = score(run.rows, modelling.read_forests(spark, root))
    saved = run.predictions.select("symbol", "date", F.col("prediction").alias("prediction_saved"))
    again = reloaded.select("symbol", "date", F.col("prediction").alias("prediction_reloaded"))
    return saved.join(again, ["symbol", "date"])


def train_per_series(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every joined series with the tree count of its stored model."""
    root = new_work_dir(spark, "models")
    run = _trained(spark, folder, root)
    trees = modelling.read_forests(spark, root).select("symbol", F.size("trees").alias("trees"))
    return run.status.join(trees, "symbol", "left").select("symbol", "status", "n_train", "n_test", "trees")


def feature_importance_per_series(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each feature in what every series' forest explains of its label."""
    return feature_importance(_trained(spark, folder).forests)


def holdout_error_per_series(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out RMSE of each series' forest against a training-mean baseline."""
    return modelling.holdout_error(_trained(spark, folder).predictions)


def actual_vs_predicted(spark: SparkSession, folder: str) -> DataFrame:
    """Train, store models, write predictions and status; return actual against predicted."""
    root = new_work_dir(spark, "forecast")
    run = _trained(spark, folder, f"{root}/models")
    out = run.predictions.select(
        "symbol", "date", F.col(LABEL).alias("actual"), F.col("prediction").alias("predicted"), "split"
    )
    write_series(out, f"{root}/predictions")
    run.status.write.mode("overwrite").parquet(f"{root}/status")
    return spark.read.schema(out.schema).parquet(f"{root}/predictions").select("symbol", "date", "actual", "predicted", "split")


# ---------------------------------------------------------------- reports and listings


def bar_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Flag landed bars breaking bar rules into a quarantine table; bars stay in the layer."""
    flagged = reports.bar_validation_report(_landed(Inputs(spark, folder)))
    path = new_work_dir(spark, "quarantine")
    flagged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def batch_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Each fetch attempt against the lines delivered."""
    i = Inputs(spark, folder)
    return reports.batch_reconciliation(i.quote_batches, i.fetch_manifest)


def duplicate_bar_report(spark: SparkSession, folder: str) -> DataFrame:
    """Series dates delivered more than once, and whether the copies disagree."""
    return reports.duplicate_bar_report(_landed(Inputs(spark, folder)))


def bar_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered version of each bar; beside it, the bars as they stood before the batch that changed any last."""
    landed = _landed(Inputs(spark, folder))
    path = new_work_dir(spark, "versions")
    write_series(history.bar_versions(landed), f"{path}/history")
    # The folders name the series; their type is not to be guessed.
    versions = spark.read.schema(history.VERSION_SCHEMA).parquet(f"{path}/history").select(*history.VERSION_SCHEMA.fieldNames())
    newest = versions.agg(F.max("valid_from")).first()[0]
    if newest is not None:
        before = (newest >> SEQ_SHIFT << SEQ_SHIFT) - 1
        write_series(history.bars_as_of(versions, before), f"{path}/before-newest-change")
    return versions


def refetch_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Trading days that each series lacks, as date ranges to fetch again."""
    i = Inputs(spark, folder)
    return gaps.refetch_plan(_landed(i), i.watchlist)


def series_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Each series' landed span, rows, distinct and missing dates, and extra copies."""
    return reports.series_coverage(_landed(Inputs(spark, folder)))


def watchlist_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered tickers against the watchlist."""
    i = Inputs(spark, folder)
    return reports.watchlist_coverage(i.quote_batches, i.fetch_manifest, i.watchlist)


def _layers(inputs: Inputs) -> dict[str, DataFrame]:
    """Series, dates and prices of each layer; the technical layer has those of the clean bars."""
    bars = _landed(inputs)
    return {
        "stock_data": bars,
        "technical_features": dedup(bars),
        "joined_data": joined_plan.joined_dataset(bars, inputs.technical_archive),
    }


def list_series(spark: SparkSession, folder: str) -> DataFrame:
    """The series present in each layer, the published archive included."""
    i = Inputs(spark, folder)
    layers = _layers(i)
    layers["technical_archive"] = i.technical_archive
    return listing.list_series(layers)


def database_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of the bars, technical and joined layers, newest date first per series."""
    return listing.database_listing(_layers(Inputs(spark, folder)))


def prediction_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Stored predictions of every series, newest date first."""
    return listing.prediction_listing(actual_vs_predicted(spark, folder))


def daily_refresh_run(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The daily chain: land new batches, refresh technical and joined layers, retrain, export.

    ``root`` holds what earlier days left; without it a new folder is begun. Returns one row
    per series with its status and the number of predictions exported.
    """
    run = daily.refresh(spark, root or new_work_dir(spark, "daily"), Inputs(spark, folder))
    exported = run.predictions.groupBy("symbol").agg(F.count(F.lit(1)).cast("long").alias("predictions"))
    return run.status.join(exported, "symbol", "left").select(
        "symbol", "status", "n_train", "n_test", F.coalesce("predictions", F.lit(0)).cast("long").alias("predictions")
    )


def forecast_newest_bars(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Run the daily chain and forecast the newest bars of every series, seven bars ahead."""
    root = root or new_work_dir(spark, "daily")
    daily.refresh(spark, root, Inputs(spark, folder))
    return daily.forecast(spark, root)


def backtest_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Errors on the newest rows of every series, by forests that knew only earlier prices."""
    bars = cut_lineage(_landed(Inputs(spark, folder)))
    own = cut_lineage(technical.technical_features(bars))
    joined = joined_plan.joined_dataset(bars, own)
    prepared = cut_lineage(training.prepare_training(joined))
    trainable = training.training_status(joined, prepared).where("status = 'ok'").select("symbol")
    return forecasting.backtest_by_date(prepared.join(trainable, "symbol", "left_semi"), own)
