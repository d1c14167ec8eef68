"""Training and scoring one forest per series, end to end.

From prepared rows: split each series, grow the forests of all trainable ones in one run, store
one model per series (replacing the previous one), score every prepared row of each
fitted series (training rows included), and report every series' status.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.model.forests import FITTED_SCHEMA, FOREST_SCHEMA, ForestParams, fit_forests
from barcast.plans.training import prepare_training as training_prepare
from barcast.plans.training import last_test_rows, training_status, with_split
from barcast.schema import LABEL
from barcast.session import new_work_dir
from barcast.sources.layers import replace_series, write_series


SCORES_SCHEMA = "symbol string, pos bigint, prediction double"


@dataclass
class TrainedSeries:
    rows: DataFrame
    status: DataFrame
    forests: DataFrame  # those grown in this run
    predictions: DataFrame


def store_split_rows(spark: SparkSession, prepared: DataFrame) -> DataFrame:
    """Write the prepared rows once, from where they lie, and split them as they are read.

    The written table cuts the lineage back to the landed bars. Beside it stands one row for each series, the end of its test rows.
    """
    path = new_work_dir(spark, "training-rows")
    prepared.write.mode("overwrite").option("compression", "zstd").parquet(f"{path}/rows")
    rows = spark.read.schema(prepared.schema).parquet(f"{path}/rows")
    last = last_test_rows(rows)
    last.write.parquet(f"{path}/last-test-rows")
    return with_split(rows, spark.read.schema(last.schema).parquet(f"{path}/last-test-rows"))


def read_forests(spark: SparkSession, root: str) -> DataFrame:
    """The stored forest of every series."""
    return spark.read.schema(FOREST_SCHEMA).parquet(root)


def read_predictions(spark: SparkSession, rows: DataFrame, root: str) -> DataFrame:
    """``rows`` of all scored series with their stored ``prediction``."""
    scores = spark.read.schema(SCORES_SCHEMA).parquet(root)
    return rows.join(scores, ["symbol", "pos"]).select(*rows.columns, "prediction")


def train_and_score(spark: SparkSession, joined: DataFrame, prepared: DataFrame,
                    params: ForestParams | None = None, models_root: str | None = None,
                    predictions_root: str | None = None) -> TrainedSeries:
    """Split, fit, store and score every trainable series.

    Without given folders, models and scores go to new ones.
    """
    rows = store_split_rows(spark, prepared)
    status = training_status(joined, rows)
    trainable = rows.join(status.where("status = 'ok'").select("symbol"), "symbol", "left_semi")
    return _train(spark, rows, status, trainable, params, models_root or new_work_dir(spark, "models"),
                  predictions_root or new_work_dir(spark, "scores"))


def _train(spark: SparkSession, rows: DataFrame, status: DataFrame, trainable: DataFrame, params: ForestParams | None,
           models_root: str, predictions_root: str) -> TrainedSeries:
    """Grow, store and apply the forests of the series in ``trainable``.

    Forests are much larger than the rows they are grown from. The task that grows one scores the series with it, and
    both are written where they are: one file for each series. Of a scored row only its position is stored again.
    """
    # Stored, as the rows they were chosen by may be replaced later; Spark knows how few they are and moves no forest to join them.
    names = f"{new_work_dir(spark, 'grown')}/series"
    trainable.select("symbol").distinct().write.parquet(names)
    grown = spark.read.schema("symbol string").parquet(names)
    write_series(fit_forests(rows.join(grown, "symbol", "left_semi"), params), models_root, together=True)
    stored = spark.read.schema(FITTED_SCHEMA).parquet(models_root).join(grown, "symbol", "left_semi")
    replace_series(stored.select("symbol", F.inline("fitted")), predictions_root, together=True)
    forests = read_forests(spark, models_root).join(grown, "symbol", "left_semi")
    ok = status.where("status = 'ok'").select("symbol")
    predictions = read_predictions(spark, rows, predictions_root).join(ok, "symbol", "left_semi")
    return TrainedSeries(rows, status, forests, predictions)


def prediction_table(scored: DataFrame, prediction: str = "prediction") -> DataFrame:
    """Pair each scored row's label with its prediction by series and date."""
    return scored.select("symbol", "date", F.col(LABEL).alias("actual"), F.col(prediction).alias("predicted"))


def prediction_series(predictions: DataFrame) -> DataFrame:
    """One row per point: ``variable`` is ``actual`` or ``predicted``, for charting."""
    return predictions.unpivot(["symbol", "date"], ["actual", "predicted"], "variable", "value")


def holdout_error(scored: DataFrame) -> DataFrame:
    """Per series: test-row RMSE of the forest and of the mean training label."""
    train_mean = scored.where(F.col("split") == "train").groupBy("symbol").agg(F.avg(LABEL).alias("_mean"))
    test = scored.where(F.col("split") == "test").join(train_mean, "symbol", "left")
    return test.groupBy("symbol").agg(
        F.count(F.lit(1)).cast("long").alias("n_test"),
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col(LABEL), 2))).alias("test_rmse"),
        F.sqrt(F.avg(F.pow(F.col("_mean") - F.col(LABEL), 2))).alias("baseline_rmse"),
    )


def _row_fingerprints(rows: DataFrame) -> DataFrame:
    """Per series: row count and an order-free sum of row hashes."""
    cols = sorted(c for c in rows.columns if c != "split")
    return rows.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.xxhash64(*[F.col(c) for c in cols]).cast("decimal(38,0)")).alias("_h"),
    )


def changed_series(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Symbols whose prepared rows differ between two runs (added or removed included)."""
    old, new = _row_fingerprints(previous), _row_fingerprints(current)
    return (
        new.join(old, ["symbol", "_n", "_h"], "left_anti").select("symbol")
        .unionByName(old.join(new, ["symbol", "_n", "_h"], "left_anti").select("symbol"))
        .distinct()
    )


def retrain_changed(spark: SparkSession, joined: DataFrame, previous_rows: DataFrame | None, models_root: str,
                    predictions_root: str, params: ForestParams | None = None) -> TrainedSeries:
    """Retrain and rescore only series whose prepared rows changed since the last run.

    Stored models and predictions of retrained series are replaced, all others keep their
    files. Without previous rows every series is trained. The predictions are those of all
    trainable series, with a column ``retrained``; ``forests`` holds the retrained ones.
    """
    rows = store_split_rows(spark, training_prepare(joined))
    status = training_status(joined, rows)
    trainable = rows.join(status.where("status = 'ok'").select("symbol"), "symbol", "left_semi")
    if previous_rows is not None:
        trainable = trainable.join(changed_series(previous_rows, rows), "symbol", "left_semi")
    run = _train(spark, rows, status, trainable, params, models_root, predictions_root)
    retrained = run.forests.select("symbol", F.lit(True).alias("_new"))
    run.predictions = run.predictions.join(retrained, "symbol", "left").withColumn("retrained", F.col("_new").isNotNull()).drop("_new")
    return run
