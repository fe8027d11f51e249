"""Hyperparameter tuning for the random forest, and walk-forward backtesting of weekly retraining."""

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import product
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, date_sub, posexplode

from swipewatch.functions.dates import BATCH_DAYS
from swipewatch.functions.labels import prediction
from swipewatch.jobs import job
from swipewatch.ml.depths import truncate_to_depths
from swipewatch.ml.fitting import (
    fit_model,
    max_parallel_fits,
    fraud_forest,
    training_set,
    with_probability,
)
from swipewatch.ml.inputs import read_usable
from swipewatch.ml.registry import Registry
from swipewatch.operators import union_all
from swipewatch.operators.sampling import TRAIN, split_name
from swipewatch.operators.skew import repartition_small_input
from swipewatch.plans.evaluation.curves import rank_quality
from swipewatch.plans.training.runs import new_run_id
from swipewatch.session import run_concurrently
from swipewatch.sources.storage import materialize, work_folder
from swipewatch.sources.tables import literal_table


class Trial(NamedTuple):
    """A hyperparameter combination and its validation score. ``model`` is None if there are no training rows."""

    max_depth: int
    max_bins: int
    average_precision: float = 0.0
    model: PipelineModel | None = None


def _scores_by_trial(
    encoded_df: DataFrame, models: Sequence[PipelineModel]
) -> DataFrame:
    """Return ``tx_fraud, trial, fraud_score`` per row and model, in one pass over rows already encoded for the models."""
    score_cols = [f"score_{index}" for index in range(len(models))]
    for score_col, model in zip(score_cols, models, strict=True):
        encoded_df = with_probability(
            encoded_df, PipelineModel(model.stages[-1:]), score_col
        )
    return encoded_df.select(
        "tx_fraud", posexplode(array(*score_cols)).alias("trial", "fraud_score")
    )


def run_trials(
    trials: Sequence[Trial], train: DataFrame, train_rows: int, validation_df: DataFrame
) -> list[Trial]:
    """Fit all trials on one cached training set and compute their validation average precision in one job.

    Trials that differ only in depth share their upper tree levels, so the deepest forest is fitted once and truncated.
    """
    spark, depths_by_bins = train.sparkSession, {}
    for trial in trials:
        depths_by_bins.setdefault(trial.max_bins, []).append(trial.max_depth)
    with training_set(train, train_rows) as training:

        def fit_depths(bins: int) -> dict[int, PipelineModel]:
            return truncate_to_depths(
                spark,
                training.fit(
                    fraud_forest(maxDepth=max(depths_by_bins[bins]), maxBins=bins)
                ),
                depths_by_bins[bins],
            )

        models_by_bins = dict(
            zip(
                depths_by_bins,
                run_concurrently(
                    spark,
                    fit_depths,
                    depths_by_bins,
                    max_parallel_fits(spark, train_rows),
                ),
                strict=True,
            )
        )
    models = [models_by_bins[trial.max_bins][trial.max_depth] for trial in trials]
    scored_df = _scores_by_trial(
        training.encoding.transform(repartition_small_input(validation_df)), models
    )
    metrics_df = rank_quality(scored_df, ["trial"]).select("trial", "average_precision")
    precision_by_trial = dict(metrics_df.dropna().collect())
    return [
        trial._replace(
            average_precision=precision_by_trial.get(index, 0.0), model=models[index]
        )
        for index, trial in enumerate(trials)
    ]


@job
def tune_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    depths: Sequence[int] = (5, 10, 15),
    bins: Sequence[int] = (32, 256),
) -> DataFrame:
    """Grid search over depth and bin count, evaluated by average precision on a single validation split.

    Each trial is logged as a run in the registry at ``output_dir``; only the best trial's model is saved.
    Ties are broken by smaller depth, then by fewer bins.
    """
    usable_df = materialize(read_usable(spark, data_dir))
    is_train = split_name() == TRAIN
    usable_rows, train_rows = usable_df.agg(count("*"), count_if(is_train)).first()
    trials = [Trial(*params) for params in sorted(product(depths, bins))]
    if train_rows:
        trials = run_trials(
            trials, usable_df.filter(is_train), train_rows, usable_df.filter(~is_train)
        )
    best_trial = max(trials, key=lambda trial: trial.average_precision)
    registry = Registry(spark, work_folder(spark, output_dir))
    search_id = new_run_id("tuning")

    def log_trial(trial: Trial) -> tuple:
        depth, bin_count, precision, model = trial
        run_id = f"{search_id}-depth{depth}-bins{bin_count}"
        metrics = {
            "max_depth": depth,
            "max_bins": bin_count,
            "valid_averagePrecision": precision,
        }
        registry.save_run(
            run_id, search_id, model if trial is best_trial else None, metrics
        )
        return (
            depth,
            bin_count,
            usable_rows,
            usable_rows - train_rows,
            precision,
            trial is best_trial,
        )

    return literal_table(
        spark,
        list(run_concurrently(spark, log_trial, trials)),
        "max_depth int, max_bins int, usable_rows bigint, valid_rows bigint, average_precision double, is_best boolean",
    )


@job
def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate weekly retraining by scoring each batch with a forest trained only on the previous batch."""
    usable_df = materialize(read_usable(spark, data_dir), "batch_start")
    batch_sizes = dict(usable_df.groupBy("batch_start").count().collect())
    week = timedelta(BATCH_DAYS)

    def select_output(scored_df: DataFrame) -> DataFrame:
        trained_on = date_sub("batch_start", BATCH_DAYS).alias("trained_on")
        return scored_df.select(
            "transaction_id",
            "batch_start",
            trained_on,
            "tx_fraud",
            "probability",
            prediction(),
        )

    def score_week(start: date) -> DataFrame:
        model = fit_model(
            usable_df.filter(col("batch_start") == start - week),
            batch_sizes[start - week],
            fraud_forest(),
        )
        return materialize(
            select_output(
                with_probability(usable_df.filter(col("batch_start") == start), model)
            )
        )

    empty_df = select_output(with_probability(usable_df, None))
    scorable_batches = [start for start in batch_sizes if start - week in batch_sizes]
    return union_all([empty_df, *run_concurrently(spark, score_week, scorable_batches)])
