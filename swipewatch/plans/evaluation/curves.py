"""Score-based evaluation of logged runs at every threshold, without binning or sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, struct, try_divide

from swipewatch.functions.labels import is_fraud
from swipewatch.jobs import job
from swipewatch.operators.isotonic import with_isotonic_fit
from swipewatch.operators.ordering import GroupSum, RunningSum, with_window_measures
from swipewatch.operators.sampling import VALID
from swipewatch.operators.skew import salted_lookup_join
from swipewatch.plans.evaluation.runs import RUN_AND_SPLIT, read_labelled_scores
from swipewatch.sources.storage import materialize


def count_by_score(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``row_count`` and ``frauds`` for each group and distinct ``fraud_score``."""
    counts = scores.groupBy(*keys, "fraud_score").agg(
        count("*").alias("row_count"), count_if(is_fraud()).alias("frauds")
    )
    return materialize(counts)


def _cumulative_counts_by_score(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Extend ``count_by_score`` with ``alerts`` and ``caught`` frauds at or above each score, and ``all_frauds``."""
    measures = {
        "alerts": RunningSum("row_count"),
        "caught": RunningSum("frauds"),
        "all_frauds": GroupSum("frauds"),
    }
    return with_window_measures(
        count_by_score(scores, keys), keys, [-col("fraud_score")], **measures
    )


def precision_recall_curve(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's precision and recall at every distinct score, flagging the threshold with the best F1."""
    curve = materialize(_cumulative_counts_by_score(scores, keys))
    f1 = 2 * col("caught") / (col("alerts") + col("all_frauds"))
    best_thresholds = curve.groupBy(*keys).agg(
        max_by("fraud_score", struct(f1, "fraud_score")).alias("best_threshold")
    )
    with_best_threshold = salted_lookup_join(
        curve, materialize(best_thresholds), keys, "fraud_score"
    )
    return with_best_threshold.select(
        *keys,
        col("fraud_score").alias("threshold"),
        "alerts",
        "caught",
        (col("caught") / col("alerts")).alias("alert_precision"),
        try_divide("caught", "all_frauds").alias("alert_recall"),
        (col("fraud_score") == col("best_threshold")).alias("is_best_f1"),
    )


def rank_quality(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's ROC AUC (ties count as half), average precision and Brier score."""
    curve = _cumulative_counts_by_score(scores, keys)
    score = col("fraud_score")
    positives = col("frauds").cast("double")
    true_positives = col("caught")
    negatives = col("row_count") - positives
    return curve.groupBy(*keys).agg(
        F.sum("row_count").alias("scores"),
        F.sum("frauds").alias("frauds"),
        try_divide(
            F.sum(negatives * (true_positives - positives / 2)),
            F.sum(negatives) * F.sum(positives),
        ).alias("roc_area"),
        try_divide(
            F.sum(positives * true_positives / col("alerts")), F.sum(positives)
        ).alias("average_precision"),
        (
            F.sum(positives * (1 - score) ** 2 + negatives * score**2)
            / F.sum("row_count")
        ).alias("brier"),
    )


@job
def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's precision and recall at all alert thresholds, flagging the one with the best F1."""
    return precision_recall_curve(read_labelled_scores(spark, data_dir), RUN_AND_SPLIT)


@job
def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's ROC AUC, average precision and Brier score."""
    return rank_quality(read_labelled_scores(spark, data_dir), RUN_AND_SPLIT)


@job
def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each run's validation scores to calibrated fraud probabilities using isotonic regression."""
    counts = count_by_score(
        read_labelled_scores(spark, data_dir).filter(col("split_name") == VALID),
        ["run_id"],
    )
    fitted = with_isotonic_fit(
        counts,
        ["run_id"],
        "fraud_score",
        hits="frauds",
        trials="row_count",
        name="calibrated",
    )
    return fitted.select(*counts.columns, "calibrated")
