"""Test run tables, exports and statistical estimates that cannot be expressed in plain SQL."""

from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql.functions import col

from swipewatch.plain_sql import load_sql
from swipewatch.plans.evaluation import curves, releases, runs
from swipewatch.plans.training.runs import train_valid_split
from swipewatch.sources.stored_table import CsvExport
from swipewatch.sources.tables import RUN_SCORES, TRANSACTIONS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    copy_tables,
    append_rows,
    load,
    run_duckdb_query,
    sorted_tuples,
)


@pytest.fixture
def one_run_dir(sample_dir, data_dir):
    """Return a data directory with the sample transactions and only the validation scores of run 101."""
    scores = load(sample_dir, RUN_SCORES)
    append_rows(
        data_dir,
        RUN_SCORES,
        scores.filter(
            (pc.field("run_id") == 101) & (pc.field("split_name") == "valid")
        ),
    )
    return copy_tables(sample_dir, data_dir, TRANSACTIONS)


def test_rewriting_run_metrics_overwrites_only_that_run(
    spark, sample_dir, one_run_dir, output_dir
):
    initial_df = runs.run_metrics_table(spark, sample_dir, output_dir)
    updated_df = runs.run_metrics_table(spark, one_run_dir, output_dir)
    assert_same_rows(
        updated_df, initial_df.where("run_id <> 101 OR split_name = 'valid'")
    )


def test_export_fully_overwrites_previous_export(
    spark, sample_dir, one_run_dir, output_dir
):
    runs.prediction_export(spark, sample_dir, output_dir)
    assert_matches_sql(
        runs.prediction_export(spark, one_run_dir, output_dir),
        one_run_dir,
        "prediction_export",
    )
    files = Path(CsvExport(spark, f"{output_dir}/run_predictions").folder()).glob(
        "*/*.csv"
    )
    assert {(file.parent.name, file.read_text().splitlines()[0]) for file in files} == {
        ("run_id=101", "TX_FRAUD,prediction")
    }


def test_current_model_pr_auc_matches_sql_for_each_split(spark, tiny_dir):
    expected_sql = f"""
        SELECT split_name, {load_sql("confusion_counts")}, {load_sql("hard_pr_area")} AS area_under_pr
        FROM split
        JOIN (SELECT *, prediction = 1 AS is_alert FROM ({load_sql("score_transactions")})) USING (transaction_id)
        GROUP BY split_name"""
    assert_same_rows(
        releases.area_under_pr(spark, tiny_dir),
        run_duckdb_query(
            tiny_dir, expected_sql, split=train_valid_split(spark, tiny_dir)
        ),
    )


@pytest.mark.usefixtures("as_if_large")
def test_calibration_matches_spark_ml_isotonic_regression(spark, awkward_dir):
    calibrated_pdf = curves.calibrate_scores(spark, awkward_dir).toPandas()
    scores_df = runs.read_labelled_scores(spark, awkward_dir).where(
        "split_name = 'valid'"
    )
    assert calibrated_pdf.row_count.sum() == scores_df.count()
    for run_id, points in calibrated_pdf.groupby("run_id"):
        model = IsotonicRegression(featuresCol="fraud_score", labelCol="tx_fraud").fit(
            scores_df.where(col("run_id") == run_id)
        )
        assert list(points.calibrated) == pytest.approx(
            [model.predict(score) for score in points.fraud_score]
        )


def test_confidence_intervals_agree_with_row_level_bootstrap(spark, sample_dir):
    def pr_auc(is_fraud, is_alert):
        if not (is_fraud.any() and is_alert.any()):
            return is_fraud.mean()
        precision = is_fraud[is_alert].mean()
        recall = is_alert[is_fraud].mean()
        return recall * precision + (1 - recall) * (precision + is_fraud.mean()) / 2

    intervals_df = runs.metric_confidence_intervals(spark, sample_dir)
    predictions_pdf = (
        run_duckdb_query(sample_dir, load_sql("prediction_export"))
        .to_pandas()
        .sort_values(["tx_fraud", "prediction"])
    )
    for run in intervals_df.collect():
        outcomes = predictions_pdf[predictions_pdf.run_id == run.run_id][
            ["tx_fraud", "prediction"]
        ].to_numpy(bool)
        bootstrap_aucs = [
            pr_auc(*sample.T)
            for sample in np.random.default_rng(1).choice(
                outcomes, (3000, len(outcomes))
            )
        ]
        assert (run.row_count, run.area_under_pr) == (
            len(outcomes),
            pytest.approx(pr_auc(*outcomes.T)),
        )
        assert (
            np.quantile(bootstrap_aucs, 0.01)
            <= run.area_low
            <= np.quantile(bootstrap_aucs, 0.05)
        )
        assert (
            np.quantile(bootstrap_aucs, 0.95)
            <= run.area_high
            <= np.quantile(bootstrap_aucs, 0.99)
        )
    assert sorted_tuples(
        runs.metric_confidence_intervals(spark, sample_dir)
    ) == sorted_tuples(intervals_df)
