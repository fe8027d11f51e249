"""Tests for training runs, the model registry and the weekly training cycle."""

import math
from datetime import date

import pyarrow.compute as pc
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql.functions import col

from swipewatch.ml.registry import Registry
from swipewatch.operators.sampling import split_name
from swipewatch.plain_sql import load_sql
from swipewatch.plans.evaluation.history import list_runs, run_history
from swipewatch.plans.features.table import build_features
from swipewatch.plans.landing.inbound import process_landed_batches
from swipewatch.plans.preparation.labelling import apply_rules
from swipewatch.plans.preparation.purchases import finalize
from swipewatch.plans.scoring.transactions import score_transactions
from swipewatch.plans.training import runs
from swipewatch.plans.training.cycle import weekly_cycle
from swipewatch.sources.stored_table import CsvExport, Pointer
from swipewatch.sources.tables import (
    CUSTOMERS,
    FOREST_NODES,
    PURCHASES,
    REPORTS,
    TERMINALS,
    TRANSACTIONS,
)
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    assert_same_rows,
    copy_tables,
    append_rows,
    first_row,
    load,
    run_duckdb_query,
    settings,
    sorted_tuples,
)


def test_split_ratio_holds_for_each_label_and_day(spark, sample_dir):
    split_df = runs.train_valid_split(spark, sample_dir)
    labelled_sql = "SELECT DISTINCT transaction_id, tx_fraud FROM card_transactions WHERE tx_fraud IN (0, 1)"
    assert_same_rows(
        split_df.drop("split_name"), run_duckdb_query(sample_dir, labelled_sql)
    )
    group_counts_sql = f"""
        SELECT count(*) AS size, count(*) FILTER (split_name = 'train') AS in_train
        FROM split JOIN ({load_sql("distinct_transactions")}) USING (transaction_id, tx_fraud)
        GROUP BY GROUPING SETS ((), (tx_fraud), (tx_date))"""
    for group_size, train_count in sorted_tuples(
        run_duckdb_query(sample_dir, group_counts_sql, split=split_df)
    ):
        assert abs(train_count - 0.8 * group_size) <= 2 * math.sqrt(group_size) + 3


@pytest.fixture(scope="module")
def trained(spark, sample_dir, tmp_path_factory):
    registry_dir = str(tmp_path_factory.mktemp("registry"))
    return registry_dir, runs.train_and_evaluate(spark, sample_dir, registry_dir)


def test_forest_scores_fraud_higher_than_genuine_on_validation_set(trained):
    mean_by_label = dict(
        trained[1]
        .where("split_name = 'valid'")
        .groupBy("tx_fraud")
        .avg("probability")
        .collect()
    )
    assert mean_by_label[1] >= 1.5 * mean_by_label[0]


def test_run_logs_pr_auc_and_quarantines_unusable_rows(spark, sample_dir, trained):
    registry_dir, scored_df = trained
    registry = Registry(spark, registry_dir)
    metrics = dict(
        registry.metrics(registry.run_ids()).select("metric_name", "value").collect()
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="prediction", labelCol="tx_fraud", metricName="areaUnderPR"
    )
    for split in ("train", "valid"):
        split_df = scored_df.where(col("split_name") == split)
        assert (
            metrics[f"{split}_areaUnderPR"]
            == split_df.first().area_under_pr
            == pytest.approx(evaluator.evaluate(split_df))
        )
    inputs_sql = load_sql("model_inputs")
    usable_rows = run_duckdb_query(
        sample_dir,
        f"SELECT transaction_id, tx_fraud FROM ({inputs_sql}) WHERE is_usable",
    )
    assert_same_rows(scored_df.select("transaction_id", "tx_fraud"), usable_rows)
    (unusable_count,) = first_row(
        sample_dir, f"SELECT count(*) FROM ({inputs_sql}) WHERE NOT is_usable"
    )
    assert (
        metrics["unusable_rows"]
        == spark.read.parquet(f"{registry_dir}/unusable")
        .dropna(subset="reason")
        .count()
        == unusable_count
    )


def test_run_exports_validation_labels_and_predictions(spark, trained):
    registry_dir, scored_df = trained
    expected_df = scored_df.where("split_name = 'valid'").select(
        col("tx_fraud").alias("TX_FRAUD"), "prediction"
    )
    assert_same_rows(
        CsvExport(spark, f"{registry_dir}/validation_predictions").read(), expected_df
    )


def test_scoring_jobs_load_the_published_model(spark, sample_dir, trained):
    registry_dir, scored_df = trained
    served_df = score_transactions(spark, sample_dir, registry_dir=registry_dir).join(
        scored_df, "transaction_id", "left_semi"
    )
    assert_same_rows(
        *(df.select("transaction_id", "probability") for df in (served_df, scored_df))
    )


def test_fitted_reloaded_and_published_models_produce_same_scores(spark, awkward_dir):
    scores = runs.model_save_load(spark, awkward_dir).toPandas()
    assert scores.fitted_probability.nunique() > 10
    assert list(scores.reloaded_probability) == list(scores.fitted_probability)
    assert list(scores.published_probability) == pytest.approx(
        list(scores.fitted_probability), abs=1e-12
    )


def test_training_is_deterministic_across_query_plans(spark, tiny_dir):
    nodes_df = runs.fit_random_forest(spark, tiny_dir).drop("model_id")
    assert nodes_df.where("node_no = 0").count() == 10
    with settings(spark, LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(
            runs.fit_random_forest(spark, tiny_dir).drop("model_id"), nodes_df
        )


def test_single_validation_row_is_reassigned_to_training(
    spark, sample_dir, data_dir, trained
):
    tx_id = (
        trained[1].where("split_name = 'valid' AND tx_fraud = 1").first().transaction_id
    )
    append_rows(
        data_dir,
        TRANSACTIONS,
        load(sample_dir, TRANSACTIONS).filter(pc.field("transaction_id") == tx_id),
    )
    copy_tables(sample_dir, data_dir, CUSTOMERS, TERMINALS)
    assert sorted_tuples(runs.train_and_evaluate(spark, data_dir)) == [
        (tx_id, 1, "train", 1.0, 1.0, 1.0)
    ]


def test_latest_run_becomes_current_and_can_be_rolled_back(spark, tiny_dir, output_dir):
    process_landed_batches(spark, tiny_dir, output_dir)
    for model_name, batch in (
        ("a", "02_02_2025-08_02_2025"),
        ("b", "09_02_2025-15_02_2025"),
    ):
        runs.train_model(
            spark,
            f"{output_dir}/landed_features/batch_name={batch}",
            output_dir,
            model_name,
        )
    registry = Registry(spark, output_dir)
    first, second = registry.releases()
    assert registry.current_forest().model_id == second.model_id
    assert second.run_name.endswith("09_02_2025-15_02_2025")
    for _ in range(2):
        registry.publish(registry.run_ids("a")[0], first.run_name)
    *previous_releases, restored = registry.releases()
    assert previous_releases == [first, second] and restored.model_id not in (
        first.model_id,
        second.model_id,
    )
    assert_same_rows(
        *(
            registry.nodes(release.model_id).drop("model_id")
            for release in (first, restored)
        )
    )
    assert (
        FOREST_NODES.delivered(spark, output_dir).count()
        == FOREST_NODES.read(spark, output_dir).count()
    )
    history = list_runs(spark, output_dir).orderBy("published_at").collect()
    expected = [
        (first.model_id, False),
        (second.model_id, False),
        (restored.model_id, True),
    ]
    assert [(run.run_id, run.is_current) for run in history] == expected
    assert history[0].train_area == history[2].train_area is not None


def test_only_one_row_is_reassigned_to_empty_training_split(spark, sample_dir):
    features_df = build_features(spark, sample_dir).where(split_name() == "valid")
    assert (
        dict(
            runs.split_features(features_df)[0].groupBy("split_name").count().collect()
        )["train"]
        == 1
    )


def test_run_history_is_idempotent(spark, tiny_dir, output_dir):
    run_history(spark, tiny_dir, output_dir)
    history_df = run_history(spark, tiny_dir, output_dir)
    assert_matches_sql(history_df, tiny_dir, "run_history")
    assert (
        history_df.where("is_current").first().run_id
        == Registry(spark, output_dir).current_forest().model_id
    )


def test_failed_cycle_resumes_without_skipping_or_repeating_batches(
    spark, awkward_dir, output_dir, monkeypatch
):
    assert (
        weekly_cycle(spark, awkward_dir, output_dir, until=date(2025, 3, 9)).count()
        == 1
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Registry, "publish", lambda *_: 1 / 0)
        weekly_cycle(spark, awkward_dir, output_dir)
    cursor = Pointer(spark, f"{output_dir}/cycle/cursor")
    assert cursor.get()["next_start"] == "2025-03-09"

    summary_df = weekly_cycle(spark, awkward_dir, output_dir)
    expected_sql = f"""
        SELECT start_date,
               strftime(min(tx_datetime), '%d_%m_%Y-') || strftime(max(tx_datetime), '%d_%m_%Y') AS batch_name,
               start_date + 7 AS next_start, count(*) AS feature_rows
        FROM ({load_sql("numbered_purchases")}) GROUP BY start_date"""
    assert_same_rows(
        summary_df.select(*summary_df.columns[:4]),
        run_duckdb_query(awkward_dir, expected_sql),
    )
    assert cursor.get()["next_start"] == "2025-03-30"
    batches = summary_df.orderBy("start_date").collect()
    published_batch_names = [
        release.run_name.split()[-1]
        for release in Registry(spark, output_dir).releases()
    ]
    assert published_batch_names == [batch.batch_name for batch in batches]

    finalized_df = finalize(
        *(table.read(spark, awkward_dir) for table in (PURCHASES, CUSTOMERS, TERMINALS))
    )
    for batch in batches:
        labelled_batch_df = apply_rules(
            finalized_df.where(col("start_date") == batch.start_date),
            REPORTS.read(spark, awkward_dir),
        )
        assert batch.frauds == labelled_batch_df.where("tx_fraud = 1").count()
        assert 0 <= batch.valid_area <= 1
        assert 0 <= batch.train_area <= 1
