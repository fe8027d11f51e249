"""Test challenger models and hyperparameter tuning on held-out data."""

from datetime import datetime

import numpy as np
import pytest

from swipewatch.ml.registry import Registry
from swipewatch.plain_sql import load_sql
from swipewatch.plans.training import selection
from swipewatch.sources.tables import CUSTOMERS, TERMINALS, TRANSACTIONS
from tests.support import (
    assert_same_rows,
    copy_tables,
    append_rows,
    first_row,
    load,
    run_duckdb_query,
)

USABLE_ROWS_SQL = f"""(
    SELECT *, dense_rank() OVER (ORDER BY batch_start DESC) <= 2 AS is_test
    FROM ({load_sql("model_inputs")}) WHERE is_usable
)"""


def lift(scored_df, column="probability"):
    """Return the ratio of the mean score of fraudulent transactions to that of legitimate ones."""
    means = dict(scored_df.groupBy("tx_fraud").avg(column).collect())
    return means[1] / means[0]


def relabelled_copy(source_dir, data_dir, label_fn):
    rows = load(source_dir, TRANSACTIONS).to_pylist()
    append_rows(
        data_dir,
        TRANSACTIONS,
        [
            {
                **row,
                "tx_fraud": (
                    row["tx_fraud"] if row["tx_fraud"] is None else label_fn(row)
                ),
            }
            for row in rows
        ],
    )
    return copy_tables(source_dir, data_dir, CUSTOMERS, TERMINALS)


@pytest.mark.parametrize("job", [selection.walk_forward_backtest])
def test_last_week_labels_do_not_leak_into_probabilities(
    spark, tiny_dir, data_dir, job
):
    relabelled_copy(
        tiny_dir,
        data_dir,
        lambda row: row["tx_fraud"] ^ (row["tx_datetime"] >= datetime(2025, 1, 26)),
    )
    assert_same_rows(
        *(job(spark, input_dir).drop("tx_fraud") for input_dir in (tiny_dir, data_dir))
    )


def test_walk_forward_scores_every_week_with_prior_week_data(spark, sample_dir):
    scored_df = selection.walk_forward_backtest(spark, sample_dir)
    expected_sql = f"""
        SELECT transaction_id, batch_start, batch_start - 7 AS trained_on, tx_fraud FROM {USABLE_ROWS_SQL}
        WHERE trained_on IN (SELECT batch_start FROM {USABLE_ROWS_SQL})"""
    assert_same_rows(
        scored_df.drop("probability", "prediction"),
        run_duckdb_query(sample_dir, expected_sql),
    )
    assert lift(scored_df) >= 1.5


def test_tuning_records_every_trial_and_saves_only_best_model(
    spark, sample_dir, output_dir
):
    results = (
        selection.tune_forest(spark, sample_dir, output_dir)
        .orderBy("max_depth", "max_bins")
        .collect()
    )
    (best,) = (row for row in results if row.is_best)
    usable_rows, fraud_rate = first_row(
        sample_dir, f"SELECT count(*), avg(tx_fraud) FROM {USABLE_ROWS_SQL}"
    )
    assert best == max(results, key=lambda row: row.average_precision)
    assert best.average_precision >= 2 * fraud_rate
    assert (best.usable_rows, best.valid_rows) == (
        usable_rows,
        pytest.approx(0.2 * usable_rows, rel=0.05),
    )
    registry = Registry(spark, output_dir)
    assert len(registry.run_ids()) == len(results) == 6
    (saved_run_id,) = filter(registry.has_model, registry.run_ids())
    forest = registry.load_model(saved_run_id).stages[-1]
    assert (forest.getMaxDepth(), forest.getMaxBins()) == (
        best.max_depth,
        best.max_bins,
    )
