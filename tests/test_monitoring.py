"""Tests for sketch error bounds and anomaly detection."""

from datetime import date, datetime

import numpy as np
import pyarrow.compute as pc
import pytest

from swipewatch.plain_sql import load_sql
from swipewatch.plans.investigation.anomalies import anomaly_scores
from swipewatch.plans.monitoring.distributions import (
    feature_correlations,
    feature_quantile_bins,
)
from swipewatch.plans.monitoring.volumes import (
    distinct_cards_per_terminal,
    heavy_hitters,
)
from swipewatch.sources.stored_table import StoredTable
from swipewatch.sources.tables import CUSTOMERS, TERMINALS, TRANSACTIONS
from tests.support import (
    NO_COALESCING,
    assert_matches_sql,
    copy_tables,
    append_rows,
    first_row,
    load,
    run_duckdb_query,
    settings,
    sorted_tuples,
)

EXACT_CARD_COUNTS_SQL = f"""
    WITH tx AS ({load_sql("distinct_transactions")})
    SELECT terminal_id, batch_start, count(*) AS transactions, count(DISTINCT customer_id) AS batch_cards,
           (SELECT count(DISTINCT past.customer_id) FROM tx AS past
            WHERE past.terminal_id = tx.terminal_id AND past.batch_start <= tx.batch_start) AS cards_to_date
    FROM tx WHERE terminal_id IS NOT NULL GROUP BY terminal_id, batch_start"""


def assert_card_counts_are_close(estimates_df, data_dir):
    for estimate, exact in zip(
        sorted_tuples(estimates_df),
        sorted_tuples(run_duckdb_query(data_dir, EXACT_CARD_COUNTS_SQL)),
        strict=True,
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.03, abs=1)


@pytest.mark.parametrize("folder", ["awkward_dir", "larger_dir"])
def test_bin_edges_are_observed_values_within_quantile_error_bounds(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    inputs_pdf = run_duckdb_query(data_dir, load_sql("model_inputs")).to_pandas()
    edges_pdf = feature_quantile_bins(spark, data_dir).toPandas().sort_values("edge_no")
    assert len(edges_pdf) == 8 * 31
    for input_name, input_edges in edges_pdf.groupby("input_name"):
        values = np.sort(inputs_pdf[input_name][np.isfinite(inputs_pdf[input_name])])
        count_below, count_at_or_below = (
            np.searchsorted(values, input_edges.edge_value, side)
            for side in ("left", "right")
        )
        assert input_edges.edge_value.is_monotonic_increasing
        assert (input_edges.value_count == len(values)).all()
        assert (count_below < count_at_or_below).all()
        assert (
            count_below <= (input_edges.edge_no / 32 + 0.001) * len(values) + 1
        ).all()
        assert (
            count_at_or_below >= (input_edges.edge_no / 32 - 0.001) * len(values) - 1
        ).all()


def test_constant_feature_has_undefined_correlation(spark, tiny_dir, data_dir):
    append_rows(
        data_dir,
        CUSTOMERS,
        [{**row, "mean_amount": 0.1} for row in load(tiny_dir, CUSTOMERS).to_pylist()],
    )
    copy_tables(tiny_dir, data_dir, TRANSACTIONS, TERMINALS)
    with settings(spark, NO_COALESCING):
        assert_matches_sql(
            feature_correlations(spark, data_dir), data_dir, "feature_correlations"
        )


def test_sketches_update_incrementally_without_older_transactions(
    spark, awkward_dir, tmp_path, output_dir
):
    transactions = load(awkward_dir, TRANSACTIONS)
    is_new = pc.field("tx_datetime") >= datetime(2025, 4, 6)
    append_rows(tmp_path / "older", TRANSACTIONS, transactions.filter(~is_new))
    append_rows(tmp_path / "newer", TRANSACTIONS, transactions.filter(is_new))
    distinct_cards_per_terminal(spark, str(tmp_path / "older"), output_dir)
    assert_card_counts_are_close(
        distinct_cards_per_terminal(
            spark, str(tmp_path / "newer"), output_dir, date(2025, 4, 6)
        ),
        awkward_dir,
    )


def test_counts_stay_correct_after_late_rows_replays_and_failed_write(
    spark, sample_dir, tmp_path, output_dir, monkeypatch
):
    transactions = load(sample_dir, TRANSACTIONS)
    is_later = pc.field("received_at") >= datetime(2025, 1, 26)
    first_dir = str(tmp_path / "first")
    second_dir = str(tmp_path / "second")
    append_rows(first_dir, TRANSACTIONS, transactions.filter(~is_later))
    append_rows(second_dir, TRANSACTIONS, transactions.filter(is_later))
    append_rows(second_dir, TRANSACTIONS, transactions.slice(0, 500))
    distinct_cards_per_terminal(spark, first_dir, output_dir)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(StoredTable, "replace_partitions", lambda *_, **__: 1 / 0)
        distinct_cards_per_terminal(spark, second_dir, output_dir)
    for input_dir in (first_dir, second_dir):
        assert_card_counts_are_close(
            distinct_cards_per_terminal(spark, input_dir, output_dir), sample_dir
        )


def test_distinct_card_estimate_is_accurate_at_high_cardinality(spark, data_dir):
    rows = [
        {
            "transaction_id": tx_id,
            "tx_datetime": datetime(2025, 1, 1 + tx_id // 5000),
            "customer_id": tx_id % 70_000,
            "terminal_id": 1,
        }
        for tx_id in range(100_000)
    ]
    append_rows(data_dir, TRANSACTIONS, rows)
    assert_card_counts_are_close(distinct_cards_per_terminal(spark, data_dir), data_dir)


def assert_heavy_hitters_are_close(spark, data_dir):
    estimated_counts = {
        row[:4]: row[4] for row in sorted_tuples(heavy_hitters(spark, data_dir))
    }
    exact_counts = {
        row[:4]: row[4]
        for row in sorted_tuples(run_duckdb_query(data_dir, load_sql("entity_counts")))
    }
    assert estimated_counts.keys() >= {
        entity for entity, count in exact_counts.items() if count >= 0.005 * entity[3]
    }
    for entity, estimate in estimated_counts.items():
        assert (
            0.004 * entity[3]
            <= exact_counts[entity]
            <= estimate
            <= exact_counts[entity] + 0.001 * entity[3]
        )


@pytest.mark.parametrize("folder", ["tiny_dir", "awkward_dir", "larger_dir"])
def test_heavy_hitters_are_complete_and_within_error_bounds(spark, request, folder):
    assert_heavy_hitters_are_close(spark, request.getfixturevalue(folder))


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(
    spark, data_dir
):
    rows = [
        {
            "transaction_id": tx_id,
            "tx_datetime": datetime(2025, 1, 1),
            "customer_id": tx_id % 100 if tx_id < 50_000 else tx_id,
            "terminal_id": tx_id % 100 if tx_id < 39_000 else tx_id,
        }
        for tx_id in range(100_000)
    ]
    append_rows(data_dir, TRANSACTIONS, rows)
    assert_heavy_hitters_are_close(spark, data_dir)


def test_top_percentile_of_unsupervised_anomaly_scores_has_elevated_fraud_rate(
    spark, sample_dir
):
    fraud_rates_sql = f"""
        SELECT avg(tx_fraud) FILTER (anomaly_rank <= 200), avg(tx_fraud)
        FROM scored JOIN ({load_sql("distinct_transactions")}) USING (transaction_id)"""
    anomaly_fraud_rate, overall_fraud_rate = first_row(
        sample_dir, fraud_rates_sql, scored=anomaly_scores(spark, sample_dir)
    )
    assert anomaly_fraud_rate >= 5 * overall_fraud_rate


@pytest.mark.usefixtures("as_if_large")
def test_every_transaction_is_ranked_despite_missing_values(spark, awkward_dir):
    scored_pdf = (
        anomaly_scores(spark, awkward_dir).toPandas().sort_values("anomaly_rank")
    )
    (transaction_count,) = first_row(
        awkward_dir, "SELECT count(DISTINCT transaction_id) FROM card_transactions"
    )
    assert list(scored_pdf.anomaly_rank) == list(range(1, transaction_count + 1))
    assert np.isfinite(scored_pdf.anomaly_score).all()
    assert scored_pdf.anomaly_score.is_monotonic_decreasing
    amount_outliers = scored_pdf[scored_pdf.transaction_id.isin([11, 12])]
    assert amount_outliers.top_signal.str.startswith("amount").all()
    assert (amount_outliers.anomaly_rank <= transaction_count / 10).all()
