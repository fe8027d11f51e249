"""Tests for purchase finalization and fraud labelling.

Deterministic output is compared with reference SQL; randomized output is checked against invariants.
"""

import math
from collections import Counter
from datetime import date, datetime, timedelta
from fractions import Fraction
from pathlib import Path

import pytest

from swipewatch.plain_sql import load_sql
from swipewatch.plans.preparation import labelling, purchases
from swipewatch.sources.stored_table import StoredTable
from swipewatch.sources.tables import PURCHASES, REPORTS, TRANSACTIONS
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

DAY_0 = date(2025, 1, 5)


@pytest.mark.usefixtures("as_if_large")
def test_finalized_purchases_are_numbered_and_partitioned_by_batch(
    spark, awkward_dir, output_dir
):
    finalized_df = purchases.finalize_purchases(spark, awkward_dir, output_dir)
    assert_matches_sql(
        finalized_df.drop("tx_amount"), awkward_dir, "numbered_purchases"
    )
    repaired_df = purchases.repair_amounts(spark, awkward_dir).join(
        finalized_df, "purchase_id", "left_semi"
    )
    assert_same_rows(
        *(df.select("purchase_id", "tx_amount") for df in (finalized_df, repaired_df))
    )
    assert len(list(Path(output_dir, "finalized").glob("start_date=*"))) == 3


def test_only_negative_amounts_are_resampled(spark, awkward_dir):
    for row in (
        purchases.repair_amounts(spark, awkward_dir)
        .fillna(math.nan, ["raw_amount", "mean_amount"])
        .collect()
    ):
        if -math.inf < row.raw_amount < 0 < row.mean_amount < math.inf:
            assert 0 <= row.tx_amount == round(row.tx_amount, 2) <= 2 * row.mean_amount
        else:
            assert row.tx_amount == row.rounded_amount


def test_resampled_amounts_are_uniformly_distributed(spark, larger_dir):
    sql = """
        SELECT avg(share), var_pop(share)
        FROM (SELECT tx_amount / mean_amount / 2 AS share FROM r WHERE raw_amount < 0)"""
    assert first_row(
        larger_dir, sql, r=purchases.repair_amounts(spark, larger_dir)
    ) == pytest.approx((1 / 2, 1 / 12), rel=0.08)


def test_fraud_rules_apply_in_order_and_amount_multipliers_compound(spark, data_dir):
    # Each case is (day, customer, terminal, amount), then the expected (scenario, pool count, amount).
    cases = [
        ((0, 0, 0, 220.0), (0, 0, 220.0)),
        ((0, 0, 0, 220.01), (1, 0, 220.01)),
        ((0, 1, 0, 100.0), (3, 1, 500.0)),
        ((1, 1, 7, 10.0), (3, 2, 250.0)),
        ((14, 1, 0, 40.0), (3, 1, 200.0)),
        ((15, 1, 0, 40.0), (0, 0, 40.0)),
        ((27, 0, 7, 300.0), (2, 0, 300.0)),
        ((28, 0, 7, math.nan), (0, 0, None)),
    ]
    columns = ("tx_time_days", "customer_id", "terminal_id", "tx_amount")
    rows = [
        dict(
            zip(columns, inputs, strict=True), purchase_id=purchase_id, start_date=DAY_0
        )
        for purchase_id, (inputs, _) in enumerate(cases)
    ]
    append_rows(data_dir, PURCHASES, rows * 2)
    reports = [
        {"report_id": 1, "start_date": DAY_0, "terminal_id": 7, "customer_id": 1},
        {"report_id": 2, "start_date": DAY_0, "customer_id": 1},
        {"report_id": 3, "start_date": DAY_0 + timedelta(1), "customer_id": 1},
        {"report_id": 4, "terminal_id": 0},
    ]
    append_rows(data_dir, REPORTS, reports)
    sample_all_rules = labelling.FraudRules(picked_share=Fraction(1))
    labelled_df = labelling.apply_rules(
        PURCHASES.read(spark, data_dir), REPORTS.read(spark, data_dir), sample_all_rules
    )
    actual = sorted_tuples(
        labelled_df.select(
            "purchase_id", "tx_fraud_scenario", "pool_count", "tx_amount"
        )
    )
    assert actual == [
        (purchase_id, *expected) for purchase_id, (_, expected) in enumerate(cases)
    ]


def test_labels_derive_from_exact_one_third_sample_of_each_pool(spark, awkward_dir):
    labelled_df = labelling.label_frauds(spark, awkward_dir)
    assert_matches_sql(
        labelled_df.select("purchase_id", "base_scenario", "pool_count"),
        awkward_dir,
        "rule_flags",
    )
    candidates = {
        row[:2]
        for row in sorted_tuples(
            run_duckdb_query(awkward_dir, load_sql("compromised_customer_window"))
        )
    }
    sampled = {
        (start_date, row.purchase_id)
        for row in labelled_df.collect()
        for start_date in row.picked_on
    }
    assert sampled <= candidates
    expected_sizes = Counter(
        {
            start_date: size // 3
            for start_date, size in Counter(
                start_date for start_date, _ in candidates
            ).items()
        }
    )
    assert Counter(start_date for start_date, _ in sampled) == expected_sizes
    assert (
        set(sorted_tuples(labelling.exact_fraction_sample(spark, awkward_dir)))
        == sampled
    )

    raw_amounts = {
        row["purchase_id"]: row["tx_amount"]
        for row in load(awkward_dir, PURCHASES).to_pylist()
    }
    for row in labelled_df.collect():
        amount = raw_amounts[row.purchase_id]
        is_finite = amount is not None and math.isfinite(amount)
        assert row.tx_amount == (
            pytest.approx(amount * 5 ** len(row.picked_on)) if is_finite else None
        )
        assert row.picked_on == sorted(row.picked_on)
        assert row.tx_fraud_scenario == (3 if row.picked_on else row.base_scenario)
        assert row.tx_fraud == (row.tx_fraud_scenario > 0)
    escalated_df = labelling.escalate_amounts(spark, awkward_dir)
    assert_same_rows(
        *(df.select("purchase_id", "tx_amount") for df in (escalated_df, labelled_df))
    )
    with settings(spark, LARGE_DATA_SETTINGS):
        assert_same_rows(labelling.label_frauds(spark, awkward_dir), labelled_df)


def test_scenario_counts_attribute_fraud_to_first_matching_rule(spark, awkward_dir):
    counts_df = labelling.fraud_scenario_counts(spark, awkward_dir)
    assert_matches_sql(counts_df.drop("by_customer"), awkward_dir, "rule_flag_counts")
    customer_rule_only_sql = """
        SELECT start_date, count(DISTINCT purchase_id) FILTER (base_scenario = 0 AND tx_fraud = 1) AS by_customer
        FROM raw_purchases JOIN labelled USING (purchase_id) GROUP BY start_date"""
    expected = run_duckdb_query(
        awkward_dir,
        customer_rule_only_sql,
        labelled=labelling.label_frauds(spark, awkward_dir),
    )
    assert_same_rows(counts_df.select("start_date", "by_customer"), expected)


def test_relabelling_rewrites_and_lists_only_changed_batches(
    spark, sample_dir, data_dir, output_dir
):
    copy_tables(sample_dir, data_dir, TRANSACTIONS)
    append_rows(data_dir, REPORTS, [])
    labelling.relabel_from_reports(spark, data_dir, output_dir)
    transactions_table = StoredTable(spark, f"{output_dir}/transactions", "batch_start")
    changed_batches_table = StoredTable(spark, f"{output_dir}/changed_batches")
    original_files = transactions_table.read([DAY_0]).inputFiles()

    (busiest_terminal_id,) = first_row(
        data_dir, "SELECT mode(terminal_id) FROM card_transactions"
    )
    append_rows(
        data_dir,
        REPORTS,
        [
            {
                "report_id": 1,
                "start_date": date(2025, 1, 20),
                "terminal_id": busiest_terminal_id,
            }
        ],
    )
    relabelled_df = labelling.relabel_from_reports(spark, data_dir, output_dir).drop(
        "changed"
    )
    assert sorted_tuples(changed_batches_table.read()) == [
        (date(2025, 1, 19),),
        (date(2025, 1, 26),),
    ]
    assert transactions_table.read([DAY_0]).inputFiles() == original_files
    assert_same_rows(
        transactions_table.read().select(*relabelled_df.columns), relabelled_df
    )

    assert (
        labelling.relabel_from_reports(spark, data_dir, output_dir)
        .filter("changed")
        .isEmpty()
    )
    assert changed_batches_table.read().isEmpty()

    late_row = {
        "transaction_id": -1,
        "tx_datetime": datetime(2025, 1, 21),
        "customer_id": 1,
        "terminal_id": busiest_terminal_id,
    }
    append_rows(data_dir, TRANSACTIONS, [late_row])
    changed_df = labelling.relabel_from_reports(spark, data_dir, output_dir).filter(
        "changed"
    )
    assert sorted_tuples(changed_df) == [(-1, date(2025, 1, 19), 1, 2, True)]
