"""Tests that synthetic data is deterministic and follows the expected distributions."""

import math
from datetime import date, datetime

import numpy as np
import pytest

from swipewatch.operators.spatial import Neighbourhoods
from swipewatch.plain_sql import load_sql
from swipewatch.plans.preparation import reach, synthesis
from swipewatch.sources.tables import CUSTOMERS, PURCHASES, TERMINALS
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    copy_tables,
    append_rows,
    first_row,
    run_duckdb_query,
    settings,
    sorted_tuples,
)

# Fraction of candidate transactions whose sampled time falls within the day.
RETAINED_FRACTION = 0.9692


def test_profiles_are_uniform_and_depend_only_on_id(spark, tiny_dir, larger_dir):
    profiles_df = synthesis.assign_profiles(spark, larger_dir)
    customers, terminals = (
        profiles_df.where(f"entity_kind = '{kind}'").toPandas()
        for kind in ("customer", "terminal")
    )
    expected_counts = first_row(
        larger_dir,
        "SELECT count(DISTINCT customer_id), count(DISTINCT terminal_id) FROM card_transactions",
    )
    assert (len(customers), len(terminals)) == expected_counts
    scaled_coords = [pdf[axis] / 100 for pdf in (customers, terminals) for axis in "xy"]
    for sample in [
        *scaled_coords,
        (customers.mean_amount - 5) / 95,
        customers.mean_nb_tx_per_day / 4,
    ]:
        assert np.abs(
            np.sort(sample) - np.linspace(0, 1, len(sample))
        ).max() < 2 / math.sqrt(len(sample))
    assert (customers.std_amount * 2 == customers.mean_amount).all()
    assert terminals.mean_amount.isna().all()
    assert set(sorted_tuples(synthesis.assign_profiles(spark, tiny_dir))) & set(
        sorted_tuples(profiles_df)
    )


def test_expanded_transactions_have_sequential_ids_and_are_within_radius(
    spark, awkward_dir
):
    expanded = synthesis.expand_transactions(spark, awkward_dir).toArrow()
    rows = sorted_tuples(expanded)
    assert [row[0] for row in rows] == list(range(len(rows)))
    assert [row[1:] for row in rows] == sorted(row[1:] for row in rows)
    assert {row[2:4] for row in rows} <= {
        row[:2]
        for row in sorted_tuples(run_duckdb_query(awkward_dir, load_sql("radius_join")))
    }
    for _, tx_datetime, _, _, amount in rows:
        assert datetime(2018, 4, 1) < tx_datetime < datetime(2018, 4, 8)
        assert 0 <= amount == round(amount, 2)
    with settings(spark, LARGE_DATA_SETTINGS):
        assert_same_rows(synthesis.expand_transactions(spark, awkward_dir), expanded)


def test_expansion_matches_profile_distributions_even_at_high_rate(spark, data_dir):
    profile = {
        "x_customer_id": 0,
        "y_customer_id": 0,
        "mean_amount": 80,
        "std_amount": 10,
    }
    rates = [3000.5, *[2.5] * 1000]
    append_rows(
        data_dir,
        CUSTOMERS,
        [
            {"customer_id": i, "mean_nb_tx_per_day": rate, **profile}
            for i, rate in enumerate(rates)
        ],
    )
    append_rows(
        data_dir,
        TERMINALS,
        [{"terminal_id": i, "x_terminal_id": i, "y_terminal_id": 0} for i in range(9)],
    )
    transactions = synthesis.expand_transactions(spark, data_dir).toPandas()
    counts_by_customer = transactions.groupby("customer_id").size()
    assert counts_by_customer[0] == pytest.approx(
        7 * RETAINED_FRACTION * rates[0], rel=0.03
    )
    assert counts_by_customer[1:].mean() == pytest.approx(
        7 * RETAINED_FRACTION * 2.5, rel=0.03
    )
    assert counts_by_customer[1:].var() == pytest.approx(
        7 * RETAINED_FRACTION * 2.5, rel=0.15
    )
    assert (
        transactions.tx_amount.mean(),
        transactions.tx_amount.std(),
    ) == pytest.approx((80, 10), rel=0.02)
    assert transactions.tx_datetime.dt.hour.mean() == pytest.approx(11.5, abs=0.1)
    assert transactions.terminal_id.value_counts(
        normalize=True
    ).to_dict() == pytest.approx(dict.fromkeys(range(5), 0.2), abs=0.01)


def test_daily_sample_covers_all_but_last_day_and_is_independent_of_other_days(
    spark, sample_dir, data_dir
):
    copy_tables(sample_dir, data_dir, CUSTOMERS, TERMINALS)
    purchase = {
        "purchase_id": 1,
        "start_date": date(2025, 1, 5),
        "tx_time_days": 1,
        "customer_id": 1,
    }
    append_rows(data_dir, PURCHASES, [purchase])
    assert synthesis.daily_entity_sample(spark, data_dir).isEmpty()

    append_rows(
        data_dir, PURCHASES, [{**purchase, "purchase_id": 2, "tx_time_days": 3}]
    )
    schedule = sorted_tuples(synthesis.daily_entity_sample(spark, data_dir))
    draws = [
        ("customer", 1),
        ("customer", 2),
        ("customer", 3),
        ("terminal", 1),
        ("terminal", 2),
    ]
    assert [row[:3] for row in schedule] == [
        (date(2025, 1, day), *draw) for day in (6, 7) for draw in draws
    ]
    assert set(schedule) <= set(
        sorted_tuples(synthesis.daily_entity_sample(spark, sample_dir))
    )


def test_dense_area_is_sampled_uniformly_without_enumerating_pairs(spark, data_dir):
    profile = {
        "x_customer_id": 1,
        "y_customer_id": 1,
        "mean_amount": 80,
        "std_amount": 10,
        "mean_nb_tx_per_day": 3,
    }
    append_rows(
        data_dir, CUSTOMERS, [{"customer_id": i, **profile} for i in range(2000)]
    )
    x_coords = [0.5] * 1500 + [5.5] * 450 + [-1.0] * 50 + [9.0] * 1000
    terminal_rows = [
        {"terminal_id": i, "x_terminal_id": x, "y_terminal_id": 1}
        for i, x in enumerate(x_coords)
    ]
    append_rows(data_dir, TERMINALS, terminal_rows)
    customer_points_df = reach.customer_points(CUSTOMERS.read(spark, data_dir))
    choices_df = Neighbourhoods(
        customer_points_df, reach.terminal_points(TERMINALS.read(spark, data_dir)), 5
    ).choices
    assert sorted_tuples(
        choices_df.selectExpr("size(_singles)", "size(_boxes)", "_reached").distinct()
    ) == [(50, 2, 2000)]
    tx_counts = np.bincount(
        synthesis.expand_transactions(spark, data_dir).toPandas().terminal_id
    )
    assert len(tx_counts) == 2000 and tx_counts.min() > 0
    assert tx_counts.var() == pytest.approx(tx_counts.mean(), rel=0.15)
    assert [
        group.mean() for group in np.split(tx_counts, [1500, 1950])
    ] == pytest.approx([7 * RETAINED_FRACTION * 3] * 3, rel=0.1)
