"""Tests for customer profile upserts and customer segmentation."""

import numpy as np
import pytest

from swipewatch.plans.profiles.estimation import segment_customers
from swipewatch.plans.profiles.updates import upsert_customer_profiles
from swipewatch.sources.tables import CUSTOMERS, PROFILE_UPDATES
from tests.support import (
    assert_matches_sql,
    copy_tables,
    append_rows,
    load,
    sorted_tuples,
)


def test_stale_updates_do_not_overwrite_newer_or_restore_deleted_profiles(
    spark, awkward_dir, tmp_path, output_dir
):
    updates_desc = load(awkward_dir, PROFILE_UPDATES).sort_by(
        [("valid_from", "descending")]
    )
    for i, updates in enumerate(
        [updates_desc[:100], updates_desc[100:], updates_desc[150:]]
    ):
        input_dir = copy_tables(awkward_dir, tmp_path / f"delivery-{i}", CUSTOMERS)
        append_rows(input_dir, PROFILE_UPDATES, updates)
        merged_df = upsert_customer_profiles(spark, input_dir, output_dir)
    assert_matches_sql(merged_df, awkward_dir, "upsert_customer_profiles")


@pytest.mark.parametrize("folder", ["tiny_dir", "sample_dir", "awkward_dir"])
def test_segments_are_compact_and_numbered_by_lowest_customer_id(
    spark, request, folder
):
    segments_pdf = (
        segment_customers(spark, request.getfixturevalue(folder))
        .toPandas()
        .sort_values("customer_id")
    )
    points = segments_pdf[["amount_z", "rate_z"]]
    assert [*points.mean(), *points.std()] == pytest.approx([0, 0, 1, 1], abs=1e-9)
    assert list(segments_pdf.segment_no.unique()) == [0, 1, 2, 3, 4]
    centroids = points.groupby(segments_pdf.segment_no).mean().to_numpy()
    distances = np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2)
    assert list(segments_pdf.centre_distance) == pytest.approx(
        distances[np.arange(len(segments_pdf)), segments_pdf.segment_no]
    )
    assert (distances.argmin(axis=1) == segments_pdf.segment_no).mean() >= 0.95
    assert (segments_pdf.centre_distance**2).sum() <= 0.4 * (
        points.to_numpy() ** 2
    ).sum()


@pytest.mark.parametrize("kinds", [1, 2, 5])
def test_segment_count_is_limited_by_distinct_profile_count(spark, data_dir, kinds):
    rows = [
        {
            "customer_id": customer_id,
            "mean_amount": customer_id % kinds,
            "mean_nb_tx_per_day": 0.1,
        }
        for customer_id in range(12)
    ]
    append_rows(data_dir, CUSTOMERS, rows)
    segments_df = segment_customers(spark, data_dir).select(
        "customer_id", "segment_no", "rate_z"
    )
    assert sorted_tuples(segments_df) == [
        (customer_id, customer_id % kinds, 0.0) for customer_id in range(12)
    ]
