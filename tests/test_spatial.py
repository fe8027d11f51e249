"""Tests for spatial neighbour searches, using hand-picked coordinates and dense grid cells."""

import pytest

from swipewatch.operators.spatial import BOX_POINTS_SETTING
from swipewatch.plans.investigation.geography import fraud_hotspots, terminal_clusters
from swipewatch.plans.preparation.purchases import filter_valid_transactions
from swipewatch.plans.preparation.reach import (
    nearest_terminals,
    radius_join,
    terminals_per_customer,
)
from swipewatch.sources.tables import CUSTOMERS, TERMINALS
from tests.support import assert_matches_sql, append_rows, settings, sorted_tuples


def place(data_dir, homes, terminals):
    for table, entity, points in (
        (CUSTOMERS, "customer", homes),
        (TERMINALS, "terminal", terminals),
    ):
        rows = [
            {f"{entity}_id": i, f"x_{entity}_id": x, f"y_{entity}_id": y}
            for i, (x, y) in enumerate(points)
        ]
        append_rows(data_dir, table, rows)


def test_radius_search_excludes_boundary_and_spans_grid_cells(spark, data_dir):
    place(
        data_dir,
        homes=[(0, 0), (50, 50), (4.9, 4.9), (None, 1)],
        terminals=[(3, 4), (1, 1), (5.1, 5.1)],
    )
    assert sorted_tuples(terminals_per_customer(spark, data_dir)) == [
        (0, [1], 1),
        (1, [], 0),
        (2, [0, 2], 2),
        (3, [], 0),
    ]


def test_extreme_coordinates_match_correctly(spark, data_dir):
    place(
        data_dir,
        homes=[(1e308, -1e308), (-1e-300, 0)],
        terminals=[(1e308, -1e308), (9e307, -1e308), (4.999999999999999, 0)],
    )
    assert sorted_tuples(radius_join(spark, data_dir).drop("distance")) == [
        (0, 0),
        (1, 2),
    ]
    assert sorted_tuples(
        nearest_terminals(spark, data_dir, count=1).drop("distance")
    ) == [(0, 1, 0), (1, 1, 2)]


def test_nearest_terminals_ranks_all_when_fewer_than_requested(spark, data_dir):
    place(data_dir, homes=[(0, 0)], terminals=[(300, 400), (300, 400)])
    assert sorted_tuples(nearest_terminals(spark, data_dir)) == [
        (0, 1, 0, 500.0),
        (0, 2, 1, 500.0),
    ]


def test_radius_must_be_positive(spark, tiny_dir):
    with pytest.raises(ValueError, match="radius"):
        radius_join(spark, tiny_dir, radius=0)


@pytest.mark.parametrize(
    "job",
    [
        radius_join,
        nearest_terminals,
        filter_valid_transactions,
        fraud_hotspots,
        terminal_clusters,
    ],
)
def test_subdividing_dense_cells_does_not_change_results(spark, awkward_dir, job):
    with settings(spark, {BOX_POINTS_SETTING: "3"}):
        assert_matches_sql(job(spark, awkward_dir), awkward_dir, job.__name__)


def test_bounding_box_matches_preserve_cluster_connectivity(spark, data_dir):
    u_shaped_points = [(3, 3), (7, 3), (7, 7.5), (3, 9)]
    place(data_dir, homes=[], terminals=u_shaped_points * 50)
    with settings(spark, {BOX_POINTS_SETTING: "3"}):
        assert sorted_tuples(
            terminal_clusters(spark, data_dir).select("cluster_id").distinct()
        ) == [(0,)]
