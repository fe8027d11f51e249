"""Test bucket-based clustering against brute-force pairwise comparison."""

import random
from itertools import combinations

from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list

from swipewatch.llm.linking import (
    PairMatcher,
    connected_components,
    cluster_similar_items,
)
from swipewatch.llm.workspace import Workspace
from swipewatch.sources.tables import literal_table
from tests.llm.support import components


def as_groups(labels_df):
    return {
        frozenset(nodes)
        for _, nodes in labels_df.groupBy("component")
        .agg(collect_list("node"))
        .collect()
    }


def test_connected_components_of_chain_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(12)]
        + [(500, n) for n in range(100, 400)]
        + [(900, 901), (901, 900)]
    )
    with Workspace(spark) as workspace:
        labels_df = connected_components(
            literal_table(spark, edges, "one long, other long"), workspace
        )
        assert as_groups(labels_df) == components(edges)


def test_clusters_items_that_do_not_match_bucket_representative(spark, as_if_large):
    rng = random.Random(0)
    hot_bucket = [
        (0, 5_000, [1]),
        *((n, rng.choice([0, 1, 2, 100, 101]), [1, 2 + n % 2]) for n in range(1, 300)),
    ]
    items = hot_bucket + [
        (n, 10 * rng.randint(20, 30), [rng.randint(3, 9)]) for n in range(300, 360)
    ]
    matcher = PairMatcher(
        load=lambda df: df.withColumn("content", col("sketch")),
        may_match=lambda left, right: F.abs(left - right) <= 10,
        matches=lambda left, right: F.abs(left - right) <= 1,
    )
    edges = [
        (a[0], b[0])
        for a, b in combinations(items, 2)
        if abs(a[1] - b[1]) <= 1 and set(a[2]) & set(b[2])
    ]
    with Workspace(spark) as workspace:
        items_df = workspace.store(
            literal_table(spark, items, "node long, sketch long, buckets array<long>")
        )
        assert as_groups(
            cluster_similar_items(items_df, col("buckets"), matcher, workspace)
        ) == components(edges)
