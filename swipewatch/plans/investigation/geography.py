"""Spatial analysis of terminals: fraud hotspots and density-based clustering."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from swipewatch.functions.labels import is_fraud, is_labelled
from swipewatch.jobs import job
from swipewatch.operators.graph import connected_components
from swipewatch.operators.skew import salted_lookup_join
from swipewatch.operators.spatial import Points, grid_cell, aggregate_within_radius
from swipewatch.plans.preparation.reach import DEFAULT_RADIUS, terminal_points
from swipewatch.sources.storage import materialize
from swipewatch.sources.tables import TERMINAL_POSITION, TERMINALS, TRANSACTIONS


def _as_neighbour_points(terminals: DataFrame, **values: Column) -> Points:
    """Alias terminals as the right side of a spatial self-join, including the given value columns."""
    aliases = ("_other_id", "_other_x", "_other_y")
    renamed = terminals.select(
        "terminal_id", *TERMINAL_POSITION, *values.values()
    ).toDF(*aliases, *values)
    return Points(renamed, aliases[0], aliases[1:])


def with_neighbour_sums(
    terminals: DataFrame, radius: float, **values: Column
) -> DataFrame:
    """Return terminals that have a valid position, with each value summed over the other terminals within the radius."""
    partial_sums = aggregate_within_radius(
        terminal_points(terminals),
        _as_neighbour_points(terminals, **values),
        radius,
        dict.fromkeys(values, F.sum),
    )
    return partial_sums.groupBy(*terminals.columns).agg(
        *((F.sum(name) - own_value).alias(name) for name, own_value in values.items())
    )


@job
def fraud_hotspots(
    spark: SparkSession, data_dir: str, radius: float = DEFAULT_RADIUS
) -> DataFrame:
    """Compute each terminal's fraud count and the fraud rate of its neighbouring terminals."""
    labelled = TRANSACTIONS.read(spark, data_dir, "terminal_id", "tx_fraud").filter(
        is_labelled()
    )
    counts = labelled.groupBy("terminal_id").agg(
        count("*").alias("labelled"), count_if(is_fraud()).alias("frauds")
    )
    terminals = materialize(
        terminal_points(TERMINALS.read(spark, data_dir))
        .located()
        .join(counts, "terminal_id", "left")
        .fillna(0)
    )
    totals = with_neighbour_sums(
        terminals,
        radius,
        neighbours=lit(1),
        near_labelled=col("labelled"),
        near_frauds=col("frauds"),
    )
    return totals.drop(*TERMINAL_POSITION).withColumn(
        "near_fraud_rate", try_divide("near_frauds", "near_labelled")
    )


def _with_cluster_id(cores: DataFrame, radius: float) -> DataFrame:
    """Add ``cluster_id``, the smallest terminal id in each connected component of neighbouring core terminals.

    The grid cell diagonal is shorter than the radius, so all terminals in a cell are neighbours. The graph can
    therefore use cells as nodes, each with only a few edges regardless of density. At extreme coordinates,
    floating-point division is too imprecise to guarantee this, so each terminal becomes its own node.
    """
    x, y = map(col, TERMINAL_POSITION)
    cell_width = radius / 1.5
    is_extreme = greatest(F.abs(x), F.abs(y)) > 1e12 * cell_width
    cell_key = struct(
        when(is_extreme, col("terminal_id"))
        .otherwise(grid_cell(x, cell_width))
        .alias("column"),
        grid_cell(y, cell_width).alias("row"),
        is_extreme.alias("is_remote"),
    )
    cores = cores.withColumn("node", cell_key)
    edges = aggregate_within_radius(
        terminal_points(cores),
        _as_neighbour_points(cores, target=col("node")),
        radius,
        {},
        by=["target"],
    )
    components = connected_components(
        materialize(edges.select(col("node").alias("source"), "target").distinct())
    )
    members = materialize(
        salted_lookup_join(cores, components, "node", "terminal_id", "inner").drop(
            "node"
        )
    )
    cluster_ids = members.groupBy("component").agg(
        F.min("terminal_id").alias("cluster_id")
    )
    return salted_lookup_join(
        members, cluster_ids, "component", "terminal_id", "inner"
    ).drop("component")


@job
def terminal_clusters(
    spark: SparkSession,
    data_dir: str,
    radius: float = DEFAULT_RADIUS,
    min_neighbours: int = 3,
) -> DataFrame:
    """Cluster terminals into dense shopping areas using DBSCAN.

    A terminal with at least ``min_neighbours`` neighbours is ``core``. A non-core terminal within the radius of a
    core terminal is ``border`` and is assigned to the neighbouring cluster with the smallest id. The rest are ``noise``.
    """
    terminals = materialize(
        with_neighbour_sums(TERMINALS.read(spark, data_dir), radius, neighbours=lit(1))
    )
    is_core = col("neighbours") >= min_neighbours
    cores = materialize(_with_cluster_id(terminals.filter(is_core), radius))
    core_points = _as_neighbour_points(cores, cluster_id=col("cluster_id"))
    core_matches = aggregate_within_radius(
        terminal_points(terminals.filter(~is_core)),
        core_points,
        radius,
        {"cluster_id": F.min},
    )
    borders = core_matches.groupBy("terminal_id").agg(
        F.min("cluster_id").alias("cluster_id")
    )
    clustered = cores.unionByName(
        terminals.filter(~is_core).join(borders, "terminal_id", "left")
    )
    point_kind = (
        when(is_core, "core").when(isnotnull("cluster_id"), "border").otherwise("noise")
    )
    return clustered.select(
        "terminal_id", "neighbours", point_kind.alias("point_kind"), "cluster_id"
    )
