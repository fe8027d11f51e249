"""Connected components and personalized PageRank over edge tables."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from swipewatch.functions.numbers import holds
from swipewatch.operators.skew import fits_broadcast, salted_lookup_join, slice_rows
from swipewatch.session import register_pickle_by_value
from swipewatch.sources.storage import materialize

register_pickle_by_value(__name__)

# Number of Arrow batches of edges that a task contracts at a time, which bounds its memory use.
_BATCHES_PER_CONTRACTION = 256


def _local_roots(endpoints: np.ndarray, num_nodes: int) -> np.ndarray:
    """Find the smallest node in each node's component by union-find, given zero-based endpoints of shape (2, edges)."""
    parent = np.arange(num_nodes)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return parent


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into one link from each node to the root of its local component.

    The root is the node with the lowest hash, so every pass eliminates a constant fraction of the nodes,
    even on a long path with ascending ids.
    """
    while chunk := list(islice(batches, _BATCHES_PER_CONTRACTION)):
        edges = pa.concat_batches(chunk)
        endpoints = pa.concat_arrays([edges["source"], edges["target"]])
        hashes = pa.concat_arrays([edges["source_hash"], edges["target_hash"]])
        sort_keys = [
            field.to_numpy(zero_copy_only=False)
            for field in (*endpoints.flatten(), hashes)
        ]
        order = np.lexsort(sort_keys)
        is_new_node = np.concatenate(
            [[True], np.any([np.diff(key[order]) != 0 for key in sort_keys], axis=0)]
        )
        node_idx = np.empty(len(endpoints), np.int64)
        node_idx[order] = is_new_node.cumsum() - 1
        nodes = endpoints.take(order[is_new_node])
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes.take(_local_roots(node_idx.reshape(2, -1), len(nodes))),
            }
        )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each ``source, target`` edge in both directions."""
    forward = struct("source", "target")
    backward = struct(col("target").alias("source"), col("source").alias("target"))
    return edges.select(
        inline(array(forward, backward)), *edges.drop("source", "target").columns
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node of an undirected ``source, target`` edge table.

    Nodes are structs of numbers or booleans; ``component`` is an arbitrary node of the component.
    Each partition is contracted locally. A node assigned different roots in different partitions
    links those roots, and the resulting, much smaller graph is solved recursively. Edges are
    range-partitioned, so the edges of a high-degree node are spread across tasks.
    """
    node_type = edges.schema["source"].dataType.simpleString()
    hash_cols = {
        f"{endpoint}_hash": xxhash64(endpoint) for endpoint in ("source", "target")
    }
    partitioned_edges = (
        symmetrize_edges(edges)
        .repartitionByRange("source", "target")
        .withColumns(hash_cols)
    )
    local_roots = materialize(
        partitioned_edges.mapInArrow(_contract, f"node {node_type}, root {node_type}")
    )
    labels = local_roots.groupBy("node").agg(F.min("root").alias("component"))
    conflicts = local_roots.join(labels, "node").filter(col("root") != col("component"))
    conflicts = materialize(
        conflicts.select(
            col("root").alias("source"), col("component").alias("target")
        ).distinct()
    )
    if conflicts.isEmpty():
        return labels
    merged_labels = connected_components(conflicts).toDF("component", "merged")
    relabelled = salted_lookup_join(labels, merged_labels, "component", "node")
    return relabelled.select("node", coalesce("merged", "component").alias("component"))


def personalized_pagerank(
    edges: DataFrame, seeds: DataFrame, num_iterations: int, damping: float
) -> DataFrame:
    """Return ``node, is_seed, rank`` after ``num_iterations`` over undirected ``source, target, weight`` edges.

    ``seeds`` must contain distinct nodes; the restart probability is split equally among those with an edge.
    The edges are prepared once: those of high-degree nodes are salted, and the target's attributes are
    denormalized onto each edge. An iteration then takes one join and one aggregation.
    """
    directed_edges = symmetrize_edges(materialize(edges))
    num_salts = ceil(count("*") / slice_rows(edges.sparkSession)).cast("int")
    nodes = directed_edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("total"), num_salts.alias("parts")
    )
    nodes = nodes.join(seeds.withColumn("is_seed", lit(True)), "node", "left")
    nodes = materialize(nodes.withColumn("is_seed", holds(col("is_seed"))))
    restart_prob = col("is_seed").cast("double") / max(
        nodes.filter("is_seed").count(), 1
    )

    edge_id = xxhash64("source", "target")
    transitions = salted_lookup_join(
        directed_edges,
        nodes.withColumnRenamed("node", "source"),
        "source",
        edge_id,
        "inner",
    ).select(
        "source",
        pmod(edge_id, "parts").cast("int").alias("part"),
        col("target").alias("node"),
        (col("weight") / col("total")).alias("share"),
    )
    transitions = materialize(
        salted_lookup_join(
            transitions,
            nodes.drop("total"),
            "node",
            xxhash64("source", "node"),
            "inner",
        )
    )

    ranks = nodes.withColumn("rank", restart_prob)
    for _ in range(num_iterations):
        salt = explode(sequence(lit(0), col("parts") - 1))
        salted_ranks = ranks.select(
            col("node").alias("source"), salt.alias("part"), "rank"
        )
        salted_ranks = (
            broadcast(salted_ranks) if fits_broadcast(nodes) else salted_ranks
        )
        incoming_rank = F.sum(col("rank") * col("share"))
        ranks = (
            transitions.join(salted_ranks, ["source", "part"])
            .groupBy("node", "parts", "is_seed")
            .agg(incoming_rank.alias("rank"))
        )
        ranks = ranks.withColumn(
            "rank", (1 - damping) * restart_prob + damping * col("rank")
        )
    return ranks.select("node", "is_seed", "rank")
