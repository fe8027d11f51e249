"""Batch inference with a published random forest, stored as a table with one row per tree node.

A forest's size depends on its tree count and depth, not on the data volume, so it is broadcast and rows
are scored in Arrow batches without a shuffle. A single SQL expression with thousands of nodes would
exceed the JVM's method size limit for compilation.
"""

from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, arrow_udf, lit

from swipewatch.ml.inputs import INPUTS, SLOTS
from swipewatch.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum number of nodes broadcast at once, about 200 MB. Ten full trees of depth 15 have 655,350 nodes.
MAX_FOREST_NODES = 4_000_000

Arrays = Mapping[str, np.ndarray]


def _build_node_arrays(nodes: pa.Table) -> Arrays:
    """Convert nodes to arrays with children as indices. Leaves point to themselves, so traversal stays on them."""
    nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
    columns = {name: nodes[name].to_numpy() for name in nodes.column_names}
    tree_offset = columns["tree_no"].astype(np.int64) << 32
    is_leaf = columns["split_slot"] < 0

    def find_index(node_no: np.ndarray | int) -> np.ndarray:
        return np.searchsorted(tree_offset + columns["node_no"], tree_offset + node_no)

    children = [
        find_index(np.where(is_leaf, columns["node_no"], columns[side]))
        for side in ("left_node", "right_node")
    ]
    return {
        "roots": np.unique(find_index(0)),
        "node_no": columns["node_no"],
        "is_leaf": is_leaf,
        "slot": np.maximum(columns["split_slot"], 0).astype(np.int64),
        "threshold": columns["split_threshold"],
        "children": np.column_stack(children).ravel(),
        "share": columns["fraud_count"]
        / (columns["genuine_count"].astype(np.float64) + columns["fraud_count"]),
    }


def _encode(inputs: Sequence[pa.Array]) -> np.ndarray:
    """Encode a batch as a feature matrix of shape (slots, rows)."""
    values = {
        name: array.to_numpy(zero_copy_only=False)
        for name, array in zip(INPUTS, inputs, strict=True)
    }
    return np.array(
        [
            values[name] if code is None else values[name] == code
            for name, code in SLOTS
        ],
        np.float64,
    )


def _traverse_tree(
    forest: Arrays, root: int, features: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield every row's node index at each depth of one tree, starting at the root. Vectorized over the rows."""
    row_idx = np.arange(features.shape[1])
    yield (node_idx := np.full(len(row_idx), root))
    while not forest["is_leaf"].take(node_idx).all():
        goes_right = features.take(
            forest["slot"].take(node_idx) * len(row_idx) + row_idx
        ) > forest["threshold"].take(node_idx)
        yield (node_idx := forest["children"].take(2 * node_idx + goes_right))


def _find_leaves(forest: Arrays, features: np.ndarray) -> np.ndarray:
    """Return the index of the leaf that each row reaches, as an array of shape (trees, rows)."""
    return np.array(
        [
            deque(_traverse_tree(forest, root, features), maxlen=1)[0]
            for root in forest["roots"]
        ]
    )


def _feature_contributions(
    forest: Arrays, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per row and input, the split count and the change in fraud probability averaged over the trees."""
    slot_to_input = np.array([INPUTS.index(name) for name, _ in SLOTS])
    split_counts = np.zeros((features.shape[1], len(INPUTS)), np.int32)
    contributions = np.zeros(split_counts.shape)
    for root in forest["roots"]:
        for parent, child in pairwise(_traverse_tree(forest, root, features)):
            indices = (
                np.arange(len(split_counts)),
                slot_to_input[forest["slot"][parent]],
            )
            split_counts[indices] += parent != child
            contributions[indices] += forest["share"][child] - forest["share"][parent]
    return split_counts, contributions / len(forest["roots"])


def check_broadcast_size(model: object, num_nodes: int) -> None:
    """Raise ``ValueError`` if the forest is empty or too large to broadcast."""
    if not 0 < num_nodes <= MAX_FOREST_NODES:
        raise ValueError(
            f"model {model} must have between 1 and {MAX_FOREST_NODES} nodes"
        )


def group_for_broadcast(node_counts: Mapping[int, int]) -> list[list[int]]:
    """Split the model ids into groups that each fit the broadcast limit. Always returns at least one group."""
    groups = [[]]
    remaining_capacity = MAX_FOREST_NODES
    for model_id, num_nodes in node_counts.items():
        check_broadcast_size(model_id, num_nodes)
        if num_nodes > remaining_capacity:
            groups.append([])
            remaining_capacity = MAX_FOREST_NODES
        groups[-1].append(model_id)
        remaining_capacity -= num_nodes
    return groups


def _mean_leaf_probability(forest: Arrays, leaves: np.ndarray) -> np.ndarray:
    """Average the leaf probabilities, summing in tree order so that results do not depend on the batch size."""
    return sum(forest["share"][leaves]) / len(leaves)


class Forest:
    """A published model, with methods that build column expressions to score a row's ten inputs."""

    def __init__(self, model_id: int, nodes_df: DataFrame):
        table = nodes_df.limit(MAX_FOREST_NODES + 1).toArrow()
        check_broadcast_size(model_id, table.num_rows)
        self.model_id = model_id
        self._arrays = nodes_df.sparkSession.sparkContext.broadcast(
            _build_node_arrays(table)
        )

    def unload(self) -> None:
        """Destroy the broadcast variable to free its memory. The model's columns cannot be evaluated afterwards."""
        self._arrays.destroy()

    def id_column(self) -> Column:
        """Return the model id as a literal column, to store alongside its scores."""
        return lit(self.model_id).cast("bigint")

    def probability(self, **overrides: Column) -> Column:
        """Return the mean fraud probability of the leaves reached, or null if any input is not finite.

        Keyword arguments override the input columns of the same name.
        """
        return probability_by_model([self], self.id_column(), **overrides)

    def verdict(self) -> Column:
        """Return a struct of ``leaf_nodes``, in ascending tree order, and ``probability``. Rows must be scorable."""
        broadcast = self._arrays

        @arrow_udf("leaf_nodes array<int>, probability double")
        def forest_verdict(*inputs: pa.Array) -> pa.Array:
            leaves = _find_leaves(broadcast.value, _encode(inputs))
            offsets = np.arange(0, leaves.size + 1, len(leaves))
            leaf_nodes = pa.ListArray.from_arrays(
                offsets, broadcast.value["node_no"][leaves.T.ravel()]
            )
            return pa.StructArray.from_arrays(
                [leaf_nodes, _mean_leaf_probability(broadcast.value, leaves)],
                ["leaf_nodes", "probability"],
            )

        return forest_verdict(*INPUTS)

    def explanation(self, above: float) -> Column:
        """Return the contribution of each input on the decision paths, for scorable rows scoring over ``above``."""
        broadcast = self._arrays

        @arrow_udf(
            "array<struct<input_name: string, splits: int, contribution: double, probability: double>>"
        )
        def forest_explanation(*inputs: pa.Array) -> pa.Array:
            features = _encode(inputs)
            probability = _mean_leaf_probability(
                broadcast.value, _find_leaves(broadcast.value, features)
            )
            flagged = np.flatnonzero(probability > above)
            split_counts, contributions = _feature_contributions(
                broadcast.value, features.take(flagged, axis=1)
            )
            row_idx, input_idx = used = split_counts.nonzero()
            fields = (
                pa.array(INPUTS).take(input_idx),
                split_counts[used],
                contributions[used],
                probability[flagged[row_idx]],
            )
            entries = pa.StructArray.from_arrays(
                fields, ["input_name", "splits", "contribution", "probability"]
            )
            return pa.ListArray.from_arrays(
                np.searchsorted(flagged[row_idx], np.arange(len(probability) + 1)),
                entries,
            )

        return forest_explanation(*INPUTS)


def probability_by_model(
    forests: Sequence[Forest], model_id: Column, **overrides: Column
) -> Column:
    """Score each row with the forest that matches its ``model_id``; the result is null if none matches."""
    broadcasts = [forest._arrays for forest in forests]

    @arrow_udf("double")
    def forest_probability(model_positions: pa.Array, *inputs: pa.Array) -> pa.Array:
        features = _encode(inputs)
        is_scorable = np.all(
            [np.isfinite(values.to_numpy(zero_copy_only=False)) for values in inputs],
            axis=0,
        )
        positions = np.where(is_scorable, model_positions.fill_null(0).to_numpy(), 0)
        result = np.zeros(len(positions))
        for position in np.unique(positions[positions > 0]):
            forest = broadcasts[position - 1].value
            row_mask = positions == position
            result[row_mask] = _mean_leaf_probability(
                forest,
                _find_leaves(
                    forest,
                    features if row_mask.all() else features.compress(row_mask, axis=1),
                ),
            )
        return pa.array(result, mask=positions == 0)

    model_position = array_position(
        lit([forest.model_id for forest in forests]).cast("array<bigint>"), model_id
    )
    # Mark the UDF nondeterministic to prevent pushdown of filters on the score, which would score every row twice.
    return forest_probability.asNondeterministic()(
        model_position, *(overrides.get(name, name) for name in INPUTS)
    )
