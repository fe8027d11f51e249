"""Derive shallower random forests from a fitted one without retraining.

Trees grow level by level, and neither their bootstrap samples nor their upper splits depend on the maximum depth.
Truncating a deep forest therefore gives the same model as fitting with a smaller depth.
"""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import SparkSession

from swipewatch.sources.storage import FileSystem, shared_folder
from swipewatch.sources.tables import literal_table

_NO_SPLIT = {"featureIndex": -1, "leftCategoriesOrThreshold": [], "numCategories": -1}
_LEAF_FIELDS = {"gain": -1.0, "leftChild": -1, "rightChild": -1, "split": _NO_SPLIT}


def _truncate_tree(
    tree: pa.Array, depth: int, root: int = 0, new_id: int = 0
) -> list[dict]:
    """Return a saved tree's nodes down to ``depth``, renumbered. Sibling leaves with equal predictions merge, as in fitting."""
    node = tree[root].as_py() | {"id": new_id}
    if depth and node["leftChild"] >= 0:
        left = _truncate_tree(tree, depth - 1, node["leftChild"], new_id + 1)
        right = _truncate_tree(
            tree, depth - 1, node["rightChild"], new_id + 1 + len(left)
        )
        if (
            len(left) + len(right) > 2
            or left[0]["prediction"] != right[0]["prediction"]
        ):
            return [
                node | {"leftChild": left[0]["id"], "rightChild": right[0]["id"]},
                *left,
                *right,
            ]
    return [node | _LEAF_FIELDS]


def truncate_to_depths(
    spark: SparkSession, model: PipelineModel, depths: Sequence[int]
) -> dict[int, PipelineModel]:
    """Return one pipeline per depth, with its final random forest stage truncated. No depth may exceed the fitted one."""
    *encoding_stages, forest = model.stages
    if max(depths) > forest.getMaxDepth():
        raise ValueError("a forest cannot be made deeper than it was fitted")
    models = dict.fromkeys(depths, model)
    with FileSystem(spark).staging(shared_folder(spark)) as staging_dir:
        forest.write().save(f"{staging_dir}/whole")
        nodes_df = spark.read.parquet(f"{staging_dir}/whole/data")
        nodes = nodes_df.toArrow()
        trees = [
            nodes.filter(pc.field("treeID") == tree_id)["nodeData"]
            .combine_chunks()
            .sort(by="id")
            for tree_id in range(len(forest.treeWeights))
        ]
        for depth in models.keys() - {forest.getMaxDepth()}:
            model_dir = f"{staging_dir}/depth{depth}"
            truncated_nodes = [
                (tree_id, node)
                for tree_id, tree in enumerate(trees)
                for node in _truncate_tree(tree, depth)
            ]
            literal_table(spark, truncated_nodes, nodes_df.schema).coalesce(
                1
            ).write.parquet(f"{model_dir}/data")
            spark.read.text(f"{staging_dir}/whole/metadata").write.text(
                f"{model_dir}/metadata"
            )
            spark.read.parquet(f"{staging_dir}/whole/treesMetadata").write.parquet(
                f"{model_dir}/treesMetadata"
            )
            truncated_forest = RandomForestClassificationModel.load(model_dir)
            models[depth] = PipelineModel(
                [
                    *encoding_stages,
                    truncated_forest.copy({truncated_forest.maxDepth: depth}),
                ]
            )
    return models
