"""File-based model registry, written by training jobs and read by scoring jobs.

Directory layout:

    runs/<run id>/model/        the fitted Spark ML pipeline, including feature encoding
    runs/<run id>/metrics/      the run's name and metrics
    runs/<run id>/releases/     one marker file per ``model_id`` under which the run was published
    forest_nodes.parquet/       the tree nodes of the published models
    model_releases.parquet/     one row per release; the latest is the current model

Scoring needs only the last two, so any data directory with these tables can be used as a registry.
"""

import hashlib
from collections.abc import Callable, Iterable, Mapping
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, get, lit, raise_error, when

from swipewatch.ml.forest import Forest, check_broadcast_size, group_for_broadcast
from swipewatch.ml.inputs import SLOTS
from swipewatch.operators import union_all
from swipewatch.session import run_concurrently
from swipewatch.sources.storage import FileSystem, materialize
from swipewatch.sources.tables import (
    FOREST_NODES,
    MODEL_RELEASES,
    Table,
    literal_table,
    read_folders,
)

METRICS_SCHEMA = "run_id string, run_name string, metric_name string, value double"


class NoModelError(LookupError):
    """Raised when a job needs a published model and the registry has none."""


class Release(NamedTuple):
    """A published model version."""

    model_id: int
    published_at: datetime
    run_name: str


def numeric_id(name: str) -> int:
    """Hash a name to a non-negative 64-bit integer."""
    return int.from_bytes(hashlib.sha256(name.encode()).digest()[:8]) >> 1


class Registry:
    """Manages the training runs and published models stored under one directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._files = FileSystem(spark)
        self._folder = folder

    def has_run(self, run_id: str) -> bool:
        """Return whether a run has finished. Its model and metrics are committed atomically."""
        return self._files.exists(self._run_folder(run_id))

    def save_run(
        self,
        run_id: str,
        run_name: str,
        model: PipelineModel | None,
        metrics: Mapping[str, float | None],
    ) -> None:
        """Save a run's metrics and its model, if one was fitted. An existing run is never overwritten."""
        rows = [
            (run_id, run_name, name, None if value is None else float(value))
            for name, value in metrics.items()
        ]
        with self._files.staging(f"{self._folder}/runs") as staging_dir:
            if model is not None:
                model.write().save(f"{staging_dir}/run/model")
            literal_table(self._spark, rows, METRICS_SCHEMA).coalesce(1).write.parquet(
                f"{staging_dir}/run/metrics"
            )
            self._files.move({f"{staging_dir}/run": self._run_folder(run_id)})

    def run_ids(self, prefix: str = "") -> list[str]:
        """Return the sorted ids of the finished runs, optionally filtered by ``prefix``."""
        return [
            run_id
            for run_id in self._files.names(f"{self._folder}/runs")
            if run_id.startswith(prefix)
        ]

    def metrics(self, run_ids: Iterable[str]) -> DataFrame:
        """Read the metrics of the given runs, one row per run and metric."""
        paths = (f"{self._run_folder(run_id)}/metrics" for run_id in run_ids)
        return read_folders(self._spark, METRICS_SCHEMA, paths)

    def has_model(self, run_id: str) -> bool:
        """Return whether a run finished with a model. A run without training rows has none."""
        return self._files.exists(f"{self._run_folder(run_id)}/model")

    def load_model(self, run_id: str) -> PipelineModel:
        """Load a run's Spark ML pipeline."""
        return PipelineModel.load(f"{self._run_folder(run_id)}/model")

    def publish(self, run_id: str, run_name: str) -> int:
        """Promote a finished run's forest to the current model and return its ``model_id``.

        The nodes are written before the release that references them, so scoring never reads a partial model.
        Republishing the current model is a no-op. Publishing an earlier one rolls back to it under a new id.
        A forest too large to broadcast raises ``ValueError`` and leaves the current model unchanged.
        """
        current_id = next((release.model_id for release in self.releases(last=1)), None)
        if current_id in self.model_ids(run_id):
            return current_id
        model_id = numeric_id(f"{run_id} after {current_id}")
        nodes_df = _read_saved_nodes(self._spark, f"{self._run_folder(run_id)}/model")
        check_broadcast_size(run_id, nodes_df.count())
        if model_id not in self.model_ids(run_id):
            self._files.write_line(
                f"{self._run_folder(run_id)}/releases/{model_id}", run_name
            )
        release_rows = [(model_id, datetime.now(UTC).replace(tzinfo=None), run_name)]
        self._add_new(
            FOREST_NODES,
            nodes_df.select(lit(model_id).cast("bigint").alias("model_id"), "*"),
        )
        self._add_new(
            MODEL_RELEASES,
            literal_table(self._spark, release_rows, MODEL_RELEASES.schema),
        )
        return model_id

    def adopt_releases(self, source_dir: str) -> None:
        """Import the published models of another registry or data directory, skipping those already present."""
        for table in (FOREST_NODES, MODEL_RELEASES):
            self._add_new(table, table.read(self._spark, source_dir))

    def _add_new(self, table: Table, df: DataFrame) -> None:
        """Append the rows whose ``model_id`` is not yet in the table, as a single file so the write is atomic."""
        new_df = df.join(self._read(table), "model_id", "left_anti")
        new_df.repartition(1).write.mode("append").parquet(table.path(self._folder))

    def _read(self, table: Table) -> DataFrame:
        return read_folders(
            self._spark,
            table.schema,
            filter(self._files.exists, [table.path(self._folder)]),
        )

    def model_ids(self, run_id: str) -> list[int]:
        """Return the model ids assigned to a run for publishing."""
        return [
            int(name)
            for name in self._files.names(f"{self._run_folder(run_id)}/releases")
        ]

    def was_published(self, run_id: str) -> bool:
        """Return whether a run has ever been the current model."""
        return (
            not self.release_table()
            .filter(col("model_id").isin(self.model_ids(run_id)))
            .isEmpty()
        )

    def release_table(self) -> DataFrame:
        """Read the release history, one row per release."""
        return self._read(MODEL_RELEASES)

    def releases(self, last: int | None = None) -> list[Release]:
        """Return all releases, or only the ``last`` most recent ones, oldest first."""
        releases_df = self.release_table()
        if last is not None:
            releases_df = releases_df.orderBy(
                desc("published_at"), desc("model_id")
            ).limit(last)
        return sorted(
            (Release(*row) for row in releases_df.collect()),
            key=lambda release: (release.published_at, release.model_id),
        )

    def nodes(self, model_id: int) -> DataFrame:
        """Read the tree nodes of a published model."""
        return FOREST_NODES.read(self._spark, self._folder).filter(
            col("model_id") == model_id
        )

    def forest(self, model_id: int) -> Forest:
        """Load a published model for scoring."""
        return Forest(model_id, self.nodes(model_id))

    def forests(self, releases: Iterable[Release]) -> list[Forest]:
        """Load the distinct models of the given releases, preserving their order."""
        return list(
            run_concurrently(
                self._spark,
                self.forest,
                dict.fromkeys(release.model_id for release in releases),
            )
        )

    def score_in_groups(
        self, releases: Iterable[Release], score_fn: Callable[[list[Forest]], DataFrame]
    ) -> DataFrame:
        """Apply ``score_fn`` to the releases' forests, loading one bounded group at a time, and union the results."""
        node_counts = dict(
            self._read(FOREST_NODES).groupBy("model_id").count().collect()
        )
        *earlier_groups, last_group = group_for_broadcast(
            {
                release.model_id: node_counts.get(release.model_id, 0)
                for release in releases
            }
        )
        scored_dfs = []
        for group in earlier_groups:
            forests = list(run_concurrently(self._spark, self.forest, group))
            scored_dfs.append(materialize(score_fn(forests)))
            for forest in forests:
                forest.unload()
        return union_all(
            [
                *scored_dfs,
                score_fn(list(run_concurrently(self._spark, self.forest, last_group))),
            ]
        )

    def current_forest(self) -> Forest:
        """Load the most recently published model. Raises ``NoModelError`` if there is none."""
        for release in self.releases(last=1):
            return self.forest(release.model_id)
        raise NoModelError(f"no model has been published in {self._folder}")

    def _run_folder(self, run_id: str) -> str:
        return f"{self._folder}/runs/{run_id}"


# The subset of a saved Spark ML tree ensemble's schema that describes its nodes.
_SAVED_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, impurityStats: array<double>, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>"
)


def _read_saved_nodes(spark: SparkSession, model_path: str) -> DataFrame:
    """Read the trees of a saved pipeline as ``forest_nodes`` rows."""
    last_stage = FileSystem(spark).names(f"{model_path}/stages")[-1]
    raw_df = spark.read.schema(_SAVED_NODE_SCHEMA).parquet(
        f"{model_path}/stages/{last_stage}/data"
    )
    slot = col("featureIndex")
    validated_slot = when(slot < len(SLOTS), slot).otherwise(
        raise_error("a released forest has no extra inputs")
    )
    return raw_df.select("treeID", "nodeData.*", "nodeData.split.*").select(
        col("treeID").alias("tree_no"),
        col("id").alias("node_no"),
        validated_slot.alias("split_slot"),
        coalesce(get("leftCategoriesOrThreshold", 0), lit(0.0)).alias(
            "split_threshold"
        ),
        col("leftChild").alias("left_node"),
        col("rightChild").alias("right_node"),
        F.round(col("impurityStats")[0]).cast("bigint").alias("genuine_count"),
        F.round(col("impurityStats")[1]).cast("bigint").alias("fraud_count"),
    )
