"""Batch scoring of the transaction table and stored feature tables.

Models are loaded from ``registry_dir``, which defaults to the model tables in the data directory.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from swipewatch.functions.dates import in_batch
from swipewatch.functions.labels import prediction
from swipewatch.jobs import job
from swipewatch.ml.forest import Forest, probability_by_model
from swipewatch.ml.inputs import is_scorable, read_inputs, unscorable_reason
from swipewatch.ml.registry import Registry, Release
from swipewatch.plans.features.table import read_feature_batches
from swipewatch.plans.landing.inbound import add_new_batches
from swipewatch.sources.storage import FileSystem, work_folder
from swipewatch.sources.stored_table import StoredTable
from swipewatch.sources.tables import TRANSACTIONS

SCORED = "scored"
UNSCORABLE = "unscorable"


@job
def score_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_dir: str | None = None,
    batch: date | None = None,
) -> DataFrame:
    """Score every transaction with the current model and return those that could be scored.

    The ``predictions`` table has two partitions, written in one pass: ``scored``, and ``unscorable`` for
    transactions with a non-finite input, along with the ``reason``. Set ``batch`` to a Sunday to score one week.
    """
    forest = Registry(spark, registry_dir or data_dir).current_forest()
    results = (
        read_inputs(spark, data_dir)
        .filter(in_batch(batch))
        .select(
            "transaction_id",
            forest.id_column().alias("model_id"),
            when(is_scorable(), forest.verdict()).alias("verdict"),
            when(is_scorable(), SCORED).otherwise(UNSCORABLE).alias("outcome"),
            unscorable_reason().alias("reason"),
        )
    )
    predictions_table = StoredTable(
        spark, f"{work_folder(spark, output_dir)}/predictions", "outcome", cluster=False
    )
    predictions_table.replace(
        results.select("*", "verdict.*", prediction("verdict.probability")).drop(
            "verdict"
        )
    )
    return predictions_table.read([SCORED]).drop("outcome", "reason")


@job
def score_landed_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_dir: str | None = None,
    feature_table: str | None = None,
    batch_name: str | None = None,
) -> DataFrame:
    """Score all batches of a stored feature table, or only ``batch_name``, with the current model.

    Without ``feature_table``, the feature table for the batches landed in ``data_dir`` is updated and used.
    IDs and labels are not required, and rows with a non-finite input get a null score. The
    ``batch_predictions`` table is partitioned by batch, and rescoring a batch overwrites its partition.
    """
    forest = Registry(spark, registry_dir or data_dir).current_forest()
    folder = work_folder(spark, output_dir)
    if feature_table and not FileSystem(spark).exists(feature_table):
        raise FileNotFoundError(f"no feature table at {feature_table}")
    features_path = feature_table or add_new_batches(
        spark, data_dir, folder, batch_name
    )
    features = read_feature_batches(spark, features_path, batch_name)
    scored = features.withColumns(
        {"model_id": forest.id_column(), "probability": forest.probability()}
    )
    predictions_table = StoredTable(
        spark, f"{folder}/batch_predictions", partition_by=features.columns[0]
    )
    predictions_table.replace_partitions(scored.select("*", prediction()))
    return predictions_table.read(predictions_table.partitions_of(features))


def live_model_id(
    releases: Sequence[Release], timestamp_column: str = "tx_datetime"
) -> Column:
    """Return the ID of the model served as of each timestamp, or null before the first release.

    ``releases`` must be sorted oldest first.
    """
    candidate_ids = (
        when(
            col(timestamp_column)
            >= lit(release.published_at.isoformat()).cast("timestamp_ntz"),
            release.model_id,
        )
        for release in reversed(releases)
    )
    return coalesce(*candidate_ids, lit(None)).cast("bigint")


def with_live_scores(
    spark: SparkSession, data_dir: str, registry: Registry, *extra_columns: str
) -> DataFrame:
    """Return the scorable transactions with the ``model_id`` served at transaction time and its ``probability``.

    Only models that were live for at least one transaction are loaded.
    """
    releases = registry.releases()
    served_models = (
        TRANSACTIONS.delivered(spark, data_dir)
        .select(live_model_id(releases))
        .distinct()
    )
    served_ids = {model_id for (model_id,) in served_models.collect()}
    served_releases = [
        release for release in releases if release.model_id in served_ids
    ]
    inputs = (
        read_inputs(spark, data_dir, *extra_columns)
        .filter(is_scorable())
        .withColumn("model_id", live_model_id(served_releases))
    )

    def score_group(forests: list[Forest]) -> DataFrame:
        group_inputs = inputs
        if forests:
            # Assign rows that predate the first release to that release's group.
            group_inputs = group_inputs.filter(
                coalesce("model_id", lit(served_releases[0].model_id)).isin(
                    [forest.model_id for forest in forests]
                )
            )
        return group_inputs.withColumn(
            "probability", probability_by_model(forests, col("model_id"))
        )

    return registry.score_in_groups(served_releases, score_group)


@job
def replay_with_live_model(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Score each transaction with the model that was being served at transaction time."""
    scored = with_live_scores(
        spark, data_dir, Registry(spark, registry_dir or data_dir)
    )
    return scored.select("transaction_id", "model_id", "probability", prediction())
