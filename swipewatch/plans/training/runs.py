"""Training runs: split a feature table, fit and evaluate the forest, and save the model and metrics."""

import logging
import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from swipewatch.functions.labels import (
    confusion_counts,
    hard_pr_area,
    is_alert,
    is_fraud,
    is_labelled,
    prediction,
)
from swipewatch.jobs import job
from swipewatch.ml.fitting import fit_model, fraud_forest, with_probability
from swipewatch.ml.inputs import is_usable, read_usable, unscorable_reason
from swipewatch.ml.registry import Registry
from swipewatch.operators.sampling import (
    SPLIT_SEED,
    TRAIN,
    TRAIN_FRACTION,
    VALID,
    split_random_value,
    split_name,
)
from swipewatch.plans.features.table import build_features, read_feature_table
from swipewatch.sources.storage import FileSystem, materialize, work_folder
from swipewatch.sources.stored_table import CsvExport
from swipewatch.sources.tables import FOREST_NODES, TRANSACTIONS, literal_table

logger = logging.getLogger(__name__)

MODEL_NAME = "fraud_forest"

# Appended to a split's name to form the name of its PR AUC metric.
AREA_SUFFIX = "_areaUnderPR"
TRAIN_AREA = TRAIN + AREA_SUFFIX
VALID_AREA = VALID + AREA_SUFFIX
_TABLE_COUNTS = ("feature_rows", "feature_frauds", "unusable_rows", "usable_frauds")
ROW_COUNTS = (*_TABLE_COUNTS, "train_rows", "valid_rows")

_PASSTHROUGH_COLUMNS = ("transaction_id", "tx_fraud")


@dataclass(frozen=True)
class TrainingRun:
    """The result of a training run. Without usable rows, the model and PR AUC metrics are ``None``."""

    model: PipelineModel | None
    scored: DataFrame
    metrics: dict[str, float | None]


def new_run_id(model_name: str) -> str:
    """Generate a unique run ID that sorts chronologically among runs of the same model."""
    return f"{model_name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def split_features(features: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Return the usable rows with their ``split_name``, and the table's row and fraud counts.

    The row with the lowest random value is always assigned to training, so the training split is never empty.
    """
    usable = is_usable()
    count_exprs = map(count_if, (lit(True), is_fraud(), ~usable, usable & is_fraud()))
    min_random_value, *counts = features.agg(
        F.min(when(usable, split_random_value())), *count_exprs
    ).first()
    split = when(split_random_value() == min_random_value, TRAIN).otherwise(
        split_name()
    )
    return features.filter(usable).withColumn("split_name", split), dict(
        zip(_TABLE_COUNTS, counts, strict=True)
    )


def score_splits(
    split_df: DataFrame,
    model: PipelineModel | None,
    passthrough_columns: Sequence[str] = _PASSTHROUGH_COLUMNS,
) -> DataFrame:
    """Score each row and return its ``passthrough_columns``, split name, probability and prediction."""
    return with_probability(split_df, model).select(
        *passthrough_columns, "split_name", "probability", prediction()
    )


def train_forest(
    features: DataFrame,
    registry: Registry,
    run_id: str,
    run_name: str,
    passthrough_columns: Sequence[str] = _PASSTHROUGH_COLUMNS,
    **forest_params,
) -> TrainingRun:
    """Fit the forest on the training split of a feature table's usable rows, and save it with its metrics.

    The metrics are each split's area under the precision-recall curve (PR AUC) and the ``ROW_COUNTS``. The rows
    are scored once and materialized with ``passthrough_columns``, which must include the label.
    """
    split_df, counts = split_features(features)
    expected_rows = math.ceil(
        TRAIN_FRACTION * (counts["feature_rows"] - counts["unusable_rows"])
    )
    model = fit_model(
        split_df.filter(col("split_name") == TRAIN),
        expected_rows,
        fraud_forest(**forest_params),
    )
    scored = materialize(score_splits(split_df, model, passthrough_columns))
    split_stats = scored.groupBy("split_name").agg(
        count("*").alias("rows"), *confusion_counts(is_alert())
    )
    metrics = {
        TRAIN_AREA: None,
        VALID_AREA: None,
        **dict.fromkeys(ROW_COUNTS, 0),
        **counts,
    }
    for split, row_count, pr_auc in split_stats.select(
        "split_name", "rows", hard_pr_area()
    ).collect():
        metrics |= {split + AREA_SUFFIX: pr_auc, f"{split}_rows": row_count}
    registry.save_run(run_id, run_name, model, metrics)
    logger.info("finished run %s (%s): %s", run_id, run_name, metrics)
    return TrainingRun(model, scored, metrics)


def summarize_runs(metrics: DataFrame) -> DataFrame:
    """Pivot the metrics from ``train_forest`` to one row per run, with counts, ``train_area`` and ``valid_area``."""
    metric_names = [*ROW_COUNTS, TRAIN_AREA, VALID_AREA]
    pivoted = (
        metrics.groupBy("run_id", "run_name")
        .pivot("metric_name", metric_names)
        .max("value")
    )
    counts = {name: col(name).cast("bigint") for name in ROW_COUNTS}
    return pivoted.withColumns(counts).withColumnsRenamed(
        {TRAIN_AREA: "train_area", VALID_AREA: "valid_area"}
    )


def quarantine_unusable_rows(features: DataFrame, folder: str, run_id: str) -> None:
    """Write a run's unusable rows and their reasons under ``unusable``, unless an earlier attempt already did."""
    fs = FileSystem(features.sparkSession)
    target_path = f"{folder}/unusable/run_id={run_id}"
    reason = coalesce(unscorable_reason(), lit("tx_fraud is neither 0 nor 1"))
    if not fs.exists(target_path):
        with fs.staging(f"{folder}/unusable") as staging_dir:
            features.filter(~is_usable()).withColumn("reason", reason).write.parquet(
                f"{staging_dir}/rows"
            )
            fs.move({f"{staging_dir}/rows": target_path})


def export_validation_pairs(
    scored: DataFrame, path: str, *partition_by: str
) -> CsvExport:
    """Export the validation rows' ``TX_FRAUD,prediction`` pairs in place of the last export."""
    validation = scored.filter(col("split_name") == VALID)
    export = CsvExport(scored.sparkSession, path)
    export.replace(
        validation.select(
            col("tx_fraud").alias("TX_FRAUD"), "prediction", *partition_by
        ),
        *partition_by,
    )
    return export


@job
def train_valid_split(
    spark: SparkSession,
    data_dir: str,
    train_share: float = TRAIN_FRACTION,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Assign each labelled transaction to ``train`` or ``valid`` by ID alone, so the split is reproducible."""
    labelled = TRANSACTIONS.read(spark, data_dir, "tx_fraud").filter(is_labelled())
    return labelled.withColumn(
        "split_name", split_name(train_share=train_share, seed=seed)
    )


@job
def train_model(
    spark: SparkSession,
    feature_table: str,
    output_dir: str,
    model_name: str = MODEL_NAME,
    max_depth: int = 15,
    max_bins: int = 32,
) -> DataFrame:
    """Train, evaluate, save and publish the forest from a stored feature table or one of its batch partitions."""
    features = read_feature_table(spark, feature_table)
    return _train_and_publish(
        features,
        feature_table,
        output_dir,
        model_name,
        maxDepth=max_depth,
        maxBins=max_bins,
    )


@job
def train_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = MODEL_NAME,
) -> DataFrame:
    """Train, evaluate, save and publish the forest, and return each usable transaction's score.

    ``output_dir`` is the model registry. Features are recomputed; use ``train_model`` for a stored feature table.
    Unusable rows are written to ``unusable``, and validation labels and predictions to ``validation_predictions``.
    """
    return _train_and_publish(
        build_features(spark, data_dir),
        data_dir,
        work_folder(spark, output_dir),
        model_name,
    )


def _train_and_publish(
    features: DataFrame, source_path: str, folder: str, model_name: str, **forest_params
) -> DataFrame:
    registry = Registry(features.sparkSession, folder)
    run_id = new_run_id(model_name)
    run_name = f"{model_name} {source_path.rstrip('/').rpartition('/')[2]}"
    quarantine_unusable_rows(features, folder, run_id)
    run = train_forest(features, registry, run_id, run_name, **forest_params)
    if run.model:
        export_validation_pairs(run.scored, f"{folder}/validation_predictions")
        registry.publish(run_id, run_name)
    pr_auc = when(col("split_name") == TRAIN, run.metrics[TRAIN_AREA]).otherwise(
        run.metrics[VALID_AREA]
    )
    return run.scored.withColumn("area_under_pr", pr_auc.cast("double"))


def _fit_on_all_rows(
    usable: DataFrame, registry: Registry, model_name: str
) -> tuple[str, PipelineModel | None]:
    run_id = new_run_id(model_name)
    row_count = usable.count()
    model = fit_model(usable, row_count, fraud_forest())
    registry.save_run(run_id, model_name, model, {"train_rows": row_count})
    return run_id, model


@job
def fit_random_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = MODEL_NAME,
) -> DataFrame:
    """Fit the forest on all usable transactions with no holdout set, publish it and return its tree nodes."""
    registry = Registry(spark, work_folder(spark, output_dir))
    run_id, model = _fit_on_all_rows(
        materialize(read_usable(spark, data_dir)), registry, model_name
    )
    if model is None:
        return literal_table(spark, [], FOREST_NODES.schema)
    return registry.nodes(registry.publish(run_id, model_name))


@job
def model_save_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_name: str = MODEL_NAME,
) -> DataFrame:
    """Score each usable transaction with the fitted, reloaded and published forest as a release parity check."""
    registry = Registry(spark, work_folder(spark, output_dir))
    usable = materialize(read_usable(spark, data_dir))
    run_id, model = _fit_on_all_rows(usable, registry, model_name)
    probability_columns = fitted_col, reloaded_col, published_col = (
        "fitted_probability",
        "reloaded_probability",
        "published_probability",
    )
    if model is None:
        return usable.select(
            "transaction_id", *(lit(0.0).alias(name) for name in probability_columns)
        )
    forest = registry.forest(registry.publish(run_id, model_name))
    scored = with_probability(
        with_probability(usable, model, fitted_col),
        registry.load_model(run_id),
        reloaded_col,
    )
    return scored.withColumn(published_col, forest.probability()).select(
        "transaction_id", *probability_columns
    )
