"""Train and publish a model from landed CSV batches.

Layout of the output directory, which is also the model registry:

    landed_features/          the feature table, partitioned by batch
    quarantine/, unusable/    invalid CSV lines, and rows that cannot be used for training
    landed_scores/            each batch's usable rows, scored by the model trained on that batch
    validation_predictions/   the CSV export for the published model

Each step writes its output atomically and is skipped if that output already exists.
"""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from swipewatch.functions.dates import batch_order
from swipewatch.jobs import job
from swipewatch.ml.registry import Registry
from swipewatch.operators.sampling import TRAIN
from swipewatch.plans.features.table import (
    FEATURE_COLUMNS,
    LANDED_FEATURE_SCHEMA,
    read_feature_table,
)
from swipewatch.plans.landing.inbound import add_new_batches
from swipewatch.plans.training.runs import (
    MODEL_NAME,
    TRAIN_AREA,
    VALID_AREA,
    export_validation_pairs,
    score_splits,
    quarantine_unusable_rows,
    split_features,
    train_forest,
)
from swipewatch.session import run_concurrently
from swipewatch.sources.storage import FileSystem, add_batches, work_folder
from swipewatch.sources.tables import as_struct_type, read_folders

_SCORES_SCHEMA = f"{LANDED_FEATURE_SCHEMA}, split_name string, probability double, prediction double, area_under_pr double"


def _run_id_and_name(batch_name: str) -> tuple[str, str]:
    """Return the run ID and run name for a batch."""
    return (
        f"landed-{quote(batch_name, safe='').replace('%', '+')}",
        f"{MODEL_NAME} {batch_name}",
    )


def _train_batch(
    features: DataFrame, batch_name: str, registry: Registry, folder: str
) -> None:
    """Train on and score one batch, reusing the model if an earlier attempt saved one."""
    run_id, run_name = _run_id_and_name(batch_name)
    if not registry.has_run(run_id):
        quarantine_unusable_rows(features, folder, run_id)
        run = train_forest(features, registry, run_id, run_name, FEATURE_COLUMNS)
        scored, metrics = run.scored, run.metrics
    elif registry.has_model(run_id):
        scored = score_splits(
            split_features(features)[0], registry.load_model(run_id), FEATURE_COLUMNS
        )
        metrics = dict(
            registry.metrics([run_id]).select("metric_name", "value").collect()
        )
    else:
        return
    pr_auc = (
        when(col("split_name") == TRAIN, metrics[TRAIN_AREA])
        .otherwise(metrics[VALID_AREA])
        .cast("double")
    )
    scored = scored.withColumns(
        {"area_under_pr": pr_auc, "batch_name": lit(batch_name)}
    )
    add_batches(scored, f"{folder}/landed_scores", "batch_name", keep_existing=True)


@job
def train_landed_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build features, then train and evaluate a separate forest, for each fully landed batch not yet processed.

    ``data_dir`` is a landing directory or a data directory with ``csv_lines``. The model of the latest-dated batch
    is published once. Returns the scored rows of all completed batches; a rerun adds only what is missing.
    """
    folder = work_folder(spark, output_dir)
    fs = FileSystem(spark)
    registry = Registry(spark, folder)
    scores_path = f"{folder}/landed_scores"
    features_path = add_new_batches(spark, data_dir, folder)
    feature_partitions = fs.partitions(features_path)

    def train(batch_name: str) -> None:
        _train_batch(
            read_feature_table(
                spark, f"{features_path}/{feature_partitions[batch_name]}"
            ),
            batch_name,
            registry,
            folder,
        )

    list(
        run_concurrently(
            spark, train, feature_partitions.keys() - fs.partitions(scores_path).keys()
        )
    )
    scored_partitions = fs.partitions(scores_path)
    scored = read_folders(
        spark,
        _SCORES_SCHEMA,
        (f"{scores_path}/{name}" for name in scored_partitions.values()),
        basePath=scores_path,
    )
    latest_batch = max(scored_partitions, key=batch_order, default="")
    is_current = col("batch_name") == latest_batch
    if scored_partitions and not registry.was_published(
        _run_id_and_name(latest_batch)[0]
    ):
        export_validation_pairs(
            scored.filter(is_current), f"{folder}/validation_predictions"
        )
        registry.publish(*_run_id_and_name(latest_batch))
    return scored.select(
        *as_struct_type(_SCORES_SCHEMA).names, is_current.alias("is_current")
    )
