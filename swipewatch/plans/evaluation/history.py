"""Model registry history: runs, their metrics, and when each model was served."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import count, isnull, lead, lit

from swipewatch.functions.labels import (
    confusion_counts,
    hard_pr_area,
    is_alert,
    is_labelled,
)
from swipewatch.jobs import job
from swipewatch.ml.registry import Registry, numeric_id
from swipewatch.operators import union_all
from swipewatch.operators.sampling import TRAIN, VALID
from swipewatch.plans.evaluation.runs import run_metrics_table
from swipewatch.plans.scoring.transactions import with_live_scores
from swipewatch.plans.training.runs import summarize_runs
from swipewatch.session import run_concurrently
from swipewatch.sources.storage import FileSystem, work_folder
from swipewatch.sources.stored_table import StoredTable
from swipewatch.sources.tables import RUN_SCORES, TRANSACTIONS, literal_table

_HISTORY_SCHEMA = (
    "run_kind string, run_id bigint, run_name string, train_area double, valid_area double, "
    "published_at timestamp_ntz, replaced_at timestamp_ntz, is_current boolean, live_rows bigint, live_area double"
)


def _run_kind_column(kind: str) -> Column:
    return lit(kind).alias("run_kind")


def _trials(metrics: DataFrame) -> DataFrame:
    auc_by_split = (
        metrics.groupBy("run_id")
        .pivot("split_name", [TRAIN, VALID])
        .max("area_under_pr")
    )
    return auc_by_split.toDF("run_id", "train_area", "valid_area").select(
        "*", _run_kind_column("trial")
    )


def _read_training_runs(spark: SparkSession, registry: Registry) -> DataFrame:
    """Return each training run's name and PR AUCs, once per published model id, or by its numeric id if unpublished."""
    run_ids = registry.run_ids()
    id_pairs = [
        (run_id, model_id)
        for run_id in run_ids
        for model_id in registry.model_ids(run_id) or [numeric_id(run_id)]
    ]
    id_mapping = literal_table(spark, id_pairs, "run_id string, model_id bigint")
    runs = summarize_runs(registry.metrics(run_ids)).join(id_mapping, "run_id")
    return runs.select("model_id", "run_name", "train_area", "valid_area")


@job
def list_runs(spark: SparkSession, registry_dir: str) -> DataFrame:
    """List every run in a registry with its recorded metrics, serving period, and whether it is currently served.

    ``run_kind`` is ``release`` for a published model, ``training`` for a run that was never published, and ``trial``
    for one that only has logged scores. The live metrics are null until ``run_history`` has computed them.
    """
    registry = Registry(spark, registry_dir)
    training_runs = _read_training_runs(spark, registry)
    releases = registry.release_table().select("*", _run_kind_column("release"))
    replaced_at = lead("published_at").over(
        Window.partitionBy("run_kind").orderBy("published_at", "model_id")
    )
    served = releases.withColumn("replaced_at", replaced_at).withColumn(
        "is_current", isnull("replaced_at")
    )
    served = served.join(training_runs.drop("run_name"), "model_id", "left")
    if (live_metrics := StoredTable(spark, f"{registry_dir}/live_metrics")).exists():
        served = served.join(live_metrics.read(), "model_id", "left")
    unpublished = training_runs.join(releases, "model_id", "left_anti").select(
        "*", _run_kind_column("training")
    )
    run_dfs = [
        df.withColumnRenamed("model_id", "run_id") for df in (served, unpublished)
    ]
    if (trial_metrics := StoredTable(spark, f"{registry_dir}/run_metrics")).exists():
        run_dfs.append(_trials(trial_metrics.read()))
    if (trial_ids := StoredTable(spark, f"{registry_dir}/trials")).exists():
        run_dfs.append(
            trial_ids.read()
            .join(trial_metrics.read(), "run_id", "left_anti")
            .select("*", _run_kind_column("trial"))
        )
    return union_all([literal_table(spark, [], _HISTORY_SCHEMA), *run_dfs]).fillna(
        {"is_current": False}
    )


def _record_trials(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Record the logged runs' metrics. Also upsert their ids, since a run without labelled scores has no metrics."""
    run_metrics_table(spark, data_dir, folder)
    trial_ids = RUN_SCORES.delivered(spark, data_dir).select("run_id").distinct()
    StoredTable(spark, f"{folder}/trials").upsert(trial_ids, ["run_id"])


def _record_releases(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Record the published models and each one's metrics on the labelled transactions from its serving period."""
    registry = Registry(spark, folder)
    registry.adopt_releases(data_dir)
    scored = with_live_scores(spark, data_dir, registry, "tx_fraud").filter(
        is_labelled()
    )
    counts = scored.groupBy("model_id").agg(
        count("*").alias("live_rows"), *confusion_counts(is_alert())
    )
    release_counts = (
        registry.release_table()
        .join(counts, "model_id", "left")
        .fillna({"live_rows": 0})
    )
    live_metrics = release_counts.select(
        "model_id", "live_rows", hard_pr_area().alias("live_area")
    )
    StoredTable(spark, f"{folder}/live_metrics").replace(live_metrics)


@job
def run_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record the trial runs and releases from ``data_dir`` in the registry at ``output_dir``, and list its runs.

    Recording is idempotent. A ``data_dir`` without transactions is treated as a registry and only listed.
    """
    if not FileSystem(spark).exists(TRANSACTIONS.path(data_dir)):
        return list_runs(spark, data_dir)
    folder = work_folder(spark, output_dir)
    list(
        run_concurrently(
            spark,
            lambda record_fn: record_fn(spark, data_dir, folder),
            (_record_trials, _record_releases),
        )
    )
    return list_runs(spark, folder)
