"""Evaluation of published models on the transaction table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, explode, lit, when

from swipewatch.functions.labels import (
    CONFUSION_CELLS,
    confusion_counts,
    hard_pr_area,
    is_alert,
    is_fraud,
    is_labelled,
    squared_error,
)
from swipewatch.jobs import job
from swipewatch.ml.forest import Forest, probability_by_model
from swipewatch.ml.inputs import is_scorable, read_inputs, read_usable
from swipewatch.ml.registry import Registry
from swipewatch.operators.sampling import split_name


@job
def area_under_pr(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Compute the current model's PR AUC on each split, as the baseline for a retrained model."""
    forest = Registry(spark, registry_dir or data_dir).current_forest()
    scored = read_usable(spark, data_dir).withColumns(
        {"split_name": split_name(), "probability": forest.probability()}
    )
    return (
        scored.groupBy("split_name")
        .agg(*confusion_counts(is_alert()))
        .select("*", hard_pr_area())
    )


@job
def model_decay_by_batch(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Evaluate every released model on every batch, to measure model decay and the benefit of retraining."""
    registry = Registry(spark, registry_dir or data_dir)
    usable = read_usable(spark, data_dir)

    def evaluate_models(forests: list[Forest]) -> DataFrame:
        model_ids = explode(
            lit([forest.model_id for forest in forests]).cast("array<bigint>")
        )
        return (
            usable.withColumn("model_id", model_ids)
            .withColumn("probability", probability_by_model(forests, col("model_id")))
            .groupBy("model_id", "batch_start")
            .agg(*confusion_counts(is_alert()), avg(squared_error()).alias("brier"))
            .select(
                "model_id", "batch_start", *CONFUSION_CELLS, hard_pr_area(), "brier"
            )
        )

    return registry.score_in_groups(registry.releases(), evaluate_models)


@job
def release_disagreements(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Return the transactions on which the current and previous models disagree, and which model is correct."""
    registry = Registry(spark, registry_dir or data_dir)
    forests = registry.forests(registry.releases(last=2))
    previous_prob, current_prob = (
        [forest.probability() for forest in forests]
        if len(forests) == 2
        else [lit(0.0)] * 2
    )
    scored = (
        read_inputs(spark, data_dir, "tx_fraud")
        .filter(is_scorable())
        .withColumns(
            {"previous_probability": previous_prob, "current_probability": current_prob}
        )
    )
    is_current_alert = is_alert("current_probability")
    effect = (
        when(~is_labelled(), "unlabelled")
        .when(is_current_alert == is_fraud(), "fixed")
        .otherwise("broken")
    )
    disagreements = scored.filter(is_alert("previous_probability") != is_current_alert)
    return disagreements.select(
        "transaction_id",
        "previous_probability",
        "current_probability",
        effect.alias("effect"),
    )
