"""Model explainability: feature contributions, partial dependence and permutation importance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, count_if, inline, lit, struct

from swipewatch.functions.labels import ALERT_THRESHOLD, is_alert, squared_error
from swipewatch.jobs import job
from swipewatch.ml.inputs import INPUTS, is_scorable, read_inputs, read_usable
from swipewatch.ml.registry import Registry
from swipewatch.operators.sampling import with_permuted_columns
from swipewatch.sources.storage import materialize

PROBE_AMOUNTS = range(20, 421, 40)


@job
def explain_alerts(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None
) -> DataFrame:
    """Compute each feature's contribution to each alert from its decision paths through the trees.

    An alert's probability equals its contributions plus the mean fraud rate of the root nodes. Contributions
    are accumulated during tree traversal, so no additional shuffle is needed.
    """
    forest = Registry(spark, registry_dir or data_dir).current_forest()
    scorable = read_inputs(spark, data_dir).filter(is_scorable())
    return scorable.select(
        "transaction_id", inline(forest.explanation(above=ALERT_THRESHOLD))
    )


@job
def amount_partial_dependence(
    spark: SparkSession,
    data_dir: str,
    registry_dir: str | None = None,
    amounts: Sequence[int] = PROBE_AMOUNTS,
) -> DataFrame:
    """Compute the mean probability and alert count at each given amount, holding all other features fixed."""
    forest = Registry(spark, registry_dir or data_dir).current_forest()
    scorable = read_inputs(spark, data_dir).filter(is_scorable())
    amount_scores = (
        struct(
            lit(amount).alias("probe_amount"),
            forest.probability(tx_amount=lit(float(amount))).alias("probability"),
        )
        for amount in amounts
    )
    return (
        scorable.select(inline(array(*amount_scores)))
        .groupBy("probe_amount")
        .agg(
            count("*").alias("transactions"),
            avg("probability").alias("mean_probability"),
            count_if(is_alert()).alias("alerts"),
        )
    )


@job
def permutation_importance(
    spark: SparkSession, data_dir: str, registry_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Compute the increase in Brier score when each feature in turn is permuted across transactions."""
    forest = Registry(spark, registry_dir or data_dir).current_forest()
    permuted = with_permuted_columns(
        materialize(read_usable(spark, data_dir)),
        INPUTS,
        "transaction_id",
        "other",
        seed,
    )
    permuted_errors = (
        struct(
            lit(name).alias("input_name"),
            squared_error(forest.probability(**{name: col(f"other.{name}")})).alias(
                "error"
            ),
        )
        for name in INPUTS
    )
    errors = permuted.select(
        squared_error(forest.probability()).alias("base_error"),
        array(*permuted_errors).alias("trials"),
    )
    return (
        errors.select("base_error", inline("trials"))
        .groupBy("input_name")
        .agg(
            count("*").alias("row_count"),
            avg("base_error").alias("base_brier"),
            avg("error").alias("shuffled_brier"),
        )
        .withColumn("importance", col("shuffled_brier") - col("base_brier"))
    )
