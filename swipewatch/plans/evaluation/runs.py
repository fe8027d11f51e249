"""Evaluation of logged runs by their binary predictions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    lit,
    percentile_approx,
    when,
)

from swipewatch.functions.dates import date_of
from swipewatch.functions.draws import bootstrap_counts
from swipewatch.functions.labels import (
    CONFUSION_CELLS,
    confusion_counts,
    hard_pr_area,
    is_alert,
    is_fraud,
    is_labelled,
    prediction,
)
from swipewatch.functions.numbers import finite_sum
from swipewatch.jobs import job
from swipewatch.operators.ordering import top_n_per_key
from swipewatch.operators.sampling import VALID
from swipewatch.plans.training.runs import AREA_SUFFIX, export_validation_pairs
from swipewatch.sources.storage import work_folder
from swipewatch.sources.stored_table import StoredTable
from swipewatch.sources.tables import RUN_SCORES, TRANSACTIONS

RUN_AND_SPLIT = ("run_id", "split_name")


def is_valid_score() -> Column:
    """Return whether ``fraud_score`` is between 0 and 1, inclusive."""
    return col("fraud_score").between(0, 1)


def read_labelled_scores(
    spark: SparkSession, data_dir: str, label_filter: Column | None = None
) -> DataFrame:
    """Join the deduplicated valid scores to the transactions matching ``label_filter`` (default: all labelled)."""
    scores = (
        RUN_SCORES.delivered(spark, data_dir)
        .filter(is_valid_score())
        .drop("scored_at")
        .distinct()
    )
    labelled = TRANSACTIONS.delivered(spark, data_dir).filter(
        is_labelled() if label_filter is None else label_filter
    )
    return scores.join(labelled.dropDuplicates(["transaction_id"]), "transaction_id")


@job
def run_metrics_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each run's confusion counts and PR AUC per split to the ``run_metrics`` table.

    Recording a run again overwrites its partition and leaves other runs unchanged.
    """
    scores = read_labelled_scores(spark, data_dir)
    counts = scores.groupBy(*RUN_AND_SPLIT).agg(
        *confusion_counts(is_alert("fraud_score"))
    )
    metric_name = concat("split_name", lit(AREA_SUFFIX)).alias("metric_name")
    metrics_table = StoredTable(
        spark, f"{work_folder(spark, output_dir)}/run_metrics", partition_by="run_id"
    )
    metrics_table.replace_partitions(
        counts.select(*RUN_AND_SPLIT, metric_name, *CONFUSION_CELLS, hard_pr_area())
    )
    return metrics_table.read()


@job
def prediction_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each run's validation labels and predictions as CSV, overwriting the last export, and read them back."""
    scored = read_labelled_scores(spark, data_dir).select(
        *RUN_AND_SPLIT, "tx_fraud", prediction("fraud_score")
    )
    export = export_validation_pairs(
        scored, f"{work_folder(spark, output_dir)}/run_predictions", "run_id"
    )
    return export.read().select(
        "run_id", col("TX_FRAUD").alias("tx_fraud"), "prediction"
    )


@job
def recall_by_scenario(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's recall and caught and missed amounts per fraud scenario. An unknown scenario is -1."""
    is_caught = is_alert("fraud_score")
    scenario = coalesce("tx_fraud_scenario", lit(-1)).alias("scenario")
    return (
        read_labelled_scores(spark, data_dir, is_fraud())
        .groupBy(*RUN_AND_SPLIT, scenario)
        .agg(
            count("*").alias("frauds"),
            count_if(is_caught).alias("caught"),
            (count_if(is_caught) / count("*")).alias("fraud_recall"),
            finite_sum("tx_amount", where=is_caught).alias("caught_amount"),
            finite_sum("tx_amount", where=~is_caught).alias("missed_amount"),
        )
    )


@job
def card_precision_top_k(
    spark: SparkSession, data_dir: str, budgets: Sequence[int] = (10, 100)
) -> DataFrame:
    """Compute card precision@k per run and day: the share of the k highest-scoring cards that were defrauded.

    Each value in ``budgets`` is a k, the number of cards that investigators can check in a day.
    """
    group_keys = ["run_id", "tx_date"]
    cards = (
        read_labelled_scores(spark, data_dir)
        .groupBy("run_id", date_of().alias("tx_date"), "customer_id")
        .agg(
            F.max("fraud_score").alias("score"), bool_or(is_fraud()).alias("defrauded")
        )
    )
    top_cards = top_n_per_key(
        cards, group_keys, [desc("score"), "customer_id"], max(budgets), "place"
    )
    top_k_counts = (
        top_cards.withColumn("k", explode(lit(list(budgets))))
        .filter(col("place") <= col("k"))
        .groupBy(*group_keys, "k")
        .agg(
            count("*").alias("cards_checked"),
            count_if("defrauded").alias("cards_caught"),
        )
    )
    # Referencing the score keeps it from being pruned, so both uses of ``cards`` share a plan that Spark computes once.
    totals = cards.groupBy(*group_keys).agg(
        count(when(col("defrauded"), col("score"))).alias("cards_defrauded")
    )
    return top_k_counts.join(totals, group_keys).withColumn(
        "card_precision", col("cards_caught") / col("cards_checked")
    )


@job
def metric_confidence_intervals(
    spark: SparkSession,
    data_dir: str,
    confidence: float = 0.95,
    resamples: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Compute a bootstrap confidence interval for each run's validation PR AUC, to see whether runs really differ.

    The metric depends only on the four confusion counts, so resampling rows is equivalent to drawing those counts
    from a multinomial distribution. The data is therefore read once, regardless of the number of resamples.
    """
    scores = read_labelled_scores(spark, data_dir).filter(col("split_name") == VALID)
    counts = scores.groupBy("run_id").agg(
        count("*").alias("row_count"), *confusion_counts(is_alert("fraud_score"))
    )
    run_cols = ("run_id", "row_count", "observed")
    resampled = (
        counts.withColumn("observed", hard_pr_area())
        .select(
            *run_cols,
            explode(bootstrap_counts(array(*CONFUSION_CELLS), resamples, seed)).alias(
                "cells"
            ),
        )
        .select(
            *run_cols,
            *(col("cells")[i].alias(name) for i, name in enumerate(CONFUSION_CELLS)),
        )
    )
    tail_prob = (1 - confidence) / 2
    bounds = resampled.groupBy(*run_cols).agg(
        percentile_approx(hard_pr_area(), [tail_prob, 1 - tail_prob], resamples).alias(
            "bounds"
        )
    )
    return bounds.select(
        "run_id",
        "row_count",
        col("observed").alias("area_under_pr"),
        col("bounds")[0].alias("area_low"),
        col("bounds")[1].alias("area_high"),
    )
