"""Streaming retraining: fit a separate forest for each weekly batch as transactions arrive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, split_part

from swipewatch.jobs import job
from swipewatch.ml.inputs import is_usable, with_inputs
from swipewatch.ml.registry import Registry
from swipewatch.plans.features.table import FEATURE_COLUMNS
from swipewatch.plans.training.runs import MODEL_NAME, summarize_runs, train_forest
from swipewatch.session import run_concurrently
from swipewatch.sources.storage import work_folder
from swipewatch.sources.tables import CUSTOMERS, TERMINALS, TRANSACTIONS
from swipewatch.streaming.feeds import read_raw_stream, for_each_micro_batch
from swipewatch.streaming.history import FeedHistory

# Run ids have the form "week_<batch start>_<epoch>", so they sort by weekly batch and then chronologically.
_RUN_PREFIX = "week_"


def _batch_from_run_id(run_id: str) -> str:
    return run_id.split("_")[1]


class Retrainer:
    """Appends micro-batches to the feature table and refits the model of each weekly batch with new usable rows."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        customers: DataFrame,
        terminals: DataFrame,
    ):
        self._spark = spark
        self._profiles = customers, terminals
        self._features = FeedHistory(
            spark, f"{folder}/weekly_features", "transaction_id", "tx_datetime"
        )
        self._registry = Registry(spark, folder)

    def add(self, transactions: DataFrame, epoch: int) -> None:
        """Process one micro-batch. A replay skips work that an earlier attempt completed."""
        features = with_inputs(transactions, *self._profiles).select(
            "transaction_id", "tx_datetime", *FEATURE_COLUMNS
        )
        new_usable_rows = self._features.admit(features, epoch).filter(is_usable())
        affected_batches = [
            batch
            for (batch,) in new_usable_rows.select("batch_start").distinct().collect()
        ]

        def refit(batch: date) -> None:
            run_id = f"{_RUN_PREFIX}{batch}_{epoch:012d}"
            if not self._registry.has_run(run_id):
                train_forest(
                    self._features.read([batch]),
                    self._registry,
                    run_id,
                    f"{MODEL_NAME} {batch}",
                )

        list(run_concurrently(self._spark, refit, affected_batches))
        if latest_run_id := next(
            filter(
                self._registry.has_model, reversed(self._registry.run_ids(_RUN_PREFIX))
            ),
            None,
        ):
            self._registry.publish(
                latest_run_id, f"{MODEL_NAME} {_batch_from_run_id(latest_run_id)}"
            )

    def summary(self) -> DataFrame:
        """Return the metrics of the latest run for each weekly batch."""
        latest_run_by_batch = {
            _batch_from_run_id(run_id): run_id
            for run_id in self._registry.run_ids(_RUN_PREFIX)
        }
        batch = split_part("run_id", lit("_"), lit(2))
        return summarize_runs(
            self._registry.metrics(latest_run_by_batch.values())
        ).select(
            batch.cast("date").alias("batch_start"),
            (col("train_rows") + col("valid_rows")).alias("usable_rows"),
            col("usable_frauds").alias("frauds"),
            "train_rows",
            "valid_rows",
            "train_area",
            "valid_area",
            (batch == max(latest_run_by_batch, default="")).alias("is_current"),
        )


@job
def incremental_retrain(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit one forest per weekly batch using only that batch's rows, and refit it when late rows arrive.

    ``output_dir`` is the model registry. The latest batch's model stays published even if an older
    batch is refitted afterwards.
    """
    folder = work_folder(spark, output_dir)
    retrainer = Retrainer(
        spark, folder, CUSTOMERS.read(spark, data_dir), TERMINALS.read(spark, data_dir)
    )
    transactions = read_raw_stream(
        spark,
        TRANSACTIONS,
        data_dir,
        "tx_datetime",
        "customer_id",
        "terminal_id",
        "tx_amount",
        "tx_fraud",
    )
    for_each_micro_batch(transactions, folder, "retraining", retrainer.add)
    return retrainer.summary()
