"""Weekly training pipeline, from raw purchases to a published model for each batch.

Layout of the output directory, which is also the model registry:

    cycle/cursor/             the last completed batch and the start date of the next
    cycle/labelled/           the finalized, labelled transactions, partitioned by batch
    cycle/<start date>/       the batch's landed CSV tables, feature table and quarantine
    validation_predictions/   the CSV export for the latest model

Each step writes its output atomically and is skipped if that output already exists, so an interrupted
cycle can safely be restarted.
"""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, lit, substr, substring_index

from swipewatch.functions.dates import BATCH_DAYS
from swipewatch.functions.numbers import finite_or_null
from swipewatch.jobs import job
from swipewatch.ml.registry import Registry
from swipewatch.plans.features.table import read_feature_table
from swipewatch.plans.landing.inbound import LANDED_FEATURES, store_landed_features
from swipewatch.plans.preparation.labelling import apply_rules
from swipewatch.plans.preparation.purchases import finalize
from swipewatch.plans.preparation.reach import DEFAULT_RADIUS, with_terminal_lists
from swipewatch.plans.training.runs import (
    MODEL_NAME,
    export_validation_pairs,
    summarize_runs,
    score_splits,
    split_features,
    train_forest,
)
from swipewatch.session import run_concurrently
from swipewatch.sources.landing import TRANSACTIONS_CSV, land_batches, read_lines
from swipewatch.sources.storage import FileSystem, add_batches, materialize, work_folder
from swipewatch.sources.stored_table import Pointer
from swipewatch.sources.tables import CUSTOMERS, PURCHASES, REPORTS, TERMINALS

_RUN_PREFIX = "cycle-"


class _TrainedBatch(NamedTuple):
    start: date
    run_id: str
    run_name: str
    scored: DataFrame | None


class WeeklyCycle:
    """A resumable weekly training pipeline that persists its state in the output directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._files = FileSystem(spark)
        self._registry = Registry(spark, folder)
        self._cursor = Pointer(spark, f"{folder}/cycle/cursor")

    def run(
        self,
        purchases: DataFrame,
        customers: DataFrame,
        terminals: DataFrame,
        reports: DataFrame,
        radius: float = DEFAULT_RADIUS,
        until: date | None = None,
    ) -> None:
        """Process the batches after the last completed one, optionally only those starting before ``until``.

        Batches are independent, so they are prepared and trained concurrently. Their models are
        published, and the cursor is advanced, strictly in date order.
        """
        if cursor := self._cursor.get():
            purchases = purchases.filter(
                col("start_date") > date.fromisoformat(cursor["finished"])
            )
        if until:
            purchases = purchases.filter(col("start_date") < until)
        finalized = materialize(finalize(purchases, customers, terminals, radius))
        labelled = apply_rules(finalized, reports, pool_by=["start_date"]).withColumn(
            "tx_amount", finite_or_null("tx_amount")
        )
        labelled = labelled.select("start_date", *TRANSACTIONS_CSV.columns)
        labelled = add_batches(
            labelled, f"{self._folder}/cycle/labelled", "start_date", keep_existing=True
        )
        customers_with_terminals = materialize(
            with_terminal_lists(customers, terminals, radius)
        )

        def land_and_train(start_date: date) -> _TrainedBatch:
            transactions = labelled.filter(col("start_date") == start_date)
            return self._train(
                start_date,
                self._land(
                    start_date, transactions, customers_with_terminals, terminals
                ),
            )

        start_dates = sorted(
            start_date
            for (start_date,) in labelled.select("start_date").distinct().collect()
        )
        for batch in run_concurrently(self._spark, land_and_train, start_dates):
            self._finish(batch)

    def summary(self) -> DataFrame:
        """Return one row per completed batch with the metrics recorded by its run."""
        last_run_id = _RUN_PREFIX + (self._cursor.get() or {"finished": ""})["finished"]
        completed_run_ids = [
            run_id
            for run_id in self._registry.run_ids(_RUN_PREFIX)
            if run_id <= last_run_id
        ]
        start_date = substr("run_id", lit(len(_RUN_PREFIX) + 1)).cast("date")
        return summarize_runs(self._registry.metrics(completed_run_ids)).select(
            start_date.alias("start_date"),
            substring_index("run_name", " ", -1).alias("batch_name"),
            date_add(start_date, BATCH_DAYS).alias("next_start"),
            "feature_rows",
            col("feature_frauds").alias("frauds"),
            "train_area",
            "valid_area",
        )

    def _land(
        self,
        start_date: date,
        transactions: DataFrame,
        customers: DataFrame,
        terminals: DataFrame,
    ) -> str:
        landing_dir = f"{self._folder}/cycle/{start_date}/landing"
        if not self._files.names(landing_dir):
            land_batches(
                transactions, customers, terminals, landing_dir, col("start_date")
            )
        (batch_name,) = self._files.names(landing_dir)
        return batch_name

    def _train(self, start_date: date, batch_name: str) -> _TrainedBatch:
        batch_dir = f"{self._folder}/cycle/{start_date}"
        if not self._files.names(f"{batch_dir}/{LANDED_FEATURES}"):
            store_landed_features(
                read_lines(self._spark, f"{batch_dir}/landing", [batch_name]), batch_dir
            )
        features = read_feature_table(self._spark, f"{batch_dir}/{LANDED_FEATURES}")
        run_id = f"{_RUN_PREFIX}{start_date}"
        run_name = f"{MODEL_NAME} {batch_name}"
        if not self._registry.has_run(run_id):
            run = train_forest(features, self._registry, run_id, run_name)
            return _TrainedBatch(
                start_date, run_id, run_name, run.scored if run.model else None
            )
        if not self._registry.has_model(run_id):
            return _TrainedBatch(start_date, run_id, run_name, None)
        split_df, _ = split_features(features)
        return _TrainedBatch(
            start_date,
            run_id,
            run_name,
            score_splits(split_df, self._registry.load_model(run_id)),
        )

    def _finish(self, batch: _TrainedBatch) -> None:
        if batch.scored is not None:
            export_validation_pairs(
                batch.scored, f"{self._folder}/validation_predictions"
            )
            self._registry.publish(batch.run_id, batch.run_name)
        self._cursor.set(
            {
                "finished": str(batch.start),
                "next_start": str(batch.start + timedelta(BATCH_DAYS)),
            }
        )


@job
def weekly_cycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    radius: float = DEFAULT_RADIUS,
    until: date | None = None,
) -> DataFrame:
    """Finalize, label, land, build features, train and publish each batch, resuming from the stored cursor.

    With ``until``, batches that start on or after that date are left for a later run.
    """
    cycle = WeeklyCycle(spark, work_folder(spark, output_dir))
    tables = (
        table.read(spark, data_dir) for table in (PURCHASES, CUSTOMERS, TERMINALS)
    )
    cycle.run(*tables, REPORTS.delivered(spark, data_dir), radius, until)
    return cycle.summary()
