"""Streaming ingestion of the transaction feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, date_add, isnull, when

from swipewatch.functions.dates import (
    BATCH_DAYS,
    batch_name,
    batch_start,
    is_late_arrival,
)
from swipewatch.functions.labels import is_fraud
from swipewatch.functions.numbers import finite_sum, is_finite
from swipewatch.jobs import job
from swipewatch.sources.storage import work_folder
from swipewatch.sources.tables import TRANSACTIONS
from swipewatch.streaming.feeds import (
    append_to_table,
    read_deduplicated_stream,
    repartition_for_write,
    upsert_aggregates,
)


@job
def stream_ingest_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each transaction exactly once to its weekly partition, regardless of lateness, and return the valid rows.

    Valid rows go to ``ingested/status=valid`` and invalid rows, with a ``reason``, to ``ingested/status=quarantined``.
    Both are written by one sink, so they are committed atomically.
    """
    columns = ("tx_datetime", "customer_id", "terminal_id", "tx_amount", "tx_fraud")
    quarantine_reason = (
        when(isnull("terminal_id"), "terminal_id is missing")
        .when(~is_finite("tx_amount"), "tx_amount is missing or not finite")
        .when(col("tx_amount") < 0, "tx_amount is negative")
    )
    validated = read_deduplicated_stream(
        spark, TRANSACTIONS, data_dir, *columns, "received_at"
    ).select(
        "transaction_id",
        batch_start().alias("batch_start"),
        *columns,
        is_late_arrival().alias("is_late"),
        when(quarantine_reason.isNull(), "valid")
        .otherwise("quarantined")
        .alias("status"),
        quarantine_reason.alias("reason"),
    )
    partition_columns = "status", "batch_start"
    repartitioned = repartition_for_write(
        validated, "transaction_id", *partition_columns
    )
    ingested = append_to_table(
        repartitioned, work_folder(spark, output_dir), "ingested", *partition_columns
    )
    return ingested.filter(col("status") == "valid").drop("status", "reason")


@job
def stream_tumbling_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each weekly batch's name, cursor (``next_start``) and totals into the ``batches`` table."""
    totals = (
        read_deduplicated_stream(
            spark, TRANSACTIONS, data_dir, "tx_datetime", "tx_amount", "tx_fraud"
        )
        .groupBy(
            batch_start().alias("batch_start"),
            date_add(batch_start(), BATCH_DAYS).alias("next_start"),
        )
        .agg(
            batch_name().alias("batch_name"),
            count("*").alias("transactions"),
            count_if(is_fraud()).alias("frauds"),
            finite_sum("tx_amount").alias("amount_sum"),
        )
    )
    return upsert_aggregates(
        totals, work_folder(spark, output_dir), "batches", ["batch_start"]
    )
