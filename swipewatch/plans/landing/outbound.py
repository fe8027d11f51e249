"""Partition transactions into weekly batches and export them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, count_if, date_add, lit

from swipewatch.functions.dates import (
    BATCH_DAYS,
    BATCH_ORIGIN,
    batch_name,
    batch_start,
    in_batch,
)
from swipewatch.functions.numbers import finite_sum
from swipewatch.jobs import job
from swipewatch.operators import union_all
from swipewatch.plans.preparation.reach import DEFAULT_RADIUS, with_terminal_lists
from swipewatch.sources.landing import (
    BATCH_FILES,
    CUSTOMERS_CSV,
    TERMINALS_CSV,
    TRANSACTIONS_CSV,
    land_batches,
)
from swipewatch.sources.storage import add_batches, materialize, work_folder
from swipewatch.sources.tables import CUSTOMERS, TERMINALS, TRANSACTIONS, literal_table


def _land_weekly_batches(
    spark: SparkSession, data_dir: str, landing_dir: str, radius: float
) -> dict[date, str]:
    transactions = TRANSACTIONS.read(spark, data_dir, *TRANSACTIONS_CSV.columns[1:])
    terminals = TERMINALS.read(spark, data_dir)
    customers = materialize(
        with_terminal_lists(CUSTOMERS.read(spark, data_dir), terminals, radius)
    )
    return land_batches(transactions, customers, terminals, landing_dir, batch_start())


@job
def land_batch_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    radius: float = DEFAULT_RADIUS,
) -> DataFrame:
    """Write each week to a named directory of three CSV tables, then read them back and return per-batch totals.

    ``output_dir`` is the landing directory. The returned ``batch_name`` can be passed to ``process_landed_batches``.
    Timestamps are truncated to whole seconds and non-finite numbers are written as empty fields, so that every line
    passes that job's validation. Exact copies of the affected rows are kept under ``_originals``.
    """
    landing_dir = work_folder(spark, output_dir)
    batch_names = _land_weekly_batches(spark, data_dir, landing_dir, radius)
    landed = union_all(
        table.read_back(spark, landing_dir, batch_names.values()).withColumn(
            "file_name", lit(table.file_name)
        )
        for table in BATCH_FILES
    )
    totals = landed.groupBy("batch_name").agg(
        count_if(col("file_name") == TRANSACTIONS_CSV.file_name).alias(
            "transaction_rows"
        ),
        count_if(col("file_name") == CUSTOMERS_CSV.file_name).alias("customer_rows"),
        count_if(col("file_name") == TERMINALS_CSV.file_name).alias("terminal_rows"),
        coalesce(F.sum(array_size("available_terminals")), lit(0)).alias(
            "listed_terminals"
        ),
        finite_sum("tx_amount").alias("amount_sum"),
    )
    batches = literal_table(
        spark, list(batch_names.items()), "batch_start date, batch_name string"
    )
    return batches.join(totals, "batch_name").select("batch_start", *totals.columns)


@job
def csv_batch_sink(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    radius: float = DEFAULT_RADIUS,
) -> DataFrame:
    """Write weekly CSV batches as ``land_batch_files`` does, then read back and return the transactions."""
    landing_dir = work_folder(spark, output_dir)
    return TRANSACTIONS_CSV.read_back(
        spark,
        landing_dir,
        _land_weekly_batches(spark, data_dir, landing_dir, radius).values(),
    )


@job
def parquet_scan(
    spark: SparkSession, data_dir: str, batch: date | None = None
) -> DataFrame:
    """Read deduplicated transactions. With ``batch`` (a Sunday), only row groups containing that week are scanned."""
    return TRANSACTIONS.read(spark, data_dir).filter(in_batch(batch))


@job
def parquet_sink(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch: date | None = None,
) -> DataFrame:
    """Write the ``parquet_scan`` output to ``archive``, partitioned by batch. Partitions are never overwritten."""
    transactions = parquet_scan(spark, data_dir, batch).withColumn(
        "batch_start", batch_start()
    )
    return add_batches(
        transactions, f"{work_folder(spark, output_dir)}/archive", "batch_start"
    )


@job
def tumbling_batches(
    spark: SparkSession,
    data_dir: str,
    days: int = BATCH_DAYS,
    origin: date = BATCH_ORIGIN,
) -> DataFrame:
    """Assign each transaction to a tumbling window of ``days`` days, aligned to ``origin``."""
    start = batch_start(days=days, origin=origin)
    transactions = TRANSACTIONS.read(spark, data_dir, "tx_datetime")
    return transactions.select(
        "transaction_id",
        start.alias("batch_start"),
        date_add(start, days).alias("next_start"),
    )


@job
def batch_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's first and last transaction timestamps, and the batch name derived from them."""
    batches = TRANSACTIONS.delivered(spark, data_dir).groupBy(
        batch_start().alias("batch_start")
    )
    return batches.agg(
        F.min("tx_datetime").alias("first_at"),
        F.max("tx_datetime").alias("last_at"),
        batch_name().alias("batch_name"),
    )
