"""Fraud loss reports by time and by terminal."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    rint,
    try_divide,
    try_sum,
    when,
)

from swipewatch.functions.dates import batch_start, calendar_fields
from swipewatch.functions.labels import is_fraud, is_labelled
from swipewatch.functions.numbers import finite_sum, is_finite
from swipewatch.jobs import job
from swipewatch.operators.ordering import top_n_per_key
from swipewatch.sources.tables import TRANSACTIONS

# Sentinel for "all days of the week" or "all hours" in subtotal rows.
ALL = -1

_WIDE_DECIMAL = "decimal(38, 0)"


@job
def fraud_rate_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, fraud rate and losses in a cube of day of week and hour. Subtotals use -1 to mean all."""
    calendar_cols = calendar_fields()
    transactions = TRANSACTIONS.read(
        spark, data_dir, "tx_datetime", "customer_id", "tx_amount", "tx_fraud"
    )
    return (
        transactions.withColumns(calendar_cols)
        .cube(*calendar_cols)
        .agg(
            F.count("*").alias("transactions"),
            count_distinct("customer_id").alias("customers"),
            count_if(is_labelled()).alias("labelled"),
            count_if(is_fraud()).alias("frauds"),
            try_divide(count_if(is_fraud()), count_if(is_labelled())).alias(
                "fraud_rate"
            ),
            finite_sum("tx_amount", where=is_fraud()).alias("fraud_amount"),
        )
        .fillna(ALL, list(calendar_cols))
    )


@job
def top_loss_terminals(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` terminals by fraud loss per batch, summing integer cents so the ranking is exact.

    A loss that overflows 64 bits keeps its rank, but its ``loss_cents`` is null rather than a partial value.
    """
    transactions = TRANSACTIONS.read(
        spark,
        data_dir,
        "tx_datetime",
        "customer_id",
        "terminal_id",
        "tx_amount",
        "tx_fraud",
    )
    rounded_cents = rint(col("tx_amount") * 100)
    cents = coalesce(
        rounded_cents.try_cast("bigint").cast(_WIDE_DECIMAL),
        rounded_cents.try_cast(_WIDE_DECIMAL),
    )
    losses = (
        transactions.filter(
            is_fraud() & isnotnull("terminal_id") & is_finite("tx_amount")
        )
        .groupBy(batch_start().alias("batch_start"), "terminal_id")
        .agg(
            F.count("*").alias("frauds"),
            count_distinct("customer_id").alias("victims"),
            when(F.count(cents) == F.count("*"), try_sum(cents)).alias("exact"),
            F.sum("tx_amount").alias("roughly"),
        )
        .withColumn("loss_cents", col("exact").try_cast("bigint"))
    )
    order_by = [
        coalesce(col("exact").cast("double") / 100, "roughly").desc(),
        desc("exact"),
        "terminal_id",
    ]
    top_terminals = top_n_per_key(losses, ["batch_start"], order_by, count, "loss_rank")
    return top_terminals.select(
        "batch_start", "loss_rank", "terminal_id", "frauds", "victims", "loss_cents"
    )
