"""Backtest of the benefits and costs of blocking cards on model alerts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    unix_date,
)

from swipewatch.functions.dates import date_of
from swipewatch.functions.labels import is_alert, is_fraud, is_genuine
from swipewatch.functions.numbers import finite_sum
from swipewatch.jobs import job
from swipewatch.ml.inputs import read_inputs
from swipewatch.ml.registry import Registry
from swipewatch.operators.sessions import find_period_starts
from swipewatch.operators.skew import salted_lookup_join
from swipewatch.sources.storage import materialize
from swipewatch.sources.tables import TRANSACTIONS

BLOCK_DAYS = 14


@job
def card_blocking_backtest(
    spark: SparkSession,
    data_dir: str,
    registry_dir: str | None = None,
    days: int = BLOCK_DAYS,
) -> DataFrame:
    """Simulate blocking a card for ``days`` days on an alert, and report the fraud and genuine payments declined.

    Returns one row per block. A block declines all of the card's transactions from the alert's timestamp onward,
    scorable or not. Alerts during a block neither extend it nor start a new one.
    """

    def time_bucket(time_col: str) -> Column:
        return floor(unix_date(date_of(time_col)) / days)

    block_duration = lit(timedelta(days))
    forest = Registry(spark, registry_dir or data_dir).current_forest()
    alerts = (
        read_inputs(spark, data_dir)
        .withColumn("probability", forest.probability())
        .filter(is_alert())
    )
    blocks = find_period_starts(
        alerts, "customer_id", "tx_datetime", block_duration
    ).toDF("customer_id", "blocked_at")
    # A block overlaps at most two time buckets of its own length, which turns the range join into an equi-join.
    blocks = blocks.withColumn(
        "period",
        explode(array(time_bucket("blocked_at"), time_bucket("blocked_at") + 1)),
    )
    payments = TRANSACTIONS.read(
        spark, data_dir, "tx_datetime", "customer_id", "tx_amount", "tx_fraud"
    )
    payments = payments.withColumn("period", time_bucket("tx_datetime"))
    candidates = salted_lookup_join(
        payments,
        materialize(blocks),
        ["customer_id", "period"],
        "transaction_id",
        "inner",
    )
    tx_time = col("tx_datetime")
    block_start = col("blocked_at")
    return (
        candidates.filter(
            (block_start <= tx_time) & (tx_time < block_start + block_duration)
        )
        .groupBy("customer_id", "blocked_at")
        .agg(
            count("*").alias("declined"),
            count_if(is_fraud()).alias("frauds_stopped"),
            count_if(is_genuine()).alias("genuine_declined"),
            finite_sum("tx_amount", where=is_fraud()).alias("fraud_amount"),
            finite_sum("tx_amount", where=is_genuine()).alias("genuine_amount"),
        )
    )
