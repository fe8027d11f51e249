"""Validate and clean raw purchases and convert them to transactions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from swipewatch.functions.dates import SECONDS_PER_DAY, timestamp_at_offset
from swipewatch.functions.draws import KeyedRandom
from swipewatch.functions.numbers import finite_or_null, round_to_cents
from swipewatch.jobs import job
from swipewatch.operators.ordering import with_zero_based_index
from swipewatch.operators.skew import salted_lookup_join
from swipewatch.plans.preparation.reach import (
    DEFAULT_RADIUS,
    customers_with_nearby_terminals,
)
from swipewatch.sources.storage import add_batches, materialize, work_folder
from swipewatch.sources.tables import (
    CUSTOMERS,
    HOME_POSITION,
    PURCHASES,
    TERMINALS,
    TRANSACTIONS,
)


def is_within_day() -> Column:
    """Return whether ``second_of_day`` is strictly between 0 and ``SECONDS_PER_DAY``."""
    return (col("second_of_day") > 0) & (col("second_of_day") < SECONDS_PER_DAY)


def with_timestamp(purchases: DataFrame) -> DataFrame:
    """Add ``tx_time_seconds`` (seconds since the start of the batch) and ``tx_datetime``."""
    seconds = col("tx_time_days").cast("long") * SECONDS_PER_DAY + col("second_of_day")
    return purchases.withColumns(
        {
            "tx_time_seconds": seconds,
            "tx_datetime": timestamp_at_offset("start_date", seconds),
        }
    )


def with_repaired_amount(purchases: DataFrame, rng: KeyedRandom) -> DataFrame:
    """Round ``tx_amount`` to cents, imputing negative amounts with a uniform sample from 0 to ``2 * mean_amount``.

    Also adds ``rounded_amount``, which is not imputed and is null where the raw amount is invalid.
    """
    amount = finite_or_null("tx_amount")
    mean = finite_or_null("mean_amount")
    rounded = when(amount >= 0, round_to_cents(amount))
    imputed = when(
        (amount < 0) & (mean > 0),
        round_to_cents(rng.uniform("repaired amount", 0.0, 2 * mean)),
    )
    return purchases.withColumns(
        {"rounded_amount": rounded, "tx_amount": coalesce(rounded, imputed)}
    )


def filter_valid_purchases(
    purchases: DataFrame,
    customers: DataFrame,
    terminals: DataFrame,
    radius: float = DEFAULT_RADIUS,
) -> DataFrame:
    """Keep purchases with a valid time of day whose customer has a terminal within ``radius``; add ``mean_amount``."""
    eligible_customers = customers_with_nearby_terminals(
        customers.select("customer_id", "mean_amount", *HOME_POSITION),
        terminals,
        radius,
    )
    return salted_lookup_join(
        purchases.filter(is_within_day()),
        materialize(eligible_customers.drop(*HOME_POSITION)),
        "customer_id",
        "purchase_id",
        "inner",
    )


def finalize(
    purchases: DataFrame,
    customers: DataFrame,
    terminals: DataFrame,
    radius: float = DEFAULT_RADIUS,
    seed: int = 0,
) -> DataFrame:
    """Return valid purchases with timestamps, repaired amounts and a zero-based, time-ordered id per batch."""
    timestamped = with_timestamp(
        filter_valid_purchases(purchases, customers, terminals, radius)
    )
    repaired = with_repaired_amount(timestamped, KeyedRandom(seed, "purchase_id")).drop(
        "mean_amount", "second_of_day"
    )
    return with_zero_based_index(
        repaired, ["start_date"], ["tx_time_seconds", "purchase_id"], "transaction_id"
    )


@job
def finalize_purchases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    radius: float = DEFAULT_RADIUS,
    seed: int = 0,
) -> DataFrame:
    """Convert raw purchases to transactions with sequential ids and write to ``finalized``, partitioned by batch."""
    input_dfs = (
        table.read(spark, data_dir) for table in (PURCHASES, CUSTOMERS, TERMINALS)
    )
    transactions = finalize(*input_dfs, radius, seed).select(
        "purchase_id",
        "start_date",
        "transaction_id",
        "tx_datetime",
        "tx_time_seconds",
        "customer_id",
        "terminal_id",
        "rounded_amount",
        "tx_amount",
    )
    return add_batches(
        transactions, f"{work_folder(spark, output_dir)}/finalized", "start_date"
    )


@job
def filter_valid_transactions(
    spark: SparkSession, data_dir: str, radius: float = DEFAULT_RADIUS
) -> DataFrame:
    """Return the raw purchases that pass the validation in ``finalize``, unmodified."""
    purchases = PURCHASES.read(spark, data_dir)
    valid_purchases = filter_valid_purchases(
        purchases,
        CUSTOMERS.read(spark, data_dir),
        TERMINALS.read(spark, data_dir),
        radius,
    )
    return valid_purchases.select(*purchases.columns)


@job
def offsets_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw purchase's timestamp and its offset in seconds from the start of its batch."""
    purchases = PURCHASES.read(
        spark, data_dir, "start_date", "tx_time_days", "second_of_day"
    )
    return with_timestamp(purchases).select(
        "purchase_id", "tx_time_seconds", "tx_datetime"
    )


@job
def repair_amounts(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return each purchase's raw, rounded and repaired amounts."""
    purchases = PURCHASES.read(spark, data_dir, "customer_id", "tx_amount").withColumn(
        "raw_amount", col("tx_amount")
    )
    mean_amounts = CUSTOMERS.read(spark, data_dir, "customer_id", "mean_amount")
    repaired = with_repaired_amount(
        salted_lookup_join(purchases, mean_amounts, "customer_id", "purchase_id"),
        KeyedRandom(seed, "purchase_id"),
    )
    return repaired.select(
        "purchase_id", "raw_amount", "mean_amount", "rounded_amount", "tx_amount"
    )


@job
def chronological_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive zero-based ids to all transactions in time order, without a single-partition sort."""
    transactions = TRANSACTIONS.read(spark, data_dir, "tx_datetime")
    return with_zero_based_index(
        transactions, [], ["tx_datetime", "transaction_id"], "chronological_id"
    )
