"""Detect compromises that have not been reported yet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    make_dt_interval,
    min_by,
    struct,
    try_divide,
    when,
)

from swipewatch.functions.dates import date_of
from swipewatch.functions.entities import TERMINAL
from swipewatch.functions.labels import (
    COMPROMISED_CUSTOMER,
    is_fraud,
    is_genuine,
    is_labelled,
)
from swipewatch.functions.numbers import finite_or_null
from swipewatch.jobs import job
from swipewatch.operators.ordering import RunningSum, with_window_measures
from swipewatch.operators.skew import salted_lookup_join
from swipewatch.operators.trailing import with_trailing_totals
from swipewatch.plans.preparation.compromises import in_window, with_active_windows
from swipewatch.sources.storage import materialize
from swipewatch.sources.tables import CUSTOMERS, REPORTS, TRANSACTIONS


@job
def detect_compromised_terminals(
    spark: SparkSession, data_dir: str, min_frauds: int = 5
) -> DataFrame:
    """Find runs of consecutive frauds per terminal and flag those whose start is already covered by a report.

    Uses gaps and islands: the running count of genuine transactions is constant within a run, so it serves as the
    grouping key. Unlabelled transactions neither extend nor break a run.
    """
    labelled = TRANSACTIONS.read(
        spark, data_dir, "tx_datetime", "customer_id", "terminal_id", "tx_fraud"
    )
    labelled = labelled.filter(is_labelled() & isnotnull("terminal_id"))
    order_by = ["tx_datetime", "transaction_id"]
    runs = (
        with_window_measures(
            labelled,
            ["terminal_id"],
            order_by,
            run=RunningSum(is_genuine().cast("int")),
        )
        .filter(is_fraud())
        .groupBy("terminal_id", "run")
        .agg(
            min_by("transaction_id", struct(*order_by)).alias("first_transaction_id"),
            F.min("tx_datetime").alias("first_at"),
            F.max("tx_datetime").alias("last_at"),
            count("*").alias("frauds"),
            count_distinct("customer_id").alias("customers"),
        )
        .filter(col("frauds") >= min_frauds)
        .drop("run")
    )
    reports = REPORTS.delivered(spark, data_dir)
    enriched = with_active_windows(
        materialize(runs),
        reports,
        TERMINAL,
        date_of("first_at"),
        "first_transaction_id",
    )
    return enriched.select(*runs.columns, in_window(TERMINAL).alias("reported"))


@job
def detect_compromised_customers(
    spark: SparkSession,
    data_dir: str,
    deviations: float = 3.0,
    days: int = 14,
    min_load: int = 3,
) -> DataFrame:
    """Flag customers with at least ``min_load`` outlier amounts within ``days`` days, without using labels.

    An outlier is more than ``deviations`` standard deviations above the customer's profile mean.
    """
    threshold = finite_or_null("mean_amount") + deviations * finite_or_null(
        "std_amount"
    )
    thresholds = (
        CUSTOMERS.read(spark, data_dir)
        .filter(col("std_amount") > 0)
        .select("customer_id", threshold.alias("limit"))
    )
    transactions = TRANSACTIONS.delivered(spark, data_dir).select(
        "transaction_id", "tx_datetime", "customer_id", "tx_amount"
    )
    joined = salted_lookup_join(
        transactions, thresholds, "customer_id", "transaction_id", "inner"
    )
    # Outliers are rare, so it is cheaper to deduplicate after filtering.
    outliers = (
        joined.filter(finite_or_null("tx_amount") > col("limit"))
        .drop("limit")
        .distinct()
    )
    counts = with_trailing_totals(
        outliers,
        "customer_id",
        "tx_datetime",
        "transaction_id",
        {"load": lit(1)},
        [days],
    )
    trailing_count = col(f"load_{days}d")
    customer_stats = counts.groupBy("customer_id").agg(
        F.min(when(trailing_count >= min_load, col("tx_datetime"))).alias("flagged_at"),
        F.max(trailing_count).alias("peak_load"),
        count("*").alias("unusual_count"),
        F.sum("tx_amount").alias("unusual_amount"),
    )
    return customer_stats.filter(isnotnull("flagged_at"))


@job
def common_point_of_purchase(
    spark: SparkSession, data_dir: str, days: int = 14, min_victims: int = 2
) -> DataFrame:
    """Find terminals that several card theft victims used in the ``days`` days before their card was first misused.

    ``lift`` is the victims' share of the terminal's customers divided by their share of all customers, which
    distinguishes a likely point of compromise from a merely popular terminal. Duplicate rows do not affect the counts.
    """
    transactions = TRANSACTIONS.delivered(spark, data_dir)
    is_misuse = is_fraud() & (col("tx_fraud_scenario") == COMPROMISED_CUSTOMER)
    customers = materialize(
        transactions.groupBy("customer_id").agg(
            F.min(when(is_misuse, col("tx_datetime"))).alias("misused_at")
        )
    )
    baseline_share = customers.agg(try_divide(count("misused_at"), count("*"))).scalar()

    visits = transactions.select(
        "transaction_id", "tx_datetime", "customer_id", "terminal_id"
    ).dropna(subset="terminal_id")
    tx_time = col("tx_datetime")
    misused_at = col("misused_at")
    in_lookback_window = (tx_time < misused_at) & (
        tx_time >= misused_at - make_dt_interval(lit(days))
    )
    terminal_stats = (
        salted_lookup_join(visits, customers.dropna(), "customer_id", "transaction_id")
        .groupBy("terminal_id", "customer_id")
        .agg(bool_or(in_lookback_window).alias("points_here"))
        .groupBy("terminal_id")
        .agg(count_if("points_here").alias("victims"), count("*").alias("customers"))
    )
    victim_share = col("victims") / col("customers")
    candidates = terminal_stats.filter(col("victims") >= min_victims)
    return candidates.withColumns(
        {"victim_share": victim_share, "lift": try_divide(victim_share, baseline_share)}
    )
