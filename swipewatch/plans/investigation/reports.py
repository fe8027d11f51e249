"""Analysis of compromise reports: episodes, customer exposure and rule backtesting."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    exists,
    explode,
    greatest,
    inline,
    lag,
    lit,
    sequence,
    struct,
)

from swipewatch.functions.dates import date_of
from swipewatch.functions.entities import CUSTOMER, TERMINAL, explode_entities
from swipewatch.functions.labels import (
    confusion_counts,
    is_fraud,
    is_labelled,
    is_large,
)
from swipewatch.functions.numbers import finite_sum
from swipewatch.jobs import job
from swipewatch.operators.skew import salted_lookup_join
from swipewatch.plans.preparation.compromises import (
    window_days,
    with_active_windows,
    with_terminal_coverage,
)
from swipewatch.sources.storage import materialize
from swipewatch.sources.tables import REPORTS, TRANSACTIONS

_ENTITY_KEY = ["entity_kind", "entity_id"]
_PAYMENT_COLUMNS = (
    "tx_datetime",
    "customer_id",
    "terminal_id",
    "tx_amount",
    "tx_fraud",
)


def merge_windows(reports: DataFrame) -> DataFrame:
    """Merge each entity's overlapping or adjacent compromise windows into episodes from ``first_day`` to ``last_day``.

    Reports are pre-aggregated by start date, so each entity's window partition has at most one row per day.
    """
    counts = (
        reports.select(explode_entities(), "start_date")
        .dropna()
        .groupBy(*_ENTITY_KEY, "start_date")
        .count()
    )
    by_entity = Window.partitionBy(*_ENTITY_KEY).orderBy("start_date")
    return (
        counts.withColumn(
            "after_gap",
            datediff("start_date", lag("start_date").over(by_entity)) > window_days(),
        )
        .withColumn("episode", count_if("after_gap").over(by_entity))
        .groupBy(*_ENTITY_KEY, "episode")
        .agg(
            F.min("start_date").alias("first_day"),
            F.max(date_add("start_date", window_days() - 1)).alias("last_day"),
            F.sum("count").alias("reports"),
        )
        .drop("episode")
    )


@job
def compromise_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each terminal's and customer's overlapping compromise windows into episodes, and total their losses."""
    episodes = merge_windows(
        REPORTS.read(spark, data_dir, "start_date", "terminal_id", "customer_id")
    )
    episode_days = materialize(
        episodes.withColumn("day", explode(sequence("first_day", "last_day")))
    )
    transactions = TRANSACTIONS.read(spark, data_dir, *_PAYMENT_COLUMNS).select(
        explode_entities(),
        date_of().alias("day"),
        "transaction_id",
        "tx_amount",
        "tx_fraud",
    )
    losses = (
        salted_lookup_join(
            transactions, episode_days, [*_ENTITY_KEY, "day"], "transaction_id", "inner"
        )
        .groupBy(*_ENTITY_KEY, "first_day")
        .agg(
            count("*").alias("transactions"),
            count_if(is_fraud()).alias("frauds"),
            finite_sum("tx_amount", where=is_fraud()).alias("fraud_amount"),
        )
    )
    episode_starts = episode_days.filter(col("day") == col("first_day")).drop("day")
    return episode_starts.join(losses, [*_ENTITY_KEY, "first_day"], "left").fillna(0)


@job
def exposed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers who used a compromised terminal and need a card reissue, with their subsequent fraud totals."""
    transactions = TRANSACTIONS.delivered(spark, data_dir).select(
        "transaction_id", *_PAYMENT_COLUMNS
    )
    with_coverage = with_terminal_coverage(
        transactions, REPORTS.delivered(spark, data_dir)
    )
    covered_or_fraud = materialize(
        with_coverage.filter(col("is_covered") | is_fraud()).distinct()
    )
    exposures = (
        covered_or_fraud.filter("is_covered")
        .groupBy("customer_id")
        .agg(
            count("*").alias("exposures"),
            count_distinct("terminal_id").alias("exposed_terminals"),
            F.min("tx_datetime").alias("first_exposure"),
            F.max("tx_datetime").alias("last_exposure"),
        )
    )
    first_exposures = exposures.select("customer_id", "first_exposure")
    later_frauds = (
        salted_lookup_join(
            covered_or_fraud.filter(~col("is_covered")),
            first_exposures,
            "customer_id",
            "transaction_id",
            "inner",
        )
        .filter(col("tx_datetime") > col("first_exposure"))
        .groupBy("customer_id")
        .agg(
            count("*").alias("later_frauds"),
            finite_sum("tx_amount").alias("later_fraud_amount"),
        )
    )
    return exposures.join(later_frauds, "customer_id", "left").fillna(0)


@job
def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each fraud rule, and their logical OR, using only the reports available at transaction time."""
    labelled = TRANSACTIONS.read(spark, data_dir, *_PAYMENT_COLUMNS).filter(
        is_labelled()
    )
    rules = {"amount": is_large()}
    for kind in (TERMINAL, CUSTOMER):
        labelled = with_active_windows(
            labelled,
            REPORTS.delivered(spark, data_dir),
            kind,
            date_of(),
            "transaction_id",
        )
        rules[kind] = exists(
            f"{kind}_windows",
            lambda window: window["reported_at"] <= col("tx_datetime"),
        )
    rule_flags = labelled.withColumns(rules).withColumn("any", greatest(*rules))
    rule_metrics = (
        struct(
            lit(name).alias("rule_name"),
            *confusion_counts(col(name)),
            finite_sum("tx_amount", where=col(name) & is_fraud()).alias(
                "caught_amount"
            ),
        )
        for name in (*rules, "any")
    )
    return rule_flags.agg(array(*rule_metrics).alias("rules")).select(inline("rules"))
