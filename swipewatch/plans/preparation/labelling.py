"""Fraud labelling with three rules: large amount, compromised terminal and compromised customer."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    size,
    sort_array,
    when,
)

from swipewatch.functions.dates import batch_start
from swipewatch.functions.draws import KeyedRandom
from swipewatch.functions.entities import CUSTOMER, TERMINAL
from swipewatch.functions.labels import (
    AMOUNT_LIMIT,
    COMPROMISED_CUSTOMER,
    COMPROMISED_TERMINAL,
    GENUINE,
    LARGE_AMOUNT,
    is_large,
)
from swipewatch.functions.numbers import finite_or_null
from swipewatch.jobs import job
from swipewatch.operators.sampling import sample_exact_fraction
from swipewatch.plans.preparation.compromises import (
    REPORT_COLUMNS,
    WINDOW_DAYS,
    in_window,
    with_active_windows,
    with_terminal_coverage,
)
from swipewatch.sources.storage import add_batches, materialize, work_folder
from swipewatch.sources.stored_table import StoredTable
from swipewatch.sources.tables import PURCHASES, REPORTS, TRANSACTIONS, literal_table


@dataclass(frozen=True)
class FraudRules:
    """Fraud rule parameters. ``seed`` determines which purchases of compromised customers are sampled as fraud."""

    amount_limit: float = AMOUNT_LIMIT
    terminal_days: int = WINDOW_DAYS[TERMINAL]
    customer_days: int = WINDOW_DAYS[CUSTOMER]
    picked_share: Fraction = Fraction(1, 3)
    escalation: float = 5.0
    seed: int = 0


DEFAULT_RULES = FraudRules()


def purchase_day() -> Column:
    """Return the date of a raw purchase."""
    return date_add("start_date", col("tx_time_days"))


def build_customer_pools(
    purchases: DataFrame, reports: DataFrame, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per purchase and ``window_start`` of each customer compromise window that covers it."""
    with_windows = with_active_windows(
        purchases, reports, CUSTOMER, purchase_day(), "purchase_id", rules.customer_days
    )
    return with_windows.select(
        *purchases.columns, explode("customer_windows.start_date").alias("window_start")
    )


def sample_fraud_purchases(
    pools: DataFrame, rules: FraudRules = DEFAULT_RULES, pool_by: Sequence[str] = ()
) -> DataFrame:
    """Sample an exact fraction of each start date's pool as fraud, across all customers in the pool."""
    keys = ["window_start", *pool_by]
    rng = KeyedRandom(rules.seed, "window_start", "purchase_id")
    return sample_exact_fraction(
        pools.select(*keys, "purchase_id"), keys, "purchase_id", rules.picked_share, rng
    )


def with_escalated_amount(
    purchases: DataFrame, sampled: DataFrame, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``picked_on``, the start dates for which the purchase was sampled, and scale its amount once per date."""
    dates = sampled.groupBy("purchase_id").agg(
        sort_array(collect_list("window_start")).alias("picked_on")
    )
    joined = purchases.join(dates, "purchase_id", "left").withColumn(
        "picked_on", coalesce("picked_on", array())
    )
    return joined.withColumn(
        "tx_amount",
        aggregate(
            "picked_on",
            finite_or_null("tx_amount"),
            lambda amount, _: amount * rules.escalation,
        ),
    )


def apply_rules(
    purchases: DataFrame,
    reports: DataFrame,
    rules: FraudRules = DEFAULT_RULES,
    pool_by: Sequence[str] = (),
) -> DataFrame:
    """Label purchases. Later rules override earlier ones, and the large-amount rule uses the amount before escalation.

    In addition to ``tx_fraud`` and ``tx_fraud_scenario``, the result includes the intermediate columns ``is_large``,
    ``base_scenario`` (the outcome of the first two rules), ``pool_count`` and ``picked_on``.
    ``pool_by`` adds grouping columns so that different batches are sampled separately.
    """
    flagged = purchases.withColumn("is_large", is_large(limit=rules.amount_limit))
    for kind, days in (
        (TERMINAL, rules.terminal_days),
        (CUSTOMER, rules.customer_days),
    ):
        flagged = with_active_windows(
            flagged, reports, kind, purchase_day(), "purchase_id", days
        )
    amount_scenario = when(col("is_large"), LARGE_AMOUNT).otherwise(GENUINE)
    base_scenario = when(in_window(TERMINAL), COMPROMISED_TERMINAL).otherwise(
        amount_scenario
    )
    flagged = flagged.select(
        *purchases.columns,
        "is_large",
        base_scenario.alias("base_scenario"),
        size("customer_windows").alias("pool_count"),
    )
    sampled = sample_fraud_purchases(
        build_customer_pools(purchases, reports, rules), rules, pool_by
    )
    scenario = when(size("picked_on") > 0, COMPROMISED_CUSTOMER).otherwise(
        col("base_scenario")
    )
    return with_escalated_amount(flagged, sampled, rules).withColumns(
        {"tx_fraud_scenario": scenario, "tx_fraud": (scenario != GENUINE).cast("int")}
    )


def _read(
    spark: SparkSession, data_dir: str, *columns: str
) -> tuple[DataFrame, DataFrame]:
    purchases = PURCHASES.read(spark, data_dir, "start_date", "tx_time_days", *columns)
    return purchases, REPORTS.delivered(spark, data_dir).select(*REPORT_COLUMNS)


@job
def label_frauds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Label raw purchases with all three rules and write them to ``labelled``, partitioned by batch."""
    purchases, reports = _read(
        spark, data_dir, "second_of_day", "customer_id", "terminal_id", "tx_amount"
    )
    labelled = apply_rules(purchases, reports, FraudRules(seed=seed))
    stored = add_batches(
        labelled, f"{work_folder(spark, output_dir)}/labelled", "start_date"
    )
    return stored.select(
        "purchase_id",
        "base_scenario",
        "pool_count",
        "picked_on",
        "tx_fraud_scenario",
        "tx_fraud",
        "tx_amount",
    )


@job
def fraud_scenario_counts(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Count purchases per batch by first matching rule, unlike the stored scenario, which records the last match."""
    labelled = apply_rules(
        *_read(spark, data_dir, "customer_id", "terminal_id", "tx_amount"),
        FraudRules(seed=seed),
    )
    is_base_genuine = col("base_scenario") == GENUINE
    return labelled.groupBy("start_date").agg(
        count("*").alias("purchases"),
        count_if("is_large").alias("by_amount"),
        count_if(~col("is_large") & ~is_base_genuine).alias("by_terminal"),
        count_if(is_base_genuine & (col("pool_count") > 0)).alias("pooled_only"),
        count_if(is_base_genuine & (size("picked_on") > 0)).alias("by_customer"),
    )


@job
def label_amount_threshold(
    spark: SparkSession, data_dir: str, limit: float = AMOUNT_LIMIT
) -> DataFrame:
    """Label purchases using only the large-amount rule."""
    fraud_label = is_large(limit=limit).cast("int")
    purchases = PURCHASES.read(spark, data_dir, "tx_amount")
    return purchases.withColumns(
        {"tx_fraud": fraud_label, "tx_fraud_scenario": fraud_label * LARGE_AMOUNT}
    )


@job
def label_compromised_terminals(
    spark: SparkSession, data_dir: str, days: int = WINDOW_DAYS[TERMINAL]
) -> DataFrame:
    """Label purchases using only the compromised-terminal rule."""
    with_windows = with_active_windows(
        *_read(spark, data_dir, "terminal_id"),
        TERMINAL,
        purchase_day(),
        "purchase_id",
        days,
    )
    fraud_label = in_window(TERMINAL).cast("int")
    return with_windows.select(
        "purchase_id",
        fraud_label.alias("tx_fraud"),
        (fraud_label * COMPROMISED_TERMINAL).alias("tx_fraud_scenario"),
    )


@job
def compromised_customer_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each compromise start date, return the affected customers' purchases within the 14-day window."""
    days_since_start = datediff(purchase_day(), "window_start").alias("days_in")
    pools = build_customer_pools(*_read(spark, data_dir, "customer_id"))
    return pools.select("window_start", "purchase_id", "customer_id", days_since_start)


@job
def exact_fraction_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """For each compromise start date, sample one third of the affected customers' purchases as fraud."""
    return sample_fraud_purchases(
        build_customer_pools(*_read(spark, data_dir, "customer_id")),
        FraudRules(seed=seed),
    )


@job
def escalate_amounts(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return each purchase's amount before and after the compromised-customer rule (5x each time it is sampled)."""
    purchases = PURCHASES.read(spark, data_dir, "tx_amount").withColumn(
        "raw_amount", col("tx_amount")
    )
    escalated = with_escalated_amount(
        purchases, exact_fraction_sample(spark, data_dir, seed)
    )
    return escalated.select(
        "purchase_id", "raw_amount", size("picked_on").alias("picks"), "tx_amount"
    )


def relabel(transactions: DataFrame, reports: DataFrame) -> DataFrame:
    """Label transactions at reported terminals as fraud, and set ``changed`` on rows whose labels were updated.

    The compromised-customer scenario takes precedence over the compromised-terminal scenario and is preserved.
    """
    is_covered = col("is_covered")
    stored_scenario = col("tx_fraud_scenario")
    fraud_label = when(is_covered, 1).otherwise(col("tx_fraud"))
    should_override = is_covered & ~stored_scenario.eqNullSafe(COMPROMISED_CUSTOMER)
    scenario = when(should_override, COMPROMISED_TERMINAL).otherwise(stored_scenario)
    is_changed = ~(
        fraud_label.eqNullSafe(col("tx_fraud")) & scenario.eqNullSafe(stored_scenario)
    )
    labels = {
        "tx_fraud": fraud_label,
        "tx_fraud_scenario": scenario,
        "changed": is_changed,
    }
    return (
        with_terminal_coverage(transactions, reports)
        .withColumns(labels)
        .drop("is_covered")
    )


@job
def relabel_from_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge terminal reports into the stored labels, and list the batches that need retraining.

    New transactions are first inserted into the ``transactions`` table. Only batches with changed labels are then
    rewritten, and they are recorded in the ``changed_batches`` table. The label merge is idempotent.
    """
    work_dir = work_folder(spark, output_dir)
    table = StoredTable(spark, f"{work_dir}/transactions", partition_by="batch_start")
    delivered = TRANSACTIONS.read(spark, data_dir).withColumn(
        "batch_start", batch_start()
    )
    if table.exists():
        table.upsert(
            materialize(delivered.join(table.read(), "transaction_id", "left_anti")),
            ["transaction_id"],
        )
    else:
        table.replace(delivered)
    reports = REPORTS.delivered(spark, data_dir)
    relabelled = relabel(table.read(), reports)
    changed_batches = table.partitions_of(relabelled.filter("changed"))
    StoredTable(spark, f"{work_dir}/changed_batches").replace(
        literal_table(spark, list(zip(changed_batches)), "batch_start date").coalesce(1)
    )
    if changed_batches:
        table.replace_partitions(
            relabel(table.read(changed_batches), reports).drop("changed")
        )
    return relabelled.select(
        "transaction_id", "batch_start", "tx_fraud", "tx_fraud_scenario", "changed"
    )
