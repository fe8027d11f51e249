"""Unsupervised anomaly scoring and ranking of transactions.

The model is one histogram per signal, fitted on all transactions. A transaction's score is the sum of its
signals' surprisal (Goldstein and Dengel, "Histogram-based Outlier Score", 2012). Fitting is a single
aggregation, scoring is a lookup, and the largest term tells an investigator which signal to examine.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    floor,
    greatest,
    lit,
    log,
    log2,
    when,
)

from swipewatch.functions.numbers import distance, finite_or_null
from swipewatch.jobs import job
from swipewatch.ml.inputs import read_inputs
from swipewatch.operators.ordering import OrderedGroups, row_number
from swipewatch.sources.storage import materialize
from swipewatch.sources.tables import HOME_POSITION, TERMINAL_POSITION

# Categorical signals, for which rare values are anomalous. For all other signals, high values are anomalous.
_UNORDERED_SIGNALS = ("hour",)
_BINS_PER_DOUBLING = 8


def _log_bin(value: Column) -> Column:
    """Return the value's log-scale bin index. Log scaling limits each signal to about 8,000 bins."""
    return floor(
        log2(1 + when(value < 0, 0).otherwise(finite_or_null(value)))
        * _BINS_PER_DOUBLING
    ).cast("int")


def signal_bins() -> dict[str, Column]:
    """Return the histogram bin expression for each signal. A bin is null if any of its inputs is missing."""
    amount = finite_or_null("tx_amount")
    mean = finite_or_null("mean_amount")
    stddev = finite_or_null("std_amount")
    return {
        "amount": _log_bin(F.abs(amount)),
        "amount_for_customer": _log_bin(when(stddev > 0, (amount - mean) / stddev)),
        "home_distance": _log_bin(distance(HOME_POSITION, TERMINAL_POSITION)),
        "hour": col("hour"),
    }


def compute_surprisal(binned: DataFrame, signals: list[str]) -> DataFrame:
    """Return ``signal, bin, surprise``, where ``surprise`` is the negative log of the bin's upper-tail share.

    The upper tail includes the bin itself. Unordered signals use the bin's count relative to the most frequent
    bin instead.
    """
    counts = (
        binned.unpivot([], signals, "signal", "bin")
        .dropna()
        .groupBy("signal", "bin")
        .count()
    )
    by_signal = Window.partitionBy("signal")
    tail_share = F.sum("count").over(by_signal.orderBy(desc("bin"))) / F.sum(
        "count"
    ).over(by_signal)
    ratio_to_mode = col("count") / F.max("count").over(by_signal)
    share = when(col("signal").isin(*_UNORDERED_SIGNALS), ratio_to_mode).otherwise(
        tail_share
    )
    return counts.select("signal", "bin", log(1 / share).alias("surprise"))


@job
def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's anomaly score, rank (most anomalous first) and top contributing signal.

    A missing signal contributes zero, so a transaction without a profile is still ranked on the remaining signals.
    """
    bins = signal_bins()
    scored = binned = materialize(
        read_inputs(spark, data_dir).withColumns(bins).select("transaction_id", *bins)
    )
    model = materialize(compute_surprisal(binned, list(bins)))
    for name in bins:
        histogram = (
            model.filter(col("signal") == name)
            .drop("signal")
            .toDF(name, f"{name}_surprise")
        )
        scored = scored.join(broadcast(histogram), name, "left")
    terms = {name: coalesce(f"{name}_surprise", lit(0.0)) for name in bins}
    max_term = greatest(*terms.values())
    top_signal = coalesce(
        *(when(term == max_term, name) for name, term in terms.items())
    )
    scored = scored.select(
        "transaction_id",
        sum(terms.values()).alias("anomaly_score"),
        top_signal.alias("top_signal"),
    )
    by_score_desc = OrderedGroups(
        scored, [], [-col("anomaly_score"), "transaction_id"], ["transaction_id"]
    )
    ranked = by_score_desc.measure(scored, anomaly_rank=row_number())
    return ranked.select(
        "transaction_id", "anomaly_score", "anomaly_rank", "top_signal"
    )
