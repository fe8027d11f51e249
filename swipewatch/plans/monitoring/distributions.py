"""Model input distributions: summary statistics, drift and training-serving skew."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    first,
    greatest,
    inline,
    least,
    lit,
    log,
    percentile_approx,
    posexplode,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
    zip_with,
)

from swipewatch.functions.dates import batch_start
from swipewatch.functions.labels import is_fraud, is_genuine
from swipewatch.functions.numbers import finite_or_null
from swipewatch.jobs import job
from swipewatch.ml.inputs import (
    INPUTS,
    NUMERIC_INPUTS,
    unpivot_inputs,
    read_inputs,
    read_usable,
)
from swipewatch.operators import union_all
from swipewatch.operators.ordering import GroupSum, RunningSum, with_window_measures
from swipewatch.operators.quantiles import quantile_edges
from swipewatch.plans.scoring.requests import read_records
from swipewatch.sources.storage import materialize
from swipewatch.sources.tables import TRANSACTIONS, literal_table

DRIFT_BINS = 10

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 4_000


@job
def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of each input for fraud, genuine and unlabelled transactions."""

    def summarize_input(name: str) -> Column:
        value = finite_or_null(col(name).cast("double"))
        return struct(
            lit(name).alias("input_name"),
            count(value).alias("value_count"),
            (count("*") - count(value)).alias("missing_count"),
            avg(value).alias("mean_value"),
            stddev_samp(value).alias("std_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    label_group = (
        when(is_fraud(), "fraud")
        .when(is_genuine(), "genuine")
        .otherwise("unlabelled")
        .alias("label_group")
    )
    by_label = read_inputs(spark, data_dir, "tx_fraud").groupBy(label_group)
    return by_label.agg(array(*map(summarize_input, INPUTS)).alias("inputs")).select(
        "label_group", inline("inputs")
    )


@job
def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations of the numeric inputs and the label (null for a constant column).

    Uses two passes: one for the means and one for the co-moments. This is as accurate as 36 ``corr`` aggregates
    and several times faster, because their combined buffers are too wide for whole-stage code generation.
    """
    columns = sorted([*NUMERIC_INPUTS, "tx_fraud"])
    df = materialize(
        read_usable(spark, data_dir).select(
            *(col(name).cast("double") for name in columns)
        )
    )
    # Clamp each mean to [min, max] so that a constant column has an exact mean and zero deviations.
    means = df.agg(
        *(least(greatest(avg(name), F.min(name)), F.max(name)) for name in columns)
    ).first()
    deviations = {
        name: col(name) - mean for name, mean in zip(columns, means, strict=True)
    }

    def co_moment(left: str, right: str) -> Column:
        return F.sum(deviations[left] * deviations[right])

    def correlate(left: str, right: str) -> Column:
        scale = sqrt(co_moment(left, left)) * sqrt(co_moment(right, right))
        return struct(
            lit(left).alias("name_a"),
            lit(right).alias("name_b"),
            count("*").alias("row_count"),
            try_divide(
                co_moment(left, right), greatest(scale, F.abs(co_moment(left, right)))
            ).alias("correlation"),
        )

    correlations = array(
        *(correlate(left, right) for left, right in combinations(columns, 2))
    )
    return df.agg(correlations.alias("pairs")).select(inline("pairs"))


@job
def feature_quantile_bins(
    spark: SparkSession, data_dir: str, bins: int = 32
) -> DataFrame:
    """Compute approximate quantile bin edges per numeric input, which are a random forest's split candidates."""
    probabilities = [edge_no / bins for edge_no in range(1, bins)]
    quantile_aggs = (
        struct(
            lit(name).alias("input_name"),
            count(finite_or_null(name)).alias("value_count"),
            percentile_approx(
                finite_or_null(name), probabilities, _QUANTILE_ACCURACY
            ).alias("edges"),
        )
        for name in NUMERIC_INPUTS
    )
    quantiles = (
        read_inputs(spark, data_dir)
        .agg(array(*quantile_aggs).alias("inputs"))
        .select(inline("inputs"))
    )
    edges = quantiles.select(
        "input_name", "value_count", posexplode("edges").alias("place", "edge_value")
    )
    return edges.select(
        "input_name", (col("place") + 1).alias("edge_no"), "value_count", "edge_value"
    )


@job
def feature_drift_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each input's population stability index (PSI) per later batch, using the first batch's exact deciles."""
    (first_batch,) = (
        TRANSACTIONS.delivered(spark, data_dir).agg(F.min(batch_start())).first()
    )
    is_baseline = col("batch_start") == lit(first_batch)
    values = unpivot_inputs(read_inputs(spark, data_dir), "batch_start")
    baseline_counts = materialize(
        values.filter(is_baseline).groupBy("input_name", "value").count()
    )
    edges = quantile_edges(baseline_counts, ["input_name"], DRIFT_BINS)

    bin_no = sum(
        (col("edges")[i] < col("value")).cast("int") for i in range(DRIFT_BINS - 1)
    )
    binned = values.join(broadcast(edges), "input_name").withColumn("bin_no", bin_no)
    counts = binned.groupBy("batch_start", "input_name", "bin_no").count()
    bin_counts = (
        F.sum(when(col("bin_no") == i, col("count")).otherwise(0))
        for i in range(DRIFT_BINS)
    )
    # Additive smoothing: add 0.5 to every bin count to avoid log(0) for empty bins.
    proportions = (
        (bin_count + 0.5) / (F.sum("count") + DRIFT_BINS / 2)
        for bin_count in bin_counts
    )
    histograms = counts.groupBy("batch_start", "input_name").agg(
        F.sum("count").alias("value_count"), array(*proportions).alias("shares")
    )
    with_baseline = histograms.withColumn(
        "baseline",
        first("shares").over(Window.partitionBy("input_name").orderBy("batch_start")),
    )
    terms = zip_with(
        "shares",
        "baseline",
        lambda actual, expected: (actual - expected) * log(actual / expected),
    )
    psi = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
    return with_baseline.filter(~is_baseline).select(
        "batch_start", "input_name", "value_count", psi.alias("psi")
    )


@job
def serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each input's training and serving distributions using the exact Kolmogorov-Smirnov distance."""
    datasets = {
        "train": read_usable(spark, data_dir),
        "serving": read_records(spark, data_dir),
    }
    values = union_all(
        unpivot_inputs(df).withColumn("side", lit(name))
        for name, df in datasets.items()
    )
    counts = materialize(
        values.groupBy("input_name", "value").agg(
            *(count_if(col("side") == name).alias(name) for name in datasets)
        )
    )
    cumulative = with_window_measures(
        counts,
        ["input_name"],
        ["value"],
        **{f"{name}_so_far": RunningSum(name) for name in datasets},
        **{f"{name}_total": GroupSum(name) for name in datasets},
    )
    train_cdf, serving_cdf = (
        try_divide(f"{name}_so_far", f"{name}_total") for name in datasets
    )
    skew_stats = cumulative.groupBy("input_name").agg(
        *(F.sum(name).alias(f"{name}_count") for name in datasets),
        *(
            try_divide(F.sum(col("value") * col(name)), F.sum(name)).alias(
                f"{name}_mean"
            )
            for name in datasets
        ),
        F.max(F.abs(train_cdf - serving_cdf)).alias("ks_distance"),
    )
    all_inputs = literal_table(spark, list(zip(INPUTS)), "input_name string")
    return all_inputs.join(skew_stats, "input_name", "left").fillna(
        0, [f"{name}_count" for name in datasets]
    )
