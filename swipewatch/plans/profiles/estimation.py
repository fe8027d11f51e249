"""Estimate customer profiles from transactions, and segment customers by profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    datediff,
    lit,
    stddev_samp,
    struct,
    when,
    xxhash64,
)

from swipewatch.functions.dates import date_of
from swipewatch.functions.labels import is_genuine
from swipewatch.functions.numbers import (
    all_finite,
    stddev_or_null,
    distance,
    finite_or_null,
)
from swipewatch.jobs import job
from swipewatch.operators.quantiles import medians
from swipewatch.operators.skew import salted_lookup_join
from swipewatch.plans.preparation.reach import terminal_points
from swipewatch.sources.tables import (
    CUSTOMERS,
    HOME_POSITION,
    TERMINAL_POSITION,
    TERMINALS,
    TRANSACTIONS,
    literal_table,
)

_Z_SCORE_COLUMNS = {"amount_z": "mean_amount", "rate_z": "mean_nb_tx_per_day"}


def estimate_home_positions(transactions: DataFrame, terminals: DataFrame) -> DataFrame:
    """Estimate each customer's home as the exact per-axis median transaction location, which is robust to travel."""
    usage_counts = transactions.groupBy("customer_id", "terminal_id").count()
    with_locations = salted_lookup_join(
        usage_counts,
        terminal_points(terminals).located(),
        "terminal_id",
        xxhash64("customer_id", "terminal_id"),
        "inner",
    )
    coordinates = with_locations.unpivot(
        ["customer_id", "count"], list(TERMINAL_POSITION), "axis", "value"
    )
    counts = coordinates.groupBy("customer_id", "axis", "value").agg(
        F.sum("count").alias("count")
    )
    medians_by_customer = medians(counts, ["customer_id", "axis"]).groupBy(
        "customer_id"
    )
    return medians_by_customer.agg(
        *(
            F.max(when(col("axis") == axis, col("median"))).alias(name)
            for axis, name in zip(TERMINAL_POSITION, HOME_POSITION, strict=True)
        )
    )


@job
def estimate_customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's home location and spending profile from their genuine transactions."""
    transactions = TRANSACTIONS.read(
        spark, data_dir, "customer_id", "terminal_id", "tx_amount", "tx_fraud"
    )
    genuine = transactions.filter(is_genuine())
    observed_days = TRANSACTIONS.delivered(spark, data_dir).agg(
        datediff(F.max(date_of()), F.min(date_of())) + 1
    )
    spending = genuine.groupBy("customer_id").agg(
        count("*").alias("transactions"),
        avg(finite_or_null("tx_amount")).alias("mean_amount"),
        stddev_samp(finite_or_null("tx_amount")).alias("std_amount"),
    )
    profiles = spending.join(
        estimate_home_positions(genuine, TERMINALS.read(spark, data_dir)),
        "customer_id",
        "left",
    )
    daily_rate = (col("transactions") / observed_days.scalar()).alias(
        "mean_nb_tx_per_day"
    )
    return profiles.select(
        "customer_id",
        "transactions",
        *HOME_POSITION,
        "mean_amount",
        "std_amount",
        daily_rate
    )


def _standardize(customers: DataFrame) -> DataFrame:
    stats = customers.agg(
        *(
            struct(avg(source), stddev_or_null(source)).alias(name)
            for name, source in _Z_SCORE_COLUMNS.items()
        )
    ).first()
    z_scores = []
    for name, source in _Z_SCORE_COLUMNS.items():
        mean, stddev = stats[name]
        z_scores.append(
            ((col(source) - mean) / stddev if stddev else lit(0.0)).alias(name)
        )
    return customers.select("customer_id", *z_scores)


@job
def segment_customers(
    spark: SparkSession, data_dir: str, segments: int = 5, seed: int = 42
) -> DataFrame:
    """Cluster customers with k-means on their standardized mean amount and daily transaction rate.

    Segments are numbered in order of their smallest customer id. ``centre_distance`` is the distance to the centroid.
    """
    points = _standardize(
        CUSTOMERS.read(spark, data_dir).filter(all_finite(_Z_SCORE_COLUMNS.values()))
    )
    segments = points.select(*_Z_SCORE_COLUMNS).distinct().limit(segments).count()
    if segments < 2:
        return points.withColumns({"segment_no": lit(0), "centre_distance": lit(0.0)})
    vectors = points.withColumn("features", array_to_vector(array(*_Z_SCORE_COLUMNS)))
    # Each k-means|| initialization step finds at least one new centroid with high probability, even with extreme outliers.
    k_means = KMeans(
        k=segments,
        seed=seed,
        initSteps=segments,
        tol=1e-2,
        maxIter=100,
        predictionCol="cluster",
    )
    clustered = k_means.fit(vectors).transform(vectors)
    cluster_stats = (
        clustered.groupBy("cluster")
        .agg(F.min("customer_id"), *map(avg, _Z_SCORE_COLUMNS))
        .collect()
    )
    centroids = literal_table(
        spark,
        [
            (cluster, segment_no, *mean)
            for segment_no, (cluster, _, *mean) in enumerate(
                sorted(cluster_stats, key=lambda row: row[1])
            )
        ],
        "cluster int, segment_no int, centre_amount double, centre_rate double",
    )
    centre_distance = distance(
        _Z_SCORE_COLUMNS, ("centre_amount", "centre_rate")
    ).alias("centre_distance")
    return clustered.join(broadcast(centroids), "cluster").select(
        *points.columns, "segment_no", centre_distance
    )
