"""Generate synthetic profiles, transactions and compromises for given customers and terminals.

Synthetic data allows testing the pipeline end to end, at any scale, without real card numbers. Every random
value is derived from a seed and row keys, so the output is deterministic across runs and clusters.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    col,
    date_sub,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    xxhash64,
)

from swipewatch.functions.dates import BATCH_DAYS
from swipewatch.functions.draws import MAX_POISSON_RATE, KeyedRandom
from swipewatch.functions.entities import CUSTOMER, TERMINAL
from swipewatch.functions.numbers import all_finite
from swipewatch.jobs import job
from swipewatch.operators import union_all
from swipewatch.operators.ordering import with_zero_based_index
from swipewatch.operators.sampling import sample_without_replacement
from swipewatch.operators.spatial import Neighbourhoods
from swipewatch.plans.preparation.labelling import purchase_day
from swipewatch.plans.preparation.purchases import (
    is_within_day,
    with_repaired_amount,
    with_timestamp,
)
from swipewatch.plans.preparation.reach import (
    DEFAULT_RADIUS,
    customer_points,
    terminal_points,
)
from swipewatch.sources.storage import materialize
from swipewatch.sources.tables import (
    CUSTOMERS,
    HOME_POSITION,
    PROFILE_NUMERIC_COLUMNS,
    PURCHASES,
    TERMINAL_POSITION,
    TERMINALS,
    TRANSACTIONS,
)

# Distribution parameters: mean amount and daily rate are uniform; time of day (in seconds) is normal.
MEAN_AMOUNT_RANGE = (5.0, 100.0)
DAILY_RATE_RANGE = (0.0, 4.0)
SECOND_MEAN, SECOND_DEVIATION = 43_200.0, 20_000.0

# Positions are uniformly distributed over a square with this side length.
PLANE_SIDE = 100.0

CUSTOMER_SEED = 0
TERMINAL_SEED = 1
FIRST_DAY = date(2018, 4, 1)
COMPROMISED_PER_DAY = {TERMINAL: 2, CUSTOMER: 3}


def generate_customers(customer_ids: DataFrame, seed: int = CUSTOMER_SEED) -> DataFrame:
    """Generate a home location and spending profile for each ``customer_id``."""
    rng = KeyedRandom(seed, "customer_id")
    mean_amount = rng.uniform("mean amount", *MEAN_AMOUNT_RANGE)
    return customer_ids.select(
        "customer_id",
        *(rng.uniform(name, 0.0, PLANE_SIDE).alias(name) for name in HOME_POSITION),
        mean_amount.alias("mean_amount"),
        (mean_amount / 2).alias("std_amount"),
        rng.uniform("daily rate", *DAILY_RATE_RANGE).alias("mean_nb_tx_per_day"),
    )


def generate_terminals(terminal_ids: DataFrame, seed: int = TERMINAL_SEED) -> DataFrame:
    """Generate a location for each ``terminal_id``."""
    rng = KeyedRandom(seed, "terminal_id")
    return terminal_ids.select(
        "terminal_id",
        *(rng.uniform(name, 0.0, PLANE_SIDE).alias(name) for name in TERMINAL_POSITION),
    )


def _generate_attempts(
    customers: DataFrame, first_day: date, days: int, seed: int
) -> DataFrame:
    """Generate a Poisson-distributed number of rows per customer and day, with an ``attempt`` key for later sampling.

    A sum of independent Poisson variables is Poisson, so a high rate is split evenly and sampled across tasks.
    """
    num_splits = ceil(col("mean_nb_tx_per_day") / MAX_POISSON_RATE)
    customer_days = (
        customers.withColumn("share", explode(sequence(lit(1), num_splits)))
        .repartition("customer_id", "share")
        .withColumn("tx_time_days", explode(lit(list(range(days))).cast("array<int>")))
        .withColumn("start_date", lit(first_day))
    )
    keys = ("customer_id", "share", purchase_day())
    num_attempts = KeyedRandom(seed, *keys).poisson(
        "attempts", col("mean_nb_tx_per_day") / num_splits
    )
    attempts = customer_days.select("*", posexplode(array_repeat(lit(0), num_attempts)))
    return attempts.select(
        *customers.columns,
        "start_date",
        "tx_time_days",
        xxhash64(*keys, "pos").alias("attempt"),
    )


def generate_transactions(
    customers: DataFrame,
    terminals: DataFrame,
    first_day: date,
    days: int,
    radius: float = DEFAULT_RADIUS,
    seed: int = 0,
) -> DataFrame:
    """Generate transactions from each customer's profile at terminals within ``radius``, with time-ordered ids."""
    is_valid_profile = (least("mean_amount", "std_amount") >= 0) & (
        col("mean_nb_tx_per_day") > 0
    )
    profiles = customers.select("customer_id", *PROFILE_NUMERIC_COLUMNS).filter(
        all_finite(PROFILE_NUMERIC_COLUMNS) & is_valid_profile
    )
    nearby_terminals = Neighbourhoods(
        customer_points(profiles.select("customer_id", *HOME_POSITION)),
        terminal_points(terminals),
        radius,
    )
    profiles = profiles.drop(*HOME_POSITION).join(
        nearby_terminals.choices, "customer_id", "left_semi"
    )

    rng = KeyedRandom(seed, "attempt")
    attempts = _generate_attempts(profiles, first_day, days, seed).withColumns(
        {
            "second_of_day": rng.normal("second", SECOND_MEAN, SECOND_DEVIATION).cast(
                "int"
            ),
            "tx_amount": rng.normal("amount", col("mean_amount"), col("std_amount")),
        }
    )
    valid_attempts = with_timestamp(
        with_repaired_amount(attempts.filter(is_within_day()), rng)
    )
    columns = (
        "start_date",
        "tx_time_days",
        "tx_time_seconds",
        "tx_datetime",
        "customer_id",
        "tx_amount",
    )
    valid_attempts = materialize(valid_attempts.select(*columns, "attempt"))
    transactions = materialize(
        nearby_terminals.draw(valid_attempts, rng.bits("terminal"), "attempt").drop(
            "attempt"
        )
    )
    order_by = ["tx_datetime", "customer_id", "terminal_id", "tx_amount"]
    return with_zero_based_index(transactions, [], order_by, "transaction_id")


def generate_compromise_schedule(
    purchases: DataFrame, customers: DataFrame, terminals: DataFrame, seed: int = 0
) -> DataFrame:
    """Sample newly compromised terminals and customers for each day in the purchase date range except the last."""
    date_range = purchases.agg(
        F.min(purchase_day()).alias("first"), F.max(purchase_day()).alias("last")
    )
    draw_date = explode(sequence("first", date_sub("last", 1)))
    dates = date_range.filter(col("first") < col("last")).select(
        draw_date.alias("draw_date")
    )
    return union_all(
        sample_without_replacement(
            dates,
            profiles.select(col(f"{kind}_id").alias("entity_id")),
            COMPROMISED_PER_DAY[kind],
            kind,
            seed,
        ).select("draw_date", lit(kind).alias("entity_kind"), "draw_no", "entity_id")
        for kind, profiles in ((TERMINAL, terminals), (CUSTOMER, customers))
    )


def _keys(spark: SparkSession, data_dir: str, key_col: str) -> DataFrame:
    return TRANSACTIONS.delivered(spark, data_dir).select(key_col).dropna().distinct()


@job
def customer_profiles(
    spark: SparkSession, data_dir: str, seed: int = CUSTOMER_SEED
) -> DataFrame:
    """Generate a synthetic home location and spending profile for every customer with a transaction."""
    return generate_customers(_keys(spark, data_dir, "customer_id"), seed)


@job
def terminal_profiles(
    spark: SparkSession, data_dir: str, seed: int = TERMINAL_SEED
) -> DataFrame:
    """Generate a synthetic location for every terminal with a transaction."""
    return generate_terminals(_keys(spark, data_dir, "terminal_id"), seed)


@job
def assign_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the synthetic customer and terminal profiles into one table. Each profile depends only on its id."""
    return union_all(
        profiles.toDF("entity_id", "x", "y", *profiles.columns[3:]).select(
            lit(kind).alias("entity_kind"), "*"
        )
        for kind, profiles in (
            (CUSTOMER, customer_profiles(spark, data_dir)),
            (TERMINAL, terminal_profiles(spark, data_dir)),
        )
    )


@job
def expand_transactions(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_DAY,
    days: int = BATCH_DAYS,
    radius: float = DEFAULT_RADIUS,
    seed: int = 0,
) -> DataFrame:
    """Expand each input customer profile into synthetic transactions at terminals within ``radius``."""
    transactions = generate_transactions(
        CUSTOMERS.read(spark, data_dir),
        TERMINALS.read(spark, data_dir),
        first_day,
        days,
        radius,
        seed,
    )
    return transactions.select(
        "transaction_id", "tx_datetime", "customer_id", "terminal_id", "tx_amount"
    )


@job
def daily_entity_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample two terminals and three customers to compromise on each day in the purchase date range except the last."""
    profiles = CUSTOMERS.read(spark, data_dir), TERMINALS.read(spark, data_dir)
    return generate_compromise_schedule(
        PURCHASES.delivered(spark, data_dir), *profiles, seed
    )
