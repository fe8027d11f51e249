"""Apply profile updates, handling late, duplicate and out-of-order records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, stack, struct, when

from swipewatch.functions.numbers import distance, finite_or_null, holds
from swipewatch.jobs import job
from swipewatch.operators import union_all
from swipewatch.operators.ordering import OrderedGroups, Lag, RunningSum, last_per_key
from swipewatch.operators.spatial import join_within_radius
from swipewatch.plans.preparation.reach import (
    DEFAULT_RADIUS,
    customer_points,
    terminal_points,
)
from swipewatch.sources.storage import work_folder
from swipewatch.sources.stored_table import StoredTable
from swipewatch.sources.tables import (
    CUSTOMERS,
    HOME_POSITION,
    PROFILE_NUMERIC_COLUMNS,
    PROFILE_UPDATES,
    TERMINAL_POSITION,
    TERMINALS,
)

_STATE_COLUMNS = (
    "customer_id",
    "update_id",
    "valid_from",
    "is_closed",
    *PROFILE_NUMERIC_COLUMNS,
)


def build_profile_states(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Union base profiles and updates. Base profiles are open, with null ``update_id`` and ``valid_from``."""
    return union_all([customers.withColumn("is_closed", lit(False)), updates]).select(
        *_STATE_COLUMNS
    )


def get_latest_states(states: DataFrame) -> DataFrame:
    """Return each customer's latest state by ``valid_from``, breaking ties by the highest ``update_id``."""
    return last_per_key(states, ["customer_id"], ["valid_from", "update_id"])


@job
def upsert_customer_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a batch of updates into the ``customers`` table and return the active customers.

    The first run initializes the table from the base profiles. Closed customers are kept as tombstones so
    that a late-arriving older update cannot reopen them. This makes the merge idempotent and order-independent.
    """
    customers_table = StoredTable(spark, f"{work_folder(spark, output_dir)}/customers")
    updates = PROFILE_UPDATES.delivered(spark, data_dir).select(*_STATE_COLUMNS)
    if customers_table.exists():
        states = customers_table.read().unionByName(updates)
    else:
        states = build_profile_states(CUSTOMERS.read(spark, data_dir), updates)
    customers_table.replace(get_latest_states(states))
    return customers_table.read().filter(~col("is_closed")).drop("is_closed")


def build_profile_versions(states: DataFrame) -> DataFrame:
    """Build SCD Type 2 profile versions, numbered from 1 and valid in ``[valid_from, valid_to)``.

    Each version is emitted from the row that supersedes it. A closing sentinel row with a null timestamp is
    sorted after each customer's last state so that the current version is emitted too.
    """
    deduplicated = last_per_key(
        states, ["customer_id", "valid_from"], ["update_id"]
    ).withColumn("is_end", lit(False))
    sentinels = (
        states.select("customer_id")
        .distinct()
        .withColumns({"is_closed": lit(True), "is_end": lit(True)})
    )
    timeline = union_all([deduplicated, sentinels]).select(
        "customer_id",
        "is_end",
        "valid_from",
        when(~col("is_closed"), struct(*PROFILE_NUMERIC_COLUMNS)).alias("numbers"),
    )
    customer_groups = OrderedGroups(timeline, ["customer_id"], ["is_end", "valid_from"])
    with_previous = customer_groups.measure(timeline, before=Lag("numbers"))
    changes = with_previous.filter(~holds(col("numbers") == col("before"))).drop(
        "numbers"
    )
    versions = customer_groups.measure(
        changes,
        began=Lag("valid_from"),
        version_no=RunningSum(isnotnull("before").cast("int")),
    )
    return versions.filter(isnotnull("before")).select(
        "customer_id",
        col("version_no").cast("int"),
        col("began").alias("valid_from"),
        col("valid_from").alias("valid_to"),
        "before.*",
    )


@job
def customer_profile_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the ``history`` table with every profile version and its validity interval."""
    states = build_profile_states(
        CUSTOMERS.read(spark, data_dir), PROFILE_UPDATES.delivered(spark, data_dir)
    )
    history_table = StoredTable(spark, f"{work_folder(spark, output_dir)}/history")
    history_table.replace(build_profile_versions(states))
    return history_table.read()


@job
def refresh_terminal_reach(
    spark: SparkSession, data_dir: str, radius: float = DEFAULT_RADIUS
) -> DataFrame:
    """Return the terminals that enter or leave each customer's radius once the updates are applied.

    The spatial join covers only moved, new and closed customers. Each row holds both the old and the new
    position, so a terminal matched on one can be checked against the other without a second join.
    """
    updates = PROFILE_UPDATES.delivered(spark, data_dir).select(
        "customer_id", "update_id", "valid_from", "is_closed", *HOME_POSITION
    )
    new_positions = get_latest_states(updates).select(
        "customer_id", when(~col("is_closed"), struct(*HOME_POSITION)).alias("new")
    )
    old_positions = CUSTOMERS.read(spark, data_dir).select(
        "customer_id", struct(*HOME_POSITION).alias("old")
    )
    changed = new_positions.join(old_positions, "customer_id", "left").filter(
        ~col("new").eqNullSafe(col("old"))
    )
    stacked_positions = stack(
        lit(2), lit("added"), "new", "old", lit("removed"), "old", "new"
    )
    positions = changed.select(
        "customer_id", stacked_positions.alias("reach_change", "position", "other")
    )
    query_points = customer_points(
        positions.select("customer_id", "reach_change", "position.*", "other")
    )
    matches = join_within_radius(
        query_points, terminal_points(TERMINALS.read(spark, data_dir)), radius
    )
    distance_to_other = distance(
        (finite_or_null(f"other.{name}") for name in HOME_POSITION), TERMINAL_POSITION
    )
    return matches.filter(~holds(distance_to_other < radius)).select(
        "customer_id", "terminal_id", "reach_change"
    )
