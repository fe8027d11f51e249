"""Spatial joins between customer home locations and nearby terminals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, collect_list, size, sort_array

from swipewatch.jobs import job
from swipewatch.operators.spatial import (
    Points,
    find_nearest_neighbours,
    join_within_radius,
    aggregate_within_radius,
)
from swipewatch.sources.tables import (
    CUSTOMERS,
    HOME_POSITION,
    TERMINAL_POSITION,
    TERMINALS,
)

# A terminal is nearby if its distance from the customer's home is strictly less than this radius.
DEFAULT_RADIUS = 5.0


def customer_points(customers: DataFrame) -> Points:
    """Wrap customers as 2D ``Points`` at their home locations."""
    return Points(customers, "customer_id", HOME_POSITION)


def terminal_points(terminals: DataFrame) -> Points:
    """Wrap terminals as 2D ``Points``."""
    return Points(terminals, "terminal_id", TERMINAL_POSITION)


def customers_with_nearby_terminals(
    customers: DataFrame, terminals: DataFrame, radius: float = DEFAULT_RADIUS
) -> DataFrame:
    """Return the customers with at least one terminal within ``radius``."""
    matched = aggregate_within_radius(
        customer_points(customers),
        terminal_points(terminals),
        radius,
        {"terminal_id": F.min},
    )
    return matched.drop("terminal_id").distinct()


def with_terminal_lists(
    customers: DataFrame, terminals: DataFrame, radius: float = DEFAULT_RADIUS
) -> DataFrame:
    """Add ``available_terminals``, the ascending ids of the terminals within the radius, and ``nb_terminals``."""
    pairs = join_within_radius(
        customer_points(customers.select("customer_id", *HOME_POSITION)),
        terminal_points(terminals),
        radius,
    )
    terminal_lists = pairs.groupBy("customer_id").agg(
        sort_array(collect_list("terminal_id")).alias("available_terminals")
    )
    terminal_ids = coalesce("available_terminals", array())
    return customers.join(terminal_lists, "customer_id", "left").withColumns(
        {"available_terminals": terminal_ids, "nb_terminals": size(terminal_ids)}
    )


@job
def radius_join(
    spark: SparkSession, data_dir: str, radius: float = DEFAULT_RADIUS
) -> DataFrame:
    """Return all customer-terminal pairs strictly less than ``radius`` apart, with their distance."""
    customers = CUSTOMERS.read(spark, data_dir, "customer_id", *HOME_POSITION)
    pairs = join_within_radius(
        customer_points(customers),
        terminal_points(TERMINALS.read(spark, data_dir)),
        radius,
    )
    return pairs.select("customer_id", "terminal_id", "distance")


@job
def terminals_per_customer(
    spark: SparkSession, data_dir: str, radius: float = DEFAULT_RADIUS
) -> DataFrame:
    """List and count the terminals within ``radius`` of each customer; the list is empty if there are none."""
    customers = CUSTOMERS.read(spark, data_dir, "customer_id", *HOME_POSITION)
    return with_terminal_lists(customers, TERMINALS.read(spark, data_dir), radius).drop(
        *HOME_POSITION
    )


@job
def nearest_terminals(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Find each customer's ``count`` nearest terminals, with no distance limit, ranked by distance and then by id."""
    customers = CUSTOMERS.read(spark, data_dir, "customer_id", *HOME_POSITION)
    neighbours = find_nearest_neighbours(
        customer_points(customers),
        terminal_points(TERMINALS.read(spark, data_dir)),
        count,
        DEFAULT_RADIUS,
    )
    return neighbours.select("customer_id", "near_rank", "terminal_id", "distance")
