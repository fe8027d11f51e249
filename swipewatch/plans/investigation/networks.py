"""Analysis of the bipartite payment graph, in which transactions link customers to terminals."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit, struct, when

from swipewatch.functions.entities import CUSTOMER, TERMINAL
from swipewatch.functions.labels import is_fraud
from swipewatch.jobs import job
from swipewatch.operators import union_all
from swipewatch.operators.graph import connected_components, personalized_pagerank
from swipewatch.operators.skew import salted_lookup_join
from swipewatch.sources.storage import materialize
from swipewatch.sources.tables import REPORTS, TRANSACTIONS


def _node_struct(kind: str) -> Column:
    return struct(
        lit(kind == CUSTOMER).alias("is_customer"), col(f"{kind}_id").alias("id")
    )


def _entity_columns() -> list[Column]:
    kind = when(col("node.is_customer"), CUSTOMER).otherwise(TERMINAL)
    return [kind.alias("entity_kind"), col("node.id").alias("entity_id")]


def build_payment_edges(transactions: DataFrame) -> DataFrame:
    """Build an edge from each customer to each terminal they used, with the transaction count as its ``weight``."""
    pair_counts = (
        transactions.filter(isnotnull("terminal_id"))
        .groupBy("customer_id", "terminal_id")
        .count()
    )
    return pair_counts.select(
        _node_struct(CUSTOMER).alias("source"),
        _node_struct(TERMINAL).alias("target"),
        col("count").alias("weight"),
    )


@job
def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers and terminals linked by fraud into connected components, keyed by their smallest customer id."""
    frauds = TRANSACTIONS.read(
        spark, data_dir, "customer_id", "terminal_id", "tx_fraud"
    ).filter(is_fraud())
    edges = materialize(build_payment_edges(frauds))
    fraud_counts = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("frauds")
    )
    members = materialize(
        connected_components(edges).join(fraud_counts, "node", "left")
    )
    is_customer = col("node.is_customer")
    rings = members.groupBy("component").agg(
        F.min(when(is_customer, col("node.id"))).alias("ring_id"),
        count_if(is_customer).alias("ring_customers"),
        count_if(~is_customer).alias("ring_terminals"),
        F.sum("frauds").alias("ring_frauds"),
    )
    return salted_lookup_join(members, rings, "component", "node", "inner").select(
        *_entity_columns(), *rings.columns[1:]
    )


@job
def fraud_risk_propagation(
    spark: SparkSession, data_dir: str, steps: int = 10, damping: float = 0.85
) -> DataFrame:
    """Propagate risk over the payment graph with personalized PageRank, seeded by reported terminals and customers."""
    edges = build_payment_edges(
        TRANSACTIONS.read(spark, data_dir, "customer_id", "terminal_id")
    )
    reports = REPORTS.delivered(spark, data_dir)
    seeds = union_all(
        reports.dropna(subset=f"{kind}_id").select(_node_struct(kind).alias("node"))
        for kind in (CUSTOMER, TERMINAL)
    )
    ranks = personalized_pagerank(edges, seeds.distinct(), steps, damping)
    return ranks.select(*_entity_columns(), "is_seed", col("rank").alias("risk"))
