"""Data quality checks to run on landed batches before they are used."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    explode_outer,
    isnotnull,
    lit,
)

from swipewatch.jobs import job
from swipewatch.operators import union_all
from swipewatch.operators.skew import (
    repartition_by_keys,
    salted_lookup_join,
    estimate_num_partitions,
)
from swipewatch.sources.landing import (
    BATCH_FILES,
    CUSTOMERS_CSV,
    TRANSACTIONS_CSV,
    is_valid_line,
    read_lines,
)
from swipewatch.sources.storage import materialize


@job
def landed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines, invalid lines and duplicate keys for each batch and expected file, including missing files.

    Duplicate keys cause join fan-out in the feature table. A conflicting key is a duplicate whose lines differ.
    """
    lines = read_lines(spark, data_dir)
    keyed_lines = union_all(
        table.parse(lines).select(
            "batch_name",
            "file_name",
            "line_text",
            "verdict",
            col(table.columns[0]).alias("key"),
        )
        for table in BATCH_FILES
    )
    key_stats = keyed_lines.groupBy("batch_name", "file_name", "key").agg(
        count("*").alias("lines"),
        count_if(~is_valid_line()).alias("unsound"),
        (F.min("line_text") != F.max("line_text")).alias("differs"),
    )
    has_key = isnotnull("key")
    file_stats = key_stats.groupBy("batch_name", "file_name").agg(
        F.sum("lines").alias("line_count"),
        F.sum("unsound").alias("unsound_lines"),
        count("key").alias("distinct_keys"),
        count_if(has_key & (col("lines") > 1)).alias("repeated_keys"),
        count_if(has_key & col("differs")).alias("conflicting_keys"),
    )
    expected = lines.select("batch_name").distinct()
    expected = expected.withColumn(
        "file_name", explode(lit([table.file_name for table in BATCH_FILES]))
    )
    audit = expected.join(file_stats, ["batch_name", "file_name"], "left").fillna(0)
    return audit.withColumn(
        "batch_complete", F.min("line_count").over(Window.partitionBy("batch_name")) > 0
    )


@job
def unlisted_terminal_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed transactions whose terminal is not in the customer's ``available_terminals`` for that batch."""
    lines = read_lines(spark, data_dir)
    customer_key = ["batch_name", "customer_id"]
    customers = CUSTOMERS_CSV.sound_rows(lines).dropna(
        subset=["customer_id", "available_terminals"]
    )
    # Each line explodes into one row per terminal, so the partition count must scale with the input size.
    num_partitions = estimate_num_partitions(lines)
    terminal_lists = repartition_by_keys(
        customers.select(*customer_key, "available_terminals"),
        [*customer_key, "available_terminals"],
        num_partitions,
    )
    exploded = terminal_lists.distinct().select(
        *customer_key, explode_outer("available_terminals").alias("terminal_id")
    )
    listed = materialize(
        repartition_by_keys(exploded, exploded.columns, num_partitions).distinct()
    )
    list_sizes = repartition_by_keys(listed, customer_key, num_partitions).groupBy(
        *customer_key
    )
    list_sizes = list_sizes.agg(
        count("terminal_id").cast("int").alias("listed_terminals")
    )
    transactions = TRANSACTIONS_CSV.sound_rows(lines).select(
        "line_id", *customer_key, "terminal_id", "tx_amount"
    )
    transactions = materialize(
        transactions.dropna(subset=["customer_id", "terminal_id"])
    )
    unlisted = materialize(
        salted_lookup_join(
            transactions, listed, listed.columns, "line_id", "left_anti", num_partitions
        )
    )
    return salted_lookup_join(
        unlisted, list_sizes, customer_key, "line_id", "inner", num_partitions
    ).select(*transactions.columns, "listed_terminals")
