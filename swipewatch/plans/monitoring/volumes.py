"""Volume and data quality metrics for each batch of the transaction feed."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
)

from swipewatch.functions.dates import (
    batch_start,
    date_of,
    in_batch,
    start_of_day,
    is_late_arrival,
)
from swipewatch.functions.entities import CUSTOMER, TERMINAL
from swipewatch.functions.labels import is_labelled
from swipewatch.functions.numbers import finite_or_null, holds
from swipewatch.jobs import job
from swipewatch.operators.skew import salted_lookup_join
from swipewatch.sources.storage import work_folder
from swipewatch.sources.stored_table import StoredTable
from swipewatch.sources.tables import CUSTOMERS, TERMINALS, TRANSACTIONS
from swipewatch.streaming.history import FeedHistory

# Each HyperLogLog sketch has 2^14 registers: at most about 8 KB, with a standard error below 1%.
SKETCH_BITS = 14


@job
def batch_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, incomplete, unmatched, inconsistent and late-arriving transactions per batch."""
    delivered = TRANSACTIONS.delivered(spark, data_dir)
    start = batch_start()
    days = datediff(date_of(), start)
    seconds = (col("tx_datetime") - start_of_day(start)).cast("long")
    offsets_match = (col("tx_time_days") == days) & (col("tx_time_seconds") == seconds)
    flags = {
        "bad_amount": ~holds(finite_or_null("tx_amount") >= 0),
        "unlabelled": ~is_labelled(),
        "bad_offset": ~holds(offsets_match),
        "late": is_late_arrival(),
    }
    flagged = delivered.withColumns({"batch_start": start, **flags})
    deduplicated = flagged.groupBy(
        "transaction_id", "batch_start", "customer_id", "terminal_id", *flags
    ).count()
    for table, key in ((CUSTOMERS, "customer_id"), (TERMINALS, "terminal_id")):
        known_ids = table.read(spark, data_dir, key).withColumn(
            f"known_{key}", lit(True)
        )
        deduplicated = salted_lookup_join(
            deduplicated, known_ids, key, "transaction_id"
        )
    return deduplicated.groupBy("batch_start").agg(
        F.sum("count").alias("delivered_rows"),
        count("*").alias("transactions"),
        count_if("bad_amount").alias("bad_amount"),
        count_if(isnull("terminal_id")).alias("no_terminal"),
        count_if(isnotnull("terminal_id") & isnull("known_terminal_id")).alias(
            "unknown_terminal"
        ),
        count_if(isnull("known_customer_id")).alias("unknown_customer"),
        *(count_if(flag).alias(flag) for flag in ("unlabelled", "bad_offset", "late")),
    )


@job
def heavy_hitters(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find the terminals and cards that account for at least ``min_share`` of a batch's transactions.

    Each task keeps a frequent-items sketch per batch, which avoids shuffling counts for the long tail of
    infrequent entities. Counts are never underestimated, and the error is less than a sixth of the threshold.
    """
    top_k = math.ceil(1.2 / min_share)

    def frequent_items(kind: str) -> Column:
        items = call_function(
            "approx_top_k", col(f"{kind}_id"), lit(top_k), lit(16 * top_k)
        )
        return struct(lit(kind).alias("entity_kind"), items.alias("items"))

    return (
        TRANSACTIONS.read(spark, data_dir, "tx_datetime", "customer_id", "terminal_id")
        .groupBy(batch_start().alias("batch_start"))
        .agg(
            count("*").alias("batch_transactions"),
            array(frequent_items(CUSTOMER), frequent_items(TERMINAL)).alias("kinds"),
        )
        .select("batch_start", "batch_transactions", inline("kinds"))
        .select("*", inline("items").alias("entity_id", "estimated_count"))
        .filter(
            isnotnull("entity_id")
            & (col("estimated_count") / col("batch_transactions") >= min_share)
        )
        .select(
            "batch_start",
            "entity_kind",
            "entity_id",
            "batch_transactions",
            "estimated_count",
        )
    )


@job
def distinct_cards_per_terminal(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch: date | None = None,
) -> DataFrame:
    """Estimate each terminal's distinct card count, per batch and to date, using HyperLogLog sketches.

    The ``card_sketches`` table stores one sketch and one count per terminal and batch. Each delivery is merged
    into it, including late-arriving rows. The ``counted`` history table deduplicates repeated and replayed rows;
    only the weeks present in a delivery are read from it. If ``batch`` (a Sunday) is given, only that week of
    the delivery is processed.
    """
    work_dir = work_folder(spark, output_dir)
    sketches = StoredTable(
        spark, f"{work_dir}/card_sketches", partition_by="batch_start"
    )
    history = FeedHistory(spark, f"{work_dir}/counted", "transaction_id", "week")
    delivered = TRANSACTIONS.delivered(spark, data_dir).filter(
        isnotnull("terminal_id") & in_batch(batch)
    )
    delivered = delivered.select(
        "transaction_id", "customer_id", "terminal_id", batch_start().alias("week")
    )
    epoch = history.next_epoch()
    new_rows = history.admit(delivered, epoch)
    if sketches.next_epoch() < epoch:
        # A previous run stopped between the history and sketch commits, so its rows still need to be merged.
        new_rows = history.read().filter(col("epoch") >= sketches.next_epoch())

    group_keys = ["terminal_id", "batch_start"]
    card_sketch = hll_sketch_agg("customer_id", SKETCH_BITS).alias("cards")
    new_sketches = new_rows.groupBy(group_keys).agg(
        count("*").alias("transactions"), card_sketch
    )
    sketches.create(new_sketches.schema)
    grouped = new_sketches.unionByName(
        sketches.read(sketches.partitions_of(new_rows))
    ).groupBy(group_keys)
    merged = grouped.agg(
        F.sum("transactions").alias("transactions"),
        hll_union_agg("cards").alias("cards"),
    )
    sketches.replace_partitions(merged, epoch=epoch)
    cumulative_window = Window.partitionBy("terminal_id").orderBy("batch_start")
    return sketches.read().select(
        "terminal_id",
        "batch_start",
        "transactions",
        hll_sketch_estimate("cards").alias("batch_cards"),
        hll_sketch_estimate(hll_union_agg("cards").over(cumulative_window)).alias(
            "cards_to_date"
        ),
    )
