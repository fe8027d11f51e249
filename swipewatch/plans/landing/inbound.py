"""Ingest landed CSV batches.

``data_dir`` is either a landing directory or a data directory whose ``csv_lines`` table holds the files' lines.
Pass ``batch_name`` to read only that batch. Invalid lines are written to ``quarantine/<table>`` in ``output_dir``.
"""

import logging
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    col,
    collect_set,
    flatten,
    max_by,
    size,
    sort_array,
    struct,
)

from swipewatch.functions.dates import calendar_fields, first_day_of
from swipewatch.jobs import job
from swipewatch.operators import union_all
from swipewatch.operators.skew import salted_lookup_join
from swipewatch.plans.features.table import FEATURE_COLUMNS
from swipewatch.sources.landing import (
    BATCH_FILES,
    CUSTOMERS_CSV,
    TRANSACTIONS_CSV,
    is_valid_line,
    list_landed_batches,
    read_lines,
    unsound_lines,
)
from swipewatch.sources.storage import FileSystem, add_batches, cached, work_folder
from swipewatch.sources.stored_table import StoredTable
from swipewatch.sources.tables import PROFILE_NUMERIC_COLUMNS, TERMINAL_POSITION

logger = logging.getLogger(__name__)

LANDED_FEATURES = "landed_features"

_MASTER_FIELDS = (*PROFILE_NUMERIC_COLUMNS, "available_terminals")


def _read_batch_lines(
    spark: SparkSession, data_dir: str, batch_name: str | None
) -> DataFrame:
    return read_lines(spark, data_dir, None if batch_name is None else [batch_name])


def _quarantine_invalid_lines(
    work_dir: str, table_name: str, *parsed_dfs: DataFrame
) -> DataFrame:
    """Write invalid lines to the table's quarantine directory, keeping any existing partitions.

    This runs before the main table is written, so a retry may find output from the failed attempt.
    """
    return add_batches(
        unsound_lines(*parsed_dfs),
        f"{work_dir}/quarantine/{table_name}",
        "batch_name",
        keep_existing=True,
    )


def list_complete_batches(lines: DataFrame) -> list[str]:
    """Return the names of the batches that have lines from all three files."""
    expected = {table.file_name for table in BATCH_FILES}
    batch_files = (
        lines.filter(col("file_name").isin(expected))
        .groupBy("batch_name")
        .agg(collect_set("file_name"))
    )
    complete_batches = []
    for name, files in batch_files.collect():
        if missing := expected.difference(files):
            logger.warning(
                "skipping batch %s, which lacks %s", name, ", ".join(sorted(missing))
            )
        else:
            complete_batches.append(name)
    return complete_batches


def join_batch_files(
    transactions: DataFrame, customers: DataFrame, terminals: DataFrame
) -> DataFrame:
    """Join valid lines within each batch to build feature rows. Duplicate keys in a file cause join fan-out."""
    joined = transactions.select(
        "line_id",
        "batch_name",
        "tx_datetime",
        "customer_id",
        "terminal_id",
        "tx_amount",
        "tx_fraud",
    )
    for lookup, key, columns in (
        (customers, "customer_id", PROFILE_NUMERIC_COLUMNS),
        (terminals, "terminal_id", TERMINAL_POSITION),
    ):
        joined = salted_lookup_join(
            joined,
            lookup.select("batch_name", key, *columns),
            ["batch_name", key],
            "line_id",
        )
    return joined.withColumns(calendar_fields()).select("batch_name", *FEATURE_COLUMNS)


def store_landed_features(lines: DataFrame, work_dir: str) -> DataFrame:
    """Write each batch's feature table and quarantine its invalid lines."""
    with ExitStack() as stack:
        parsed_dfs = [
            stack.enter_context(cached(table.parse(lines))) for table in BATCH_FILES
        ]
        _quarantine_invalid_lines(work_dir, LANDED_FEATURES, *parsed_dfs)
        features = join_batch_files(*(df.filter(is_valid_line()) for df in parsed_dfs))
        return add_batches(features, f"{work_dir}/{LANDED_FEATURES}", "batch_name")


def add_new_batches(
    spark: SparkSession, data_dir: str, work_dir: str, batch_name: str | None = None
) -> str:
    """Write a feature partition for each complete batch that lacks one, and return the table path.

    Files from batches that have already been processed are not read again.
    """
    table_path = f"{work_dir}/{LANDED_FEATURES}"
    fs = FileSystem(spark)
    requested_batches = (
        list_landed_batches(spark, data_dir) if batch_name is None else [batch_name]
    )
    lines = read_lines(
        spark,
        data_dir,
        sorted(set(requested_batches) - fs.partitions(table_path).keys()),
    )
    if complete_batches := list_complete_batches(lines):
        store_landed_features(
            lines.filter(col("batch_name").isin(complete_batches)), work_dir
        )
    return table_path


@job
def process_landed_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_name: str | None = None,
) -> DataFrame:
    """Write each batch that has all three files to ``landed_features``. Existing partitions are never overwritten."""
    lines = _read_batch_lines(spark, data_dir, batch_name)
    complete_batch_lines = lines.filter(
        col("batch_name").isin(list_complete_batches(lines))
    )
    return store_landed_features(complete_batch_lines, work_folder(spark, output_dir))


@job
def scan_landed_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_name: str | None = None,
) -> DataFrame:
    """Give each landed transaction line a verdict, and store the sound ones under ``landed_transactions``."""
    work_dir = work_folder(spark, output_dir)
    columns = ("line_id", "batch_name", "verdict", *TRANSACTIONS_CSV.columns)
    with cached(
        TRANSACTIONS_CSV.parse(_read_batch_lines(spark, data_dir, batch_name))
    ) as parsed:
        invalid = _quarantine_invalid_lines(work_dir, "landed_transactions", parsed)
        valid = add_batches(
            parsed.filter(is_valid_line()).select(*columns),
            f"{work_dir}/landed_transactions",
            "batch_name",
        )
    return union_all([valid, invalid]).select(*columns)


@job
def csv_scan(
    spark: SparkSession, data_dir: str, batch_name: str | None = None
) -> DataFrame:
    """Union the valid lines of all three files as typed rows. Columns that belong to the other files are null."""
    lines = _read_batch_lines(spark, data_dir, batch_name)
    return union_all(
        table.parse(lines).filter(is_valid_line()) for table in BATCH_FILES
    ).drop("line_text", "verdict")


def merge_customer_rows(dfs: Sequence[DataFrame]) -> DataFrame:
    """Deduplicate to one row per customer, keeping the last line of their latest batch and all their batch dates.

    The output has the same schema as the inputs, and the merge is order-independent and idempotent.
    """
    latest = max_by(
        struct("last_batch", "line_id", *_MASTER_FIELDS),
        struct("last_batch", "line_id"),
    )
    dates = sort_array(array_distinct(flatten(collect_set("batch_dates"))))
    merged = (
        union_all(dfs)
        .groupBy("customer_id")
        .agg(latest.alias("winner"), dates.alias("batch_dates"))
    )
    return merged.select("customer_id", "winner.*", "batch_dates")


@job
def merge_landed_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_name: str | None = None,
) -> DataFrame:
    """Upsert the landed customer files into ``customer_master``. The batch with the latest date takes precedence."""
    work_dir = work_folder(spark, output_dir)
    master = StoredTable(spark, f"{work_dir}/customer_master")
    with cached(
        CUSTOMERS_CSV.parse(_read_batch_lines(spark, data_dir, batch_name))
    ) as parsed:
        _quarantine_invalid_lines(work_dir, "customer_master", parsed)
        updates = (
            parsed.select(
                "customer_id",
                first_day_of("batch_name").alias("last_batch"),
                "line_id",
                *_MASTER_FIELDS,
            )
            .dropna(subset=["customer_id", "last_batch"])
            .withColumn("batch_dates", array("last_batch"))
        )
        master.replace(
            merge_customer_rows(
                [updates, master.read()] if master.exists() else [updates]
            )
        )
    return master.read().select(
        "customer_id",
        array_min("batch_dates").alias("first_batch"),
        "last_batch",
        size("batch_dates").cast("bigint").alias("batch_count"),
        *_MASTER_FIELDS,
    )
