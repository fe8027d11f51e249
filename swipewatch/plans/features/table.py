"""Build and read the feature table, which holds each transaction's label and ten model inputs."""

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64

from swipewatch.functions.dates import calendar_fields, in_batch
from swipewatch.jobs import job
from swipewatch.ml.inputs import LAST_CODE, is_scorable, read_inputs, slot_values
from swipewatch.operators.skew import salted_lookup_join
from swipewatch.sources.storage import FileSystem, add_batches, work_folder
from swipewatch.sources.tables import (
    CUSTOMERS,
    PROFILE_NUMERIC_COLUMNS,
    TERMINAL_POSITION,
    TERMINALS,
    TRANSACTIONS,
    literal_table,
    read_folders,
)

# Excludes keys, timestamps and the fraud scenario. The scenario would leak the label.
FEATURE_COLUMNS = (
    "tx_amount",
    "tx_fraud",
    *PROFILE_NUMERIC_COLUMNS,
    *TERMINAL_POSITION,
    "day_of_week",
    "hour",
)

_INTEGER_COLUMN_TYPES = {"tx_fraud": "bigint", "day_of_week": "int", "hour": "int"}
LANDED_FEATURE_SCHEMA = ", ".join(
    [
        "batch_name string",
        *(
            f"{name} {_INTEGER_COLUMN_TYPES.get(name, 'double')}"
            for name in FEATURE_COLUMNS
        ),
    ]
)


@job
def build_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch: date | None = None,
) -> DataFrame:
    """Join transactions to their profiles, add calendar fields and write the result to ``features``.

    The output is partitioned by batch, and existing partitions are never overwritten. Pass ``batch`` (a Sunday)
    to add only that week. Nothing is imputed or scaled: a null or unmatched id leaves the joined columns null.
    """
    inputs = read_inputs(spark, data_dir, "tx_fraud").filter(in_batch(batch))
    features = inputs.select("transaction_id", "batch_start", *FEATURE_COLUMNS)
    return add_batches(
        features, f"{work_folder(spark, output_dir)}/features", "batch_start"
    )


def read_feature_batches(
    spark: SparkSession, path: str, batch: str | None = None
) -> DataFrame:
    """Read one or all batches of a stored feature table, with the batch column first and typed as a string.

    An unpartitioned table is treated as a single batch named after its directory. A missing table yields an
    empty DataFrame.
    """
    fs = FileSystem(spark)
    if partitions := fs.partitions(path):
        sample_dir = next(iter(partitions.values()))
        partition_col = sample_dir.partition("=")[0]
        sample_df = spark.read.parquet(f"{path}/{sample_dir}")
        schema = sample_df.withColumn(partition_col, lit(None).cast("string")).schema
        selected_paths = (
            f"{path}/{name}"
            for value, name in partitions.items()
            if batch in (None, value)
        )
        return read_folders(spark, schema, selected_paths, basePath=path).select(
            partition_col, *sample_df.columns
        )
    if not fs.names(path):
        return literal_table(spark, [], LANDED_FEATURE_SCHEMA)
    df = spark.read.parquet(path)
    if "batch_name" not in df.columns:
        df = df.withColumn("batch_name", lit(re.split("[/=]", path.rstrip("/"))[-1]))
    df = df.select("batch_name", *df.drop("batch_name").columns)
    return df if batch is None else df.filter(col("batch_name") == batch)


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored feature table, or one of its partitions, with a ``transaction_id`` to use as the split key.

    Landed feature tables have no ids, so a row hash is used instead. This also keeps duplicates in the same split.
    """
    features = spark.read.parquet(path)
    row_id = (
        col("transaction_id")
        if "transaction_id" in features.columns
        else xxhash64(*FEATURE_COLUMNS)
    )
    return features.select(row_id.alias("transaction_id"), *FEATURE_COLUMNS)


@job
def prune_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select only the label and the ten model inputs, dropping all transaction identifiers."""
    return read_inputs(spark, data_dir, "tx_fraud").select(*FEATURE_COLUMNS)


@job
def join_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join transactions to customer profiles. The profile columns are null for an unknown customer."""
    transactions = TRANSACTIONS.read(spark, data_dir, "customer_id")
    joined = salted_lookup_join(
        transactions, CUSTOMERS.read(spark, data_dir), "customer_id", "transaction_id"
    )
    return joined.select(*transactions.columns, *PROFILE_NUMERIC_COLUMNS)


@job
def join_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join transactions to terminal positions. The position is null for a null or unknown terminal."""
    transactions = TRANSACTIONS.read(spark, data_dir, "terminal_id")
    joined = salted_lookup_join(
        transactions, TERMINALS.read(spark, data_dir), "terminal_id", "transaction_id"
    )
    return joined.select(*transactions.columns, *TERMINAL_POSITION)


@job
def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each transaction's day of week (Sunday = 1 to Saturday = 7) and hour."""
    return (
        TRANSACTIONS.read(spark, data_dir, "tx_datetime")
        .withColumns(calendar_fields())
        .drop("tx_datetime")
    )


@job
def one_hot_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each transaction's hour and day of week. Hour 23 and Saturday are encoded as all zeros."""
    encoded_cols = (slot_values([name]).alias(f"{name}_encoded") for name in LAST_CODE)
    return calendar_features(spark, data_dir).select("transaction_id", *encoded_cols)


@job
def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the 38-element feature vector for every transaction whose inputs are all finite."""
    return (
        read_inputs(spark, data_dir)
        .filter(is_scorable())
        .select("transaction_id", slot_values().alias("features"))
    )
