"""Input table definitions. Each table is a file or directory named ``NAME.parquet`` in a job's data directory."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# The x_*_id and y_*_id columns are planar coordinates, not IDs.
HOME_POSITION = ("x_customer_id", "y_customer_id")
TERMINAL_POSITION = ("x_terminal_id", "y_terminal_id")
PROFILE_NUMERIC_COLUMNS = (
    *HOME_POSITION,
    "mean_amount",
    "std_amount",
    "mean_nb_tx_per_day",
)

_PROFILE_SCHEMA = ", ".join(f"{name} double" for name in PROFILE_NUMERIC_COLUMNS)


@dataclass(frozen=True)
class Table:
    """A table with a declared schema.

    Feeds have at-least-once delivery and define a deduplication key, ``copy_key``: rows that share it are duplicates.
    """

    name: str
    schema: str
    copy_key: tuple[str, ...] = ()

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def delivered(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the raw rows, including duplicates."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def read(self, spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
        """Read the key and the given columns (all by default), deduplicating if the table has a ``copy_key``.

        Deduplication uses ``distinct``, which allows downstream filters to be pushed down to the scan.
        """
        df = self.delivered(spark, data_dir)
        if columns:
            df = df.select(*self.copy_key, *columns)
        return df.distinct() if self.copy_key else df


TRANSACTIONS = Table(
    "card_transactions",
    "transaction_id bigint, tx_datetime timestamp_ntz, customer_id bigint, terminal_id bigint, tx_amount double, "
    "tx_time_seconds bigint, tx_time_days int, tx_fraud int, tx_fraud_scenario int, received_at timestamp_ntz",
    copy_key=("transaction_id",),
)
PURCHASES = Table(
    "raw_purchases",
    "purchase_id bigint, start_date date, tx_time_days int, second_of_day int, customer_id bigint, "
    "terminal_id bigint, tx_amount double",
    copy_key=("purchase_id",),
)
CUSTOMERS = Table("customer_profiles", f"customer_id bigint, {_PROFILE_SCHEMA}")
TERMINALS = Table(
    "terminal_profiles",
    "terminal_id bigint, x_terminal_id double, y_terminal_id double",
)
PROFILE_UPDATES = Table(
    "profile_updates",
    f"update_id bigint, customer_id bigint, valid_from timestamp_ntz, is_closed boolean, {_PROFILE_SCHEMA}, "
    "received_at timestamp_ntz",
    copy_key=("update_id",),
)
REPORTS = Table(
    "compromise_reports",
    "report_id bigint, start_date date, terminal_id bigint, customer_id bigint, reported_at timestamp_ntz, "
    "remark string",
    copy_key=("report_id",),
)
CSV_LINES = Table(
    "csv_lines",
    "line_id bigint, batch_name string, file_name string, header_text string, line_text string, "
    "landed_at timestamp_ntz",
)
REQUESTS = Table(
    "scoring_requests",
    "request_id bigint, received_at timestamp_ntz, endpoint string, payload string",
    copy_key=("request_id",),
)
RUN_SCORES = Table(
    "run_scores",
    "transaction_id bigint, run_id bigint, split_name string, fraud_score double, scored_at timestamp_ntz",
    copy_key=("run_id", "transaction_id"),
)
MODEL_RELEASES = Table(
    "model_releases", "model_id bigint, published_at timestamp_ntz, run_name string"
)
FOREST_NODES = Table(
    "forest_nodes",
    "model_id bigint, tree_no int, node_no int, split_slot int, split_threshold double, left_node int, "
    "right_node int, genuine_count bigint, fraud_count bigint",
    copy_key=("model_id", "tree_no", "node_no"),
)

INPUT_TABLES = (
    TRANSACTIONS,
    PURCHASES,
    CUSTOMERS,
    TERMINALS,
    PROFILE_UPDATES,
    REPORTS,
    CSV_LINES,
    REQUESTS,
    RUN_SCORES,
    MODEL_RELEASES,
    FOREST_NODES,
)


def as_struct_type(schema: StructType | str) -> StructType:
    """Return a ``StructType``, accepting either a schema or a DDL string as Spark's readers do."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def read_folders(
    spark: SparkSession, schema: StructType | str, paths: Iterable[str], **options: str
) -> DataFrame:
    """Read Parquet from the given directories. With no paths, return a relation that the optimizer knows is empty."""
    paths = list(paths)
    if not paths:
        return literal_table(spark, [], schema)
    return spark.read.schema(schema).options(**options).parquet(*paths)


def literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so the optimizer knows its size and reading it needs no Python worker."""
    struct_type = as_struct_type(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
