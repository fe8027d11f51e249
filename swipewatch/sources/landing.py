"""The landing zone: one directory per batch, named after its date range and containing three CSV tables.

    <landing dir>/02_02_2025-08_02_2025/transactions.csv
                                        customers.csv
                                        terminals.csv

A table is either a single file or a directory of part files. Every file starts with a header.
"""

import logging
import operator
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    count,
    explode,
    first,
    from_json,
    get,
    greatest,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    row_number,
    split,
    split_part,
    substring_index,
    url_decode,
    when,
)

from swipewatch.functions.csv_fields import FIELD_PARSERS, split_fields
from swipewatch.functions.dates import batch_name, batch_order
from swipewatch.functions.numbers import finite_or_null, is_finite
from swipewatch.operators import union_all
from swipewatch.operators.skew import repartition_small_input
from swipewatch.session import run_concurrently
from swipewatch.sources.storage import (
    FileSystem,
    add_batches,
    rebalance_for_write,
    materialize,
)
from swipewatch.sources.tables import (
    CSV_LINES,
    PROFILE_NUMERIC_COLUMNS,
    TERMINAL_POSITION,
    literal_table,
)

logger = logging.getLogger(__name__)

# Line validation results, stored in the ``verdict`` column.
VALID_LINE = "ok"
WRONG_FIELD_COUNT = "field_count"
BAD_VALUE = "bad_value"

LINE_COLUMNS = ("line_id", "batch_name", "file_name", "line_text")

# Hidden directory next to the batches that stores the original of every row that CSV serialization altered.
ORIGINALS_DIR = "_originals"

# A line ID holds the batch index in its high bits and the line's position in the batch in this many low bits.
_LINE_BITS = 44


@dataclass(frozen=True)
class CsvTable:
    """A CSV table in a batch. ``types`` maps header names to data types; the first column is the key."""

    file_name: str
    types: Mapping[str, str]

    @property
    def columns(self) -> list[str]:
        """The DataFrame column names, which are the lowercased header names."""
        return [header.lower() for header in self.types]

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Parse this file's lines into a ``verdict`` and typed columns, which are null for invalid lines.

        Fields are resolved by name from each line's own header, so column order may differ between batches.
        """
        file_lines_df = repartition_small_input(
            lines_df.filter(F.col("file_name") == self.file_name)
        )
        split_df = file_lines_df.select(
            *LINE_COLUMNS,
            split("header_text", ",").alias("names"),
            split_fields(F.col("line_text")).alias("fields"),
        )
        raw_df = split_df.select(
            *LINE_COLUMNS,
            array_size("fields").eqNullSafe(array_size("names")).alias("fits_header"),
            *(
                get("fields", array_position("names", header).cast("int") - 1).alias(
                    f"{header}_text"
                )
                for header in self.types
            ),
        )
        typed_df = raw_df.withColumns(
            {
                header.lower(): FIELD_PARSERS[dtype](F.col(f"{header}_text"))
                for header, dtype in self.types.items()
            }
        )
        has_bad_value = greatest(
            *(
                (F.col(f"{header}_text") != "") & isnull(header.lower())
                for header in self.types
            )
        )
        verdict = (
            when(~F.col("fits_header"), WRONG_FIELD_COUNT)
            .when(has_bad_value, BAD_VALUE)
            .otherwise(VALID_LINE)
        )
        # The explode blocks predicate pushdown; pushed-down filters would repeat the parsing for every column.
        validated_df = typed_df.withColumn("verdict", explode(array(verdict)))
        return validated_df.select(
            *LINE_COLUMNS,
            "verdict",
            *(when(is_valid_line(), F.col(name)).alias(name) for name in self.columns),
        )

    def sound_rows(self, lines_df: DataFrame) -> DataFrame:
        """Return the typed columns of this file's valid lines, with ``line_id`` and ``batch_name``."""
        return (
            self.parse(lines_df)
            .filter(is_valid_line())
            .select("line_id", "batch_name", *self.columns)
        )

    def as_text(self) -> list[Column]:
        """Return string columns aliased to their header names, formatted so that every line passes validation.

        Timestamps are truncated to seconds, non-finite numbers are left empty, and arrays are written as ``[4, 17]``.
        """

        def format_column(name: str, dtype: str) -> Column:
            string_col = (
                finite_or_null(name) if dtype == "double" else F.col(name)
            ).cast("string")
            return (
                substring_index(string_col, ".", 1)
                if dtype == "timestamp_ntz"
                else string_col
            )

        return [
            format_column(header.lower(), dtype).alias(header)
            for header, dtype in self.types.items()
        ]

    def changed_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows that ``as_text`` cannot serialize losslessly."""
        lossy_checks = {
            "double": lambda col: ~is_finite(col),
            "timestamp_ntz": lambda ts: ts.cast("string").contains("."),
        }
        column_checks = (
            (F.col(header.lower()), lossy_checks[dtype])
            for header, dtype in self.types.items()
            if dtype in lossy_checks
        )
        return df.filter(
            greatest(
                *(col.isNotNull() & is_lossy(col) for col, is_lossy in column_checks)
            )
        )

    def read_back(
        self, spark: SparkSession, landing_dir: str, batch_names: Iterable[str]
    ) -> DataFrame:
        """Read ``land_batches`` output, with ``batch_name``. It is known to be valid, so Spark's faster CSV reader is used."""
        paths = [f"{landing_dir}/{name}/{self.file_name}" for name in batch_names]
        if not paths:
            return self.sound_rows(_empty_lines(spark)).drop("line_id")
        array_types = {
            header: dtype
            for header, dtype in self.types.items()
            if dtype.startswith("array")
        }
        schema = ", ".join(f"{header} string" for header in self.types)
        raw_df = spark.read.csv(
            paths, schema, header=True, enforceSchema=False, mode="FAILFAST"
        )
        return raw_df.select(
            split_part("_metadata.file_path", lit("/"), lit(-3)).alias("batch_name"),
            *(
                (
                    from_json(header, dtype)
                    if header in array_types
                    else F.col(header).cast(dtype)
                ).alias(header.lower())
                for header, dtype in self.types.items()
            ),
        )


# Schemas of the files in a batch. Column names match the CSV headers exactly.
TRANSACTIONS_CSV = CsvTable(
    "transactions.csv",
    {
        "TRANSACTION_ID": "bigint",
        "TX_DATETIME": "timestamp_ntz",
        "CUSTOMER_ID": "bigint",
        "TERMINAL_ID": "bigint",
        "TX_AMOUNT": "double",
        "TX_TIME_SECONDS": "bigint",
        "TX_TIME_DAYS": "bigint",
        "TX_FRAUD": "bigint",
        "TX_FRAUD_SCENARIO": "bigint",
    },
)
CUSTOMERS_CSV = CsvTable(
    "customers.csv",
    {
        "CUSTOMER_ID": "bigint",
        **dict.fromkeys(PROFILE_NUMERIC_COLUMNS, "double"),
        "available_terminals": "array<bigint>",
        "nb_terminals": "bigint",
    },
)
TERMINALS_CSV = CsvTable(
    "terminals.csv",
    {"TERMINAL_ID": "bigint", **dict.fromkeys(TERMINAL_POSITION, "double")},
)
BATCH_FILES = (TRANSACTIONS_CSV, CUSTOMERS_CSV, TERMINALS_CSV)


def is_valid_line() -> Column:
    """Return a predicate that is true for parsed lines with the expected field count and types."""
    return F.col("verdict") == VALID_LINE


def unsound_lines(*parsed_dfs: DataFrame) -> DataFrame:
    """Return the raw text and verdict of the invalid lines, for quarantine."""
    return union_all(
        df.filter(~is_valid_line()).select(*LINE_COLUMNS, "verdict")
        for df in parsed_dfs
    )


def land_batches(
    transactions_df: DataFrame,
    customers_df: DataFrame,
    terminals_df: DataFrame,
    landing_dir: str,
    batch_col: Column,
) -> dict[date, str]:
    """Write one directory per value of ``batch_col``, with its transactions and all customers and terminals.

    Returns the batch names in date order. A directory is published only once its three tables are complete, and
    nothing is written if any target directory already exists. Rows that cannot be serialized losslessly are counted
    in the log and saved unmodified under ``ORIGINALS_DIR``, in one Parquet table per CSV table.
    """
    spark = transactions_df.sparkSession
    fs = FileSystem(spark)
    batch_names = dict(
        sorted(transactions_df.groupBy(batch_col).agg(batch_name()).collect())
    )
    fs.refuse_existing(*(f"{landing_dir}/{name}" for name in batch_names.values()))
    all_batches_col = explode(lit(list(batch_names)).cast("array<date>"))
    outputs = (
        (TRANSACTIONS_CSV, transactions_df, batch_col),
        (CUSTOMERS_CSV, customers_df, all_batches_col),
        (TERMINALS_CSV, terminals_df, all_batches_col),
    )

    with fs.staging(landing_dir) as staging_dir:

        def write_csv(output: tuple[CsvTable, DataFrame, Column]) -> None:
            table, df, partition_col = output
            staged_path = f"{staging_dir}/{table.file_name}"
            formatted_df = df.select(*table.as_text(), partition_col.alias("batch"))
            rebalance_for_write(formatted_df, "batch").write.partitionBy("batch").csv(
                staged_path, header=True
            )
            for start, name in batch_names.items():
                if fs.exists(f"{staged_path}/batch={start}"):
                    fs.move(
                        {
                            f"{staged_path}/batch={start}": f"{staging_dir}/{name}/{table.file_name}"
                        }
                    )
                else:
                    fs.write_line(
                        f"{staging_dir}/{name}/{table.file_name}/header.csv",
                        ",".join(table.types),
                    )

        def save_originals(output: tuple[CsvTable, DataFrame, Column]) -> None:
            table, df, partition_col = output
            changed_df = table.changed_rows(df)
            changed_count = changed_df.count()
            log = logger.warning if changed_count else logger.info
            log("landing changes %d rows of %s", changed_count, table.file_name)
            if changed_count:
                path = f"{landing_dir}/{ORIGINALS_DIR}/{table.file_name.removesuffix('.csv')}"
                add_batches(
                    changed_df.select(*table.columns, partition_col.alias("batch")),
                    path,
                    "batch",
                    keep_existing=True,
                )

        steps = [
            partial(step, output)
            for step in (write_csv, save_originals)
            for output in outputs
        ]
        list(run_concurrently(spark, operator.call, steps))
        fs.move(
            {
                f"{staging_dir}/{name}": f"{landing_dir}/{name}"
                for name in batch_names.values()
            }
        )
    return batch_names


def list_landed_batches(spark: SparkSession, source_dir: str) -> list[str]:
    """List the batch names in a landing directory, or in a data directory's ``csv_lines`` table."""
    fs = FileSystem(spark)
    if fs.exists(CSV_LINES.path(source_dir)):
        return [
            name
            for (name,) in CSV_LINES.read(spark, source_dir, "batch_name")
            .distinct()
            .collect()
        ]
    return fs.names(source_dir)


def read_lines(
    spark: SparkSession, source_dir: str, batch_names: Sequence[str] | None = None
) -> DataFrame:
    """Read the data lines of the given batches (all by default), each with its file's header.

    ``source_dir`` is either a data directory with the ``csv_lines`` table or a landing directory. In the latter,
    the first line of each physical file is its header and the rest are data. Line IDs are ordered by batch date,
    file path and position in the file, regardless of which batches are read or how the files are split.
    """
    fs = FileSystem(spark)
    if fs.exists(CSV_LINES.path(source_dir)):
        lines_df = CSV_LINES.read(spark, source_dir, *LINE_COLUMNS, "header_text")
        return (
            lines_df
            if batch_names is None
            else lines_df.filter(F.col("batch_name").isin(list(batch_names)))
        )
    indexed_batches = enumerate(sorted(fs.names(source_dir), key=batch_order))
    batch_offsets = [
        (name, index << _LINE_BITS)
        for index, name in indexed_batches
        if batch_names is None or name in batch_names
    ]
    paths = [
        f"{source_dir}/{name}/{table.file_name}"
        for name, _ in batch_offsets
        for table in BATCH_FILES
    ]
    if not (paths := list(filter(fs.exists, paths))):
        return _empty_lines(spark)
    return _number_lines(
        _scan_lines(spark, paths),
        literal_table(spark, batch_offsets, "batch_name string, first_id bigint"),
    )


def _scan_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read all lines in one scan. ``place`` increments within a file split and is materialized to keep it stable."""
    file_name_pattern = "|".join(re.escape(table.file_name) for table in BATCH_FILES)
    path = F.col("_metadata.file_path")
    batch_dir, file_name = (
        regexp_extract(path, f"/([^/]+)/({file_name_pattern})(?:/[^/]+)?$", group)
        for group in (1, 2)
    )
    lines_df = spark.read.text(paths).select(
        url_decode(replace(batch_dir, lit("+"), lit("%2B"))).alias("batch_name"),
        file_name.alias("file_name"),
        path.alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line_text"),
    )
    return materialize(lines_df.withColumn("place", monotonically_increasing_id()))


def _number_lines(lines_df: DataFrame, batch_offsets_df: DataFrame) -> DataFrame:
    """Assign IDs and headers to lines by joining a small lookup table with one row per file split."""
    splits_df = lines_df.groupBy("batch_name", "path", "split").agg(
        count("*").alias("lines"),
        F.min("place").alias("first_place"),
        min_by("line_text", "place").alias("first"),
    )
    file_window = Window.partitionBy("batch_name", "path").orderBy("split")
    lines_before = F.sum("lines").over(
        Window.partitionBy("batch_name").orderBy("path", "split")
    ) - F.col("lines")
    splits_df = splits_df.join(batch_offsets_df, "batch_name").select(
        "path",
        "split",
        (F.col("first_id") + lines_before - F.col("first_place")).alias("shift"),
        first("first").over(file_window).alias("header_text"),
        when(row_number().over(file_window) == 1, F.col("first_place"))
        .otherwise(-1)
        .alias("header_place"),
    )
    data_lines_df = lines_df.join(materialize(splits_df), ["path", "split"]).filter(
        "place != header_place"
    )
    return data_lines_df.withColumn("line_id", F.col("place") + F.col("shift")).select(
        *LINE_COLUMNS, "header_text"
    )


def _empty_lines(spark: SparkSession) -> DataFrame:
    return literal_table(spark, [], CSV_LINES.schema).select(
        *LINE_COLUMNS, "header_text"
    )
