"""Test helpers for building tables, overriding Spark configs and comparing results with reference SQL."""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swipewatch.operators.skew import SLICE_ROWS_SETTING
from swipewatch.plain_sql import load_sql
from swipewatch.sources.tables import INPUT_TABLES, Table

# Force a few thousand rows through the code paths meant for billions: no broadcast, salted joins, sliced groups.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    SLICE_ROWS_SETTING: "16",
}
NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configs, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def append_rows(
    data_dir: Path | str, table: Table, rows: Sequence[Mapping] | pa.Table
) -> None:
    """Append rows to a table in ``data_dir`` as one Parquet file. Columns missing from a row are null."""
    table_dir = Path(table.path(str(data_dir)))
    table_dir.mkdir(parents=True, exist_ok=True)
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(table.schema))
        )
    pq.write_table(
        rows,
        table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet",
        write_statistics=False,
    )


def load(data_dir: Path | str, table: Table) -> pa.Table:
    """Read a table from ``data_dir`` with PyArrow, bypassing Spark."""
    return pq.read_table(table.path(str(data_dir)))


def run_duckdb_query(
    data_dir: Path | str, sql: str, **dataframes: DataFrame
) -> pa.Table:
    """Run SQL in DuckDB over the tables in ``data_dir`` and any DataFrames, registered under their keyword names."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for table in INPUT_TABLES:
            if Path(table.path(str(data_dir))).exists():
                connection.from_arrow(load(data_dir, table)).create(table.name)
        for name, df in dataframes.items():
            connection.from_arrow(df.toArrow()).create(name)
        return connection.sql(sql).to_arrow_table()


def first_row(data_dir: Path | str, sql: str, **dataframes: DataFrame) -> tuple:
    """Run SQL with ``run_duckdb_query`` and return its result, which must be exactly one row."""
    (row,) = sorted_tuples(run_duckdb_query(data_dir, sql, **dataframes))
    return row


def copy_tables(source_dir: Path | str, target_dir: Path | str, *tables: Table) -> str:
    """Copy tables from ``source_dir`` to ``target_dir`` and return the target path."""
    for table in tables:
        append_rows(target_dir, table, load(source_dir, table))
    return str(target_dir)


def executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def shuffled(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter of the shuffle ``rows`` and ``bytes`` written by jobs in the block, populated on exit."""
    context = spark.sparkContext._jsc.sc()
    shuffle_writes = Counter()
    first_stage_id = context.dagScheduler().nextStageId()
    yield shuffle_writes
    context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        # In a long session the status store soon evicts skipped stages, so a stage may have no attempts.
        attempts = context.statusStore().stageData(stage_id, False, None, False, None)
        for stage in map(attempts.apply, range(attempts.size())):
            shuffle_writes.update(
                rows=stage.shuffleWriteRecords(), bytes=stage.shuffleWriteBytes()
            )


def sorted_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Return the rows of an Arrow table or DataFrame as a sorted list of tuples."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=_sort_key,
    )


def _sort_key(row: tuple) -> tuple:
    """Return a sort key with non-float values first, so that rounding differences rarely affect the order."""
    exact_keys = [
        (value is not None, value) if not isinstance(value, float) else (True, 0)
        for value in row
    ]
    return exact_keys, [
        f"{value + 0.0:.7g}" for value in row if isinstance(value, float)
    ]


def _approx_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    if isinstance(one, list | tuple) and isinstance(other, list | tuple):
        return len(one) == len(other) and all(map(_approx_equal, one, other))
    return one == other


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    mismatches = [
        pair
        for pair in zip(sorted_tuples(actual), sorted_tuples(expected), strict=True)
        if not _approx_equal(*pair)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[:3]}"


def _column_types(table: pa.Table) -> list[tuple]:
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def assert_matches_sql(result: DataFrame, data_dir: Path | str, name: str) -> None:
    """Assert that ``result`` matches the output of the reference SQL statement ``name``."""
    assert_same_rows(result, run_duckdb_query(data_dir, load_sql(name)))
