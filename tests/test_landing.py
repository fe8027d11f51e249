"""Tests for reading and writing landed batches as directories of CSV files."""

import math
from datetime import datetime
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pytest

from swipewatch.operators.skew import TASK_BYTES_SETTING
from swipewatch.plain_sql import load_sql
from swipewatch.plans.features.table import prune_columns
from swipewatch.plans.landing.audit import landed_file_audit, unlisted_terminal_use
from swipewatch.plans.landing.inbound import (
    csv_scan,
    merge_landed_customers,
    process_landed_batches,
    scan_landed_transactions,
)
from swipewatch.plans.landing.outbound import land_batch_files
from swipewatch.sources.landing import ORIGINALS_DIR, read_lines
from swipewatch.sources.tables import CSV_LINES, CUSTOMERS, TERMINALS, TRANSACTIONS
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    assert_same_rows,
    copy_tables,
    append_rows,
    executed_plan,
    load,
    run_duckdb_query,
    settings,
    sorted_tuples,
)

FIRST_BATCH = "02_02_2025-08_02_2025"


@pytest.fixture(scope="module")
def landing_dir(sample_dir, tmp_path_factory):
    """Write the sample CSV lines to a landing directory, as single files or unevenly sized part files."""
    root_dir = tmp_path_factory.mktemp("landing")
    file_key = itemgetter("batch_name", "file_name", "header_text")
    lines = sorted(
        load(sample_dir, CSV_LINES).to_pylist(),
        key=lambda line: (file_key(line), line["line_id"]),
    )
    for (batch, file_name, header), file_lines in groupby(lines, file_key):
        line_texts = [line["line_text"] for line in file_lines]
        parts = (
            {"": line_texts}
            if batch == FIRST_BATCH
            else {"part-0": line_texts[:5], "part-1": line_texts[5:]}
        )
        for part_name, part_lines in parts.items():
            path = root_dir / batch / file_name / part_name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_text("".join(f"{text}\n" for text in (header, *part_lines)))
    return str(root_dir)


@pytest.mark.parametrize(
    "job",
    [
        process_landed_batches,
        scan_landed_transactions,
        csv_scan,
        landed_file_audit,
        unlisted_terminal_use,
    ],
)
def test_csv_directories_yield_same_rows_as_csv_lines_table(
    spark, sample_dir, landing_dir, job
):
    result_df = job(spark, landing_dir).drop("line_id")
    assert_same_rows(
        result_df,
        run_duckdb_query(sample_dir, load_sql(job.__name__)).select(result_df.columns),
    )


def test_read_lines_preserves_order_and_per_file_headers_across_splits(spark, tmp_path):
    parts = {
        "part-0": ["a,b", "1,2", "a,b", ""],
        "part-1": ["b,a", *(f"{n},0" for n in range(300))],
        "part-2": ["a,b"],
    }
    for batch in (
        "01_02_2025",
        "odd + name %",
        *(f"{day}_01_2025" for day in range(10, 20)),
    ):
        (tmp_path / batch / "customers.csv").mkdir(parents=True)
        for part_name, lines in parts.items():
            (tmp_path / batch / "customers.csv" / part_name).write_text(
                "".join(f"{line}\n" for line in lines)
            )
    all_lines_df = read_lines(spark, str(tmp_path))
    assert executed_plan(all_lines_df).count("FileScan") == 2
    assert all_lines_df.select("line_id").distinct().count() == 12 * 303
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        batch_rows = sorted_tuples(read_lines(spark, str(tmp_path), ["odd + name %"]))
    assert [row[3:] for row in batch_rows] == [
        (line, lines[0]) for lines in parts.values() for line in lines[1:]
    ]
    assert set(batch_rows) <= set(sorted_tuples(all_lines_df))


def test_landing_sanitizes_rows_and_preserves_originals(
    spark, tiny_dir, data_dir, output_dir, caplog
):
    copy_tables(tiny_dir, data_dir, CUSTOMERS, TERMINALS)
    noon = datetime(2025, 1, 6, 12)
    rows = [(0, noon, 1.0), (1, noon.replace(microsecond=5), 2.0), (2, noon, math.inf)]
    columns = "transaction_id", "tx_datetime", "tx_amount"
    append_rows(
        data_dir,
        TRANSACTIONS,
        [dict(zip(columns, row, strict=True), customer_id=1) for row in rows],
    )
    land_batch_files(spark, data_dir, output_dir)
    landed_df = scan_landed_transactions(spark, output_dir).select(*columns)
    assert sorted_tuples(landed_df) == [(0, noon, 1.0), (1, noon, 2.0), (2, noon, None)]
    assert (
        sorted_tuples(
            spark.read.parquet(f"{output_dir}/{ORIGINALS_DIR}/transactions").select(
                *columns
            )
        )
        == rows[1:]
    )
    assert "landing changes 2 rows of transactions.csv" in caplog.text


def test_processes_only_requested_batch_and_rejects_reprocessing(
    spark, landing_dir, output_dir
):
    features_df = process_landed_batches(spark, landing_dir, output_dir, FIRST_BATCH)
    assert sorted_tuples(features_df.select("batch_name").distinct()) == [
        (FIRST_BATCH,)
    ]
    with pytest.raises(FileExistsError):
        process_landed_batches(spark, landing_dir, output_dir, FIRST_BATCH)


def test_invalid_lines_are_quarantined_with_raw_text(spark, awkward_dir, output_dir):
    scan_landed_transactions(spark, awkward_dir, output_dir)
    invalid_lines_sql = f"FROM ({load_sql('checked_lines')}) WHERE file_name = 'transactions.csv' AND verdict <> 'ok'"
    quarantined_df = spark.read.parquet(
        f"{output_dir}/quarantine/landed_transactions"
    ).select("line_id", "line_text", "verdict")
    assert_same_rows(
        quarantined_df,
        run_duckdb_query(
            awkward_dir, f"SELECT line_id, line_text, verdict {invalid_lines_sql}"
        ),
    )


def test_customer_merge_is_order_independent_and_idempotent(
    spark, sample_dir, landing_dir, output_dir
):
    for batch_name in [
        *sorted((path.name for path in Path(landing_dir).iterdir()), reverse=True),
        FIRST_BATCH,
    ]:
        merged_df = merge_landed_customers(spark, landing_dir, output_dir, batch_name)
    assert_matches_sql(merged_df, sample_dir, "merge_landed_customers")


def test_landed_files_round_trip_and_are_never_overwritten(spark, tiny_dir, output_dir):
    batch_name = land_batch_files(spark, tiny_dir, output_dir).first().batch_name
    customers_csv = "".join(
        part.read_text()
        for part in Path(output_dir, batch_name, "customers.csv").glob("*.csv")
    )
    assert customers_csv.startswith("CUSTOMER_ID,x_customer_id,")
    assert '"[' in customers_csv
    assert sorted_tuples(
        process_landed_batches(spark, output_dir).drop("batch_name")
    ) == sorted_tuples(prune_columns(spark, tiny_dir))
    with pytest.raises(FileExistsError):
        land_batch_files(spark, tiny_dir, output_dir)


def test_empty_table_is_landed_as_header_only_file(spark, tiny_dir, data_dir):
    copy_tables(tiny_dir, data_dir, TRANSACTIONS, CUSTOMERS)
    append_rows(data_dir, TERMINALS, [])
    assert_matches_sql(land_batch_files(spark, data_dir), data_dir, "land_batch_files")


def test_unlisted_terminal_use_scales_partition_count_with_input_size(spark, data_dir):
    customers_file = ("customers.csv", "CUSTOMER_ID,available_terminals")
    transactions_file = ("transactions.csv", "CUSTOMER_ID,TERMINAL_ID")
    lines = [(*transactions_file, f"{n * (n % 2)},{n}") for n in range(200)]
    lines += [
        (*customers_file, f'{n},"[{n}, {extra_id}]"')
        for n in range(200)
        for extra_id in (-1, -1, -2)
    ]
    columns = ("line_id", "batch_name", "file_name", "header_text", "line_text")
    append_rows(
        data_dir,
        CSV_LINES,
        [
            dict(zip(columns, (n, "week", *line), strict=True))
            for n, line in enumerate(lines)
        ],
    )
    (data_file,) = Path(CSV_LINES.path(data_dir)).iterdir()
    with settings(
        spark,
        LARGE_DATA_SETTINGS | {TASK_BYTES_SETTING: str(data_file.stat().st_size // 20)},
    ):
        unlisted_df = unlisted_terminal_use(spark, data_dir)
        assert unlisted_df.rdd.getNumPartitions() == 20
        assert sorted_tuples(unlisted_df) == [
            (n, "week", 0, n, None, 3) for n in range(2, 200, 2)
        ]
