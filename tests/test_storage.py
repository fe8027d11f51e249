"""Tests for table writes: atomicity, idempotency, compaction and version retention."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from swipewatch.sources.storage import add_batches, materialize, shared_folder
from swipewatch.sources.stored_table import RETAINED_VERSIONS, CsvExport, StoredTable
from swipewatch.sources.tables import literal_table
from tests.support import sorted_tuples


@pytest.fixture
def rows(spark):
    return lambda *values: literal_table(
        spark, values, "batch string, id int, value int"
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cluster_requires_checkpoint_dir():
    yarn_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(yarn_session)


def test_add_batches_never_overwrites_existing_partitions(spark, rows, output_dir):
    add_batches(rows(("a", 1, 1)), output_dir, "batch")
    assert sorted_tuples(add_batches(rows(("b", 2, 2)), output_dir, "batch")) == [
        ("b", 2, 2)
    ]
    with pytest.raises(FileExistsError):
        add_batches(rows(("b", 2, 9), ("c", 3, 3)), output_dir, "batch")
    assert sorted(path.name for path in Path(output_dir).iterdir()) == [
        "batch=a",
        "batch=b",
    ]
    resumed_df = add_batches(
        rows(("b", 2, 9), ("c", 3, 3)), output_dir, "batch", keep_existing=True
    )
    assert sorted_tuples(resumed_df) == [("b", 2, 2), ("c", 3, 3)]


def test_upsert_rewrites_only_affected_partitions(spark, rows, output_dir):
    table = StoredTable(spark, output_dir, partition_by="batch")
    table.upsert(rows(("a/1", 1, 1), ("a/1", 2, 2), ("b", 3, 3)), ["id"])
    snapshot_df = table.read()
    unaffected_files = table.read(["b"]).inputFiles()
    table.upsert(rows(("a/1", 2, 20), ("a/1", 4, 4)), ["id"])
    assert sorted_tuples(table.read()) == [
        ("a/1", 1, 1),
        ("a/1", 2, 20),
        ("a/1", 4, 4),
        ("b", 3, 3),
    ]
    assert table.read(["b"]).inputFiles() == unaffected_files
    assert snapshot_df.count() == 3


def test_replace_partitions_clears_listed_partition_with_no_new_rows(
    spark, rows, output_dir
):
    table = StoredTable(spark, output_dir, partition_by="batch")
    table.replace(rows(("a", 1, 1), ("b", 2, 2)))
    table.replace_partitions(rows(), ["a"])
    assert sorted_tuples(table.read()) == [("b", 2, 2)]


def test_append_compacts_files_and_skips_replayed_epochs(
    spark, rows, output_dir, monkeypatch
):
    monkeypatch.setattr("swipewatch.sources.stored_table.MAX_FOLDERS", 2)
    table = StoredTable(spark, output_dir, partition_by="batch")
    for epoch in (0, 1, 1, 2, 2):
        table.append(rows(("a", epoch, 0)), epoch)
    assert sorted_tuples(table.read()) == [("a", 0, 0), ("a", 1, 0), ("a", 2, 0)]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1


def test_add_batches_rejects_existing_batch_before_computing_rows(
    spark, rows, output_dir
):
    add_batches(rows(("a", 1, 1)), output_dir, "batch")
    failing_df = materialize(rows(("a", 2, 2))).withColumn(
        "value", raise_error("computed").cast("int")
    )
    with pytest.raises(FileExistsError):
        add_batches(failing_df, output_dir, "batch")


def test_keyed_append_writes_only_changed_rows_until_compaction(
    spark, rows, output_dir, monkeypatch
):
    monkeypatch.setattr("swipewatch.sources.stored_table.MAX_FOLDERS", 3)
    table = StoredTable(spark, output_dir)
    table.append(rows(("a", 1, 0), ("a", 2, 0), ("a", 3, 0)), 0, ["id"])
    physical_row_counts = []
    for epoch in (1, 2, 3):
        table.append(rows(("a", 2, epoch)), epoch, ["id"])
        assert sorted_tuples(StoredTable(spark, output_dir).read()) == [
            ("a", 1, 0),
            ("a", 2, epoch),
            ("a", 3, 0),
        ]
        physical_row_counts.append(
            spark.read.parquet(*table.read().inputFiles()).count()
        )
    assert physical_row_counts == [4, 5, 3]


def test_failed_write_leaves_table_unchanged(spark, rows, output_dir):
    table = StoredTable(spark, output_dir)
    table.replace(rows(("a", 1, 1)))
    with pytest.raises(PySparkException, match="stopped midway"):
        table.replace(
            table.read().withColumn("value", raise_error("stopped midway").cast("int"))
        )
    assert sorted_tuples(table.read()) == [("a", 1, 1)]


def test_writer_deletes_only_its_own_expired_files(spark, rows, output_dir):
    previous_writer = StoredTable(spark, output_dir, "batch")
    current_writer = StoredTable(spark, output_dir, "batch")
    previous_writer.replace(rows(("a", 0, 0)))
    first_version_df = previous_writer.read()
    current_writer.replace_partitions(rows(("a", 0, 1), ("b", 1, 1)))
    for value in range(RETAINED_VERSIONS + 3):
        current_writer.replace_partitions(rows(("a", 0, value)))
    assert sorted_tuples(current_writer.read()) == [
        ("a", 0, RETAINED_VERSIONS + 2),
        ("b", 1, 1),
    ]
    assert sorted_tuples(first_version_df) == [("a", 0, 0)]
    assert len(list(Path(output_dir, "data").iterdir())) == RETAINED_VERSIONS + 3


def test_reading_missing_dataset_raises(spark, output_dir):
    for dataset in (StoredTable(spark, output_dir), CsvExport(spark, output_dir)):
        with pytest.raises(FileNotFoundError):
            dataset.read()
