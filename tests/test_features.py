"""Tests for feature table storage, query plans and feature encoding."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col

from swipewatch.ml.inputs import encoder, is_scorable, read_inputs
from swipewatch.plans.features.table import build_features, calendar_features
from swipewatch.plans.investigation.losses import top_loss_terminals
from swipewatch.sources.tables import TRANSACTIONS
from tests.support import (
    NO_COALESCING,
    assert_matches_sql,
    append_rows,
    executed_plan,
    settings,
    sorted_tuples,
)


def test_weekly_partitions_are_appended_and_never_overwritten(
    spark, tiny_dir, output_dir
):
    for week_start in (date(2024, 12, 1), date(2024, 12, 8)):
        assert not build_features(spark, tiny_dir, output_dir, week_start).isEmpty()
    with pytest.raises(FileExistsError):
        build_features(spark, tiny_dir, output_dir)
    partition_dirs = sorted(
        path.name for path in Path(output_dir, "features").iterdir()
    )
    assert partition_dirs == ["batch_start=2024-12-01", "batch_start=2024-12-08"]


def test_saved_encoder_produces_expected_38_element_vectors(spark, awkward_dir):
    encoded_df = encoder(spark).transform(
        read_inputs(spark, awkward_dir).filter(is_scorable())
    )
    vectors_df = encoded_df.select(
        "transaction_id", vector_to_array(col("features")).alias("features")
    )
    assert_matches_sql(vectors_df, awkward_dir, "assemble_features")


def test_deduplication_preserves_column_pruning(spark, tiny_dir):
    assert (
        "ReadSchema: struct<transaction_id:bigint,tx_datetime:timestamp_ntz>"
        in executed_plan(calendar_features(spark, tiny_dir))
    )


def test_deduplication_preserves_predicate_pushdown(spark, tiny_dir):
    assert (
        "tx_fraud,1"
        in executed_plan(top_loss_terminals(spark, tiny_dir)).partition(
            "PushedFilters"
        )[2]
    )


def test_file_count_per_week_depends_on_data_size_not_task_count(spark, sample_dir):
    many_tasks_conf = NO_COALESCING | {"spark.sql.shuffle.partitions": "32"}
    with settings(spark, many_tasks_conf):
        assert len(build_features(spark, sample_dir).inputFiles()) == 9
    with settings(
        spark,
        many_tasks_conf | {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k"},
    ):
        assert (
            1
            < len(
                build_features(spark, sample_dir, batch=date(2024, 12, 8)).inputFiles()
            )
            < 32
        )


def test_loss_overflowing_bigint_keeps_rank_and_has_null_total(spark, data_dir):
    base_row = {"tx_datetime": datetime(2025, 1, 6), "customer_id": 1, "tx_fraud": 1}
    losses = enumerate(
        [
            (1, 1e17),
            (1, 1.0),
            (2, 50.0),
            (3, 1e300),
            (3, 1.0),
            (4, 1e17),
            (4, -1e17),
            (4, 2.0),
        ]
    )
    rows = [
        {
            **base_row,
            "transaction_id": tx_id,
            "terminal_id": terminal_id,
            "tx_amount": amount,
        }
        for tx_id, (terminal_id, amount) in losses
    ]
    append_rows(data_dir, TRANSACTIONS, rows)
    ranked_df = top_loss_terminals(spark, data_dir).select(
        "loss_rank", "terminal_id", "loss_cents"
    )
    assert sorted_tuples(ranked_df) == [
        (1, 3, None),
        (2, 1, None),
        (3, 2, 5000),
        (4, 4, 200),
    ]
