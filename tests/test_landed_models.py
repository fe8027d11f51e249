"""Tests for training and publishing models from landed batches, and for scoring stored feature tables."""

import pyarrow.compute as pc
import pytest

from swipewatch.ml.registry import Registry
from swipewatch.plain_sql import load_sql
from swipewatch.plans.features.table import FEATURE_COLUMNS, build_features
from swipewatch.plans.scoring.transactions import (
    score_landed_batches,
    score_transactions,
)
from swipewatch.plans.training import landed
from swipewatch.sources.stored_table import CsvExport
from swipewatch.sources.tables import CSV_LINES
from tests.support import assert_same_rows, append_rows, load, run_duckdb_query

# Sorting these names lexicographically would put the later batch first.
EARLIER = "23_02_2025-01_03_2025"
LATER = "02_03_2025-08_03_2025"


def test_batches_are_trained_once_regardless_of_completion_order(
    spark, tiny_dir, data_dir, output_dir, monkeypatch
):
    lines = load(tiny_dir, CSV_LINES).filter(
        pc.field("batch_name").isin([EARLIER, LATER])
    )
    is_late = (pc.field("batch_name") == EARLIER) & (
        pc.field("file_name") == "terminals.csv"
    )
    append_rows(data_dir, CSV_LINES, lines.filter(~is_late))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(landed, "add_batches", lambda *_, **__: 1 / 0)
        landed.train_landed_batches(spark, data_dir, output_dir)
    append_rows(data_dir, CSV_LINES, lines.filter(is_late))
    scored_df = landed.train_landed_batches(spark, data_dir, output_dir)

    valid_rows_sql = f"FROM ({load_sql('process_landed_batches')}) WHERE COLUMNS(*) IS NOT NULL AND tx_fraud IN (0, 1)"
    assert_same_rows(
        scored_df.select("batch_name", *FEATURE_COLUMNS),
        run_duckdb_query(data_dir, valid_rows_sql),
    )
    assert dict(scored_df.select("batch_name", "is_current").collect()) == {
        EARLIER: False,
        LATER: True,
    }
    exported_df = CsvExport(spark, f"{output_dir}/validation_predictions").read()
    assert (
        exported_df.count()
        == scored_df.filter("is_current and split_name = 'valid'").count()
    )
    served_df = score_landed_batches(
        spark, data_dir, output_dir, output_dir, batch_name=LATER
    ).filter("tx_fraud in (0, 1)")
    assert_same_rows(
        *(
            df.select("probability").dropna()
            for df in (served_df, scored_df.filter("is_current"))
        )
    )

    monkeypatch.delattr(landed, "train_forest")
    assert_same_rows(
        landed.train_landed_batches(spark, data_dir, output_dir), scored_df
    )
    assert [release.run_name for release in Registry(spark, output_dir).releases()] == [
        f"fraud_forest {LATER}"
    ]


def test_scoring_one_week_of_stored_features_matches_direct_scoring(
    spark, tiny_dir, output_dir
):
    week_start = build_features(spark, tiny_dir, output_dir).first().batch_start
    scored_df = score_landed_batches(
        spark,
        tiny_dir,
        feature_table=f"{output_dir}/features",
        batch_name=str(week_start),
    )
    expected_df = score_transactions(spark, tiny_dir, batch=week_start)
    assert_same_rows(
        *(
            df.select("transaction_id", "probability").dropna()
            for df in (scored_df, expected_df)
        )
    )
