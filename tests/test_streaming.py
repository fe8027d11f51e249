"""Streams give the batch result however their input is cut, interleaved, stopped and replayed."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.compute as pc
import pytest
from pyspark.errors import StreamingQueryException

from swipewatch.ml.registry import Registry
from swipewatch.plain_sql import load_sql
from swipewatch.sources import tables
from swipewatch.sources.stored_table import StoredTable
from swipewatch.streaming import cards, ingest, matching, scoring
from swipewatch.streaming.feeds import TRIGGER_BYTES_SETTING
from swipewatch.streaming.retraining import incremental_retrain
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    copy_tables,
    append_rows,
    load,
    run_duckdb_query,
    settings,
    shuffled,
    sorted_tuples,
)

FEEDS = (tables.TRANSACTIONS, tables.REPORTS, tables.REQUESTS, tables.RUN_SCORES)
STATIC_TABLES = (
    tables.CUSTOMERS,
    tables.TERMINALS,
    tables.MODEL_RELEASES,
    tables.FOREST_NODES,
)


@pytest.fixture(autouse=True)
def one_file_per_micro_batch(spark):
    with settings(
        spark, {TRIGGER_BYTES_SETTING: "1", "spark.sql.shuffle.partitions": "2"}
    ):
        yield


def delete_last_commit(output_dir):
    """Leave the checkpoint as a crash would have, just after the last micro-batch was written."""
    last = max(
        Path(output_dir).glob("checkpoints/*/commits/[0-9]*"),
        key=lambda path: int(path.name),
    )
    for path in (last, *last.parent.glob(f".{last.name}.crc")):
        path.unlink()


@pytest.mark.parametrize(
    "job",
    [
        ingest.stream_ingest_transactions,
        ingest.stream_tumbling_batches,
        scoring.stream_scoring,
        scoring.stream_fraud_alerts,
        cards.stream_customer_state,
        cards.stream_velocity_alerts,
        cards.stream_card_bursts,
        matching.stream_compromise_matches,
        matching.stream_model_monitor,
    ],
)
def test_cuts_restarts_and_a_replay_do_not_change_the_result(
    spark, awkward_dir, data_dir, output_dir, job
):
    def deliver_third(number):
        for feed in FEEDS:
            rows = load(awkward_dir, feed)
            append_rows(
                data_dir, feed, rows.take(list(range(number, rows.num_rows, 3)))
            )

    copy_tables(awkward_dir, data_dir, *STATIC_TABLES)
    deliver_third(0)
    deliver_third(1)
    job(spark, data_dir, output_dir)
    delete_last_commit(output_dir)
    deliver_third(2)
    assert_matches_sql(job(spark, data_dir, output_dir), awkward_dir, job.__name__)


def append_payments(data_dir, payments):
    """Deliver payments given as a card and seconds from the midnight between two batches."""
    rows = [
        {
            "transaction_id": card * 10**6 + seconds,
            "customer_id": card,
            "tx_datetime": datetime(2025, 1, 5) + timedelta(seconds=seconds),
        }
        for card, seconds in payments
    ]
    append_rows(data_dir, tables.TRANSACTIONS, rows)


def test_a_late_payment_joins_two_bursts_across_batches(spark, data_dir, output_dir):
    append_payments(
        data_dir,
        [(1, seconds) for seconds in [*range(-3000, 0, 300), 300, 450, 600, 901]],
    )
    assert sorted_tuples(
        cards.stream_card_bursts(spark, data_dir, output_dir).select("transactions")
    ) == [(3,), (10,)]
    append_payments(data_dir, [(1, 0)])
    assert sorted_tuples(
        cards.stream_card_bursts(spark, data_dir, output_dir).select("transactions")
    ) == [(14,)]


def test_single_late_payments_update_only_the_bursts_around_them(
    spark, data_dir, output_dir
):
    chance = random.Random(4)
    times = {card: chance.sample(range(-6000, 6000, 100), 42) for card in range(1, 150)}
    append_payments(
        data_dir,
        [(card, seconds) for card, own in times.items() for seconds in own[2:]],
    )
    cards.stream_card_bursts(spark, data_dir, output_dir)
    for late in range(2):
        append_payments(data_dir, [(card, own[late]) for card, own in times.items()])
    assert_matches_sql(
        cards.stream_card_bursts(spark, data_dir, output_dir),
        data_dir,
        "stream_card_bursts",
    )


def test_a_payment_is_not_shuffled_once_for_each_of_its_windows(
    spark, data_dir, output_dir
):
    append_rows(data_dir, tables.CUSTOMERS, [])
    append_payments(data_dir, [(card, 3600 * card) for card in range(480)])
    with shuffled(spark) as written:
        cards.stream_velocity_alerts(spark, data_dir, output_dir)
    # Each is also shuffled once to drop its copies.
    assert 480 < written["rows"] < 2.5 * 480


def test_velocity_windows_hold_at_their_edges_and_with_odd_amounts(
    spark, data_dir, output_dir
):
    days = datetime(1969, 12, 30), datetime(2025, 3, 7), datetime(2025, 10, 31)
    edges = [day + timedelta(hours=hours) for day in days for hours in range(0, 120, 6)]
    times = [
        edge + timedelta(microseconds=shift) for edge in edges for shift in (-1, 0, 1)
    ]
    amounts = [None, float("nan"), float("inf"), -2.5, 0.0, 7.25, 100.0]
    rows = [
        {
            "transaction_id": n,
            "customer_id": n % 2,
            "tx_datetime": time,
            "tx_amount": amounts[n % 7] if n % 2 else None,
        }
        for n, time in enumerate(times)
    ]
    append_rows(data_dir, tables.CUSTOMERS, [])
    append_rows(data_dir, tables.TRANSACTIONS, rows + rows[::5])
    alerts = cards.stream_velocity_alerts(spark, data_dir, output_dir)
    assert alerts.count() > 100
    assert_matches_sql(alerts, data_dir, "stream_velocity_alerts")


def test_a_later_payment_does_not_repeat_the_alerts_beside_its_windows(
    spark, data_dir, output_dir
):
    start = datetime(2025, 1, 5, 20)
    payments = [
        (card, time) for card in (1, None) for time in (start, None) for _ in range(5)
    ]
    payments += [(card, start + timedelta(days=1)) for card in (1, None)]
    rows = [
        {"transaction_id": n, "customer_id": card, "tx_datetime": time}
        for n, (card, time) in enumerate(payments)
    ]
    append_rows(data_dir, tables.CUSTOMERS, [])
    append_rows(data_dir, tables.TRANSACTIONS, rows[:-2])
    append_rows(data_dir, tables.TRANSACTIONS, rows[-2:])
    windows = [datetime(2025, 1, 5, hour) for hour in (0, 6, 12, 18)]
    expected = [(card, window, 5, 0.0) for card in (None, 1) for window in windows]
    assert (
        sorted_tuples(cards.stream_velocity_alerts(spark, data_dir, output_dir))
        == expected
    )


def append_scores_and_labels(data_dir, scores, labels):
    """Deliver one day's scores as run, transaction and score, and labels as transaction and ``tx_fraud``."""
    day = datetime(2025, 1, 5)
    logged = [
        {"run_id": run, "transaction_id": tx, "fraud_score": p, "scored_at": day}
        for run, tx, p in scores
    ]
    append_rows(data_dir, tables.RUN_SCORES, logged)
    append_rows(
        data_dir,
        tables.TRANSACTIONS,
        [{"transaction_id": tx, "tx_fraud": label} for tx, label in labels],
    )


def test_the_monitor_matches_odd_rows_in_either_order_with_only_keys_in_state(
    spark, as_if_large, data_dir, output_dir
):
    lowest, highest = -(2**63), 2**63 - 1
    early = [
        (1, highest, 0.9),
        (1, highest, 0.9),
        (1, 5, 0.2),
        (1, None, 0.9),
        (1, 6, float("nan")),
        (1, 7, 0.9),
    ]
    append_scores_and_labels(
        data_dir, early, [(lowest, 0), (5, 1), (None, 1), (8, None)]
    )
    append_scores_and_labels(data_dir, [], [])
    late = [
        (1, lowest, 0.9),
        (1, 5, 0.2),
        (1, 8, 0.1),
        (None, lowest, 0.1),
        (None, 5, None),
    ]
    append_scores_and_labels(data_dir, late, [(highest, 1), (5, 1), (6, 1), (7, 2)])
    counts = matching.stream_model_monitor(spark, data_dir, output_dir).drop(
        "score_date"
    )
    assert sorted_tuples(counts) == [
        (None, 2, 1, 0, 0, 0, 0, 0, 1),
        (1, 7, 1, 4, 3, 1, 1, 1, 0),
    ]
    operators = spark.read.format("state-metadata").load(
        f"{output_dir}/checkpoints/monitor"
    )
    assert [row.operatorName for row in operators.collect()] == ["dedupe", "dedupe"]


@pytest.mark.parametrize("table", ["monitor", "monitor_scores"])
def test_the_monitor_counts_once_after_a_stop_between_its_writes(
    spark, data_dir, output_dir, monkeypatch, table
):
    commit = StoredTable._commit

    def fail_once_filled(self, schema, folders, *rest):
        if folders and self._path == f"{output_dir}/{table}":
            raise OSError("stopped")
        commit(self, schema, folders, *rest)

    append_scores_and_labels(data_dir, [(1, 1, 0.9), (1, 2, 0.9)], [(1, 1)])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(StoredTable, "_commit", fail_once_filled)
        matching.stream_model_monitor(spark, data_dir, output_dir)
    append_scores_and_labels(data_dir, [], [(2, 0)])
    counts = matching.stream_model_monitor(spark, data_dir, output_dir)
    assert sorted_tuples(counts.select("scores", "pending", "tp", "fp")) == [
        (2, 0, 1, 1)
    ]


def test_late_rows_refit_their_batch_but_the_latest_batch_stays_published(
    spark, tiny_dir, data_dir, output_dir
):
    copy_tables(tiny_dir, data_dir, tables.CUSTOMERS, tables.TERMINALS)
    time = pc.field("tx_datetime")
    two_weeks = load(tiny_dir, tables.TRANSACTIONS).filter(
        time >= datetime(2025, 1, 19)
    )
    append_rows(
        data_dir, tables.TRANSACTIONS, two_weeks.filter(time >= datetime(2025, 1, 22))
    )
    incremental_retrain(spark, data_dir, output_dir)
    append_rows(data_dir, tables.TRANSACTIONS, two_weeks)
    incremental_retrain(spark, data_dir, output_dir)
    delete_last_commit(output_dir)
    summary = incremental_retrain(spark, data_dir, output_dir)

    expected = f"""
        SELECT batch_start, count(*) AS usable_rows, sum(tx_fraud)::BIGINT AS frauds,
               batch_start = '2025-01-26' AS is_current
        FROM ({load_sql("model_inputs")}) WHERE is_usable GROUP BY batch_start"""
    assert_same_rows(
        summary.select("batch_start", "usable_rows", "frauds", "is_current"),
        run_duckdb_query(data_dir, expected),
    )
    assert all(
        0 <= row.train_area <= 1 and 0 <= row.valid_area <= 1
        for row in summary.collect()
    )
    registry = Registry(spark, output_dir)
    assert [registry.has_model(run_id) for run_id in registry.run_ids()] == [True] * 3
    assert [release.run_name for release in registry.releases()] == [
        f"fraud_forest {date(2025, 1, 26)}"
    ]


def test_a_stream_leaves_the_session_settings_as_they_were(spark, tiny_dir):
    before = spark.conf.getAll
    ingest.stream_tumbling_batches(spark, tiny_dir)
    assert spark.conf.getAll == before
