"""Tests for scoring, using a hand-built model with known predictions. All payloads are synthetic."""

import json
import math
from datetime import datetime

import pytest

from swipewatch.functions.payloads import RECORD_KEYS
from swipewatch.ml import forest
from swipewatch.ml.registry import NoModelError, Registry
from swipewatch.plain_sql import load_sql
from swipewatch.plans.evaluation.releases import (
    model_decay_by_batch,
    release_disagreements,
)
from swipewatch.plans.scoring.explanations import permutation_importance
from swipewatch.plans.scoring.requests import answer_scoring_requests, validate_records
from swipewatch.plans.scoring.transactions import (
    replay_with_live_model,
    score_transactions,
)
from swipewatch.sources.stored_table import StoredTable
from swipewatch.sources.tables import (
    CUSTOMERS,
    FOREST_NODES,
    MODEL_RELEASES,
    REQUESTS,
    TERMINALS,
    TRANSACTIONS,
)
from swipewatch.streaming.scoring import stream_fraud_alerts, stream_scoring
from tests.support import (
    assert_matches_sql,
    copy_tables,
    append_rows,
    first_row,
    run_duckdb_query,
    sorted_tuples,
)


def publish_amount_rule(data_dir, model_id, threshold):
    """Publish a single-tree forest that predicts fraud when the amount exceeds ``threshold``."""
    leaf = {
        "model_id": model_id,
        "tree_no": 0,
        "split_slot": -1,
        "split_threshold": 0,
        "left_node": -1,
        "right_node": -1,
    }
    split = {
        "split_slot": 30,
        "split_threshold": threshold,
        "left_node": 1,
        "right_node": 2,
    }
    nodes = [
        {**leaf, **split, "node_no": 0, "genuine_count": 1, "fraud_count": 1},
        {**leaf, "node_no": 1, "genuine_count": 1, "fraud_count": 0},
        {**leaf, "node_no": 2, "genuine_count": 0, "fraud_count": 1},
    ]
    append_rows(data_dir, FOREST_NODES, nodes)
    append_rows(
        data_dir,
        MODEL_RELEASES,
        [
            {
                "model_id": model_id,
                "published_at": datetime(2025, 1, model_id),
                "run_name": "test",
            }
        ],
    )


def record(amount, **changes):
    return {**dict.fromkeys(RECORD_KEYS, 1), "TX_AMOUNT": amount, **changes}


def append_requests(data_dir, requests, first_id=0):
    rows = [
        {
            "request_id": request_id,
            "endpoint": endpoint,
            "payload": body if isinstance(body, str) else json.dumps(body),
        }
        for request_id, (endpoint, body) in enumerate(requests, first_id)
    ]
    append_rows(data_dir, REQUESTS, rows)


def test_requests_return_predictions_or_rejection_reasons(spark, data_dir, output_dir):
    publish_amount_rule(data_dir, 1, 220)
    shape_error = "the payload does not have the shape of its endpoint"
    cases = [
        ("/predict", record(220), "ok", '{"isfraud":0}', None),
        (
            "/predict",
            record("220.5", hour=23.0, day_of_week=0),
            "ok",
            '{"isfraud":1}',
            None,
        ),
        (
            "/predict_batch",
            {"transactions": [record(40), record(400)]},
            "ok",
            '{"isfraud":[0.0,1.0]}',
            None,
        ),
        (
            "/predict_batch",
            {"transactions": []},
            "unscorable",
            None,
            "the list is empty",
        ),
        (
            "/predict_batch",
            {"transactions": [record(1), record(1, hour=24)]},
            "unscorable",
            None,
            "record 1: range hour",
        ),
        (
            "/predict_batch",
            {"transactions": [record(1, hour=24), record("x")]},
            "invalid",
            None,
            "record 1: type TX_AMOUNT",
        ),
        (
            "/predict",
            record(1, day_of_week=8, hour=0.5),
            "invalid",
            None,
            "record 0: range day_of_week",
        ),
        ("/predict_batch", record(1), "invalid", None, shape_error),
    ]
    append_requests(data_dir, [case[:2] for case in cases])
    answer_scoring_requests(spark, data_dir, output_dir)
    assert sorted_tuples(StoredTable(spark, f"{output_dir}/answers").read()) == [
        (request_id, *case[2:]) for request_id, case in enumerate(cases)
    ]


def test_payloads_are_parsed_as_strict_json(spark, data_dir):
    json_prefix = json.dumps(record(1))[:-1]
    cases = {
        f' \n{json_prefix}, "TX_AMOUNT": 2}}\t': ("ok", 2.0),
        f'{json_prefix}, "\\u0054X_AMOUNT": 3E0}}': ("ok", 3.0),
        f'{json_prefix}, "TX_AMOUNT": null}}': ("missing", None),
        f'{json_prefix}, "TX_AMOUNT": {"9" * 5000}}}': ("type", None),
        f'{json_prefix}, "TX_AMOUNT": true}}': ("type", None),
        f'{json_prefix}, "TX_AMOUNT": "1\\n"}}': ("type", None),
        f'{json_prefix}, "other": NaN}}': ("payload", None),
        f"{json_prefix},}}": ("payload", None),
        f"{json_prefix}}}{{}}": ("payload", None),
        "[" * 200_000: ("payload", None),
    }
    append_requests(data_dir, [("/predict", payload) for payload in cases])
    results = sorted_tuples(
        validate_records(spark, data_dir).select("request_id", "verdict", "tx_amount")
    )
    assert [row[1:] for row in results] == list(cases.values())


def test_large_batch_response_preserves_record_order(spark, data_dir):
    publish_amount_rule(data_dir, 1, 220)
    amounts = [i * 37 % 400 for i in range(25_000)]
    append_requests(
        data_dir, [("/predict_batch", {"transactions": list(map(record, amounts))})]
    )
    response = json.loads(answer_scoring_requests(spark, data_dir).first().response)
    assert response == {"isfraud": [float(amount > 220) for amount in amounts]}


def test_unscorable_transactions_are_quarantined_with_reason(
    spark, awkward_dir, output_dir
):
    score_transactions(spark, awkward_dir, output_dir)
    unscorable_df = StoredTable(spark, f"{output_dir}/predictions").read(["unscorable"])
    reasons = dict(unscorable_df.select("transaction_id", "reason").collect())
    for row in run_duckdb_query(
        awkward_dir, f"FROM ({load_sql('model_inputs')}) WHERE NOT is_scorable"
    ).to_pylist():
        invalid_value = row[reasons.pop(row["transaction_id"]).split()[0]]
        assert invalid_value is None or not math.isfinite(invalid_value)
    assert not reasons


@pytest.mark.parametrize(
    "job",
    [score_transactions, answer_scoring_requests, stream_scoring, stream_fraud_alerts],
)
def test_scoring_fails_without_a_model(spark, tiny_dir, data_dir, job):
    append_rows(data_dir, MODEL_RELEASES, [])
    with pytest.raises(NoModelError):
        job(spark, tiny_dir, registry_dir=data_dir)


def test_model_comparisons_return_no_results_with_too_few_releases(
    spark, tiny_dir, data_dir
):
    replayed_df = replay_with_live_model(spark, tiny_dir, data_dir)
    assert sorted_tuples(replayed_df.drop("transaction_id").distinct()) == [
        (None, None, None)
    ]
    assert model_decay_by_batch(spark, tiny_dir, data_dir).isEmpty()
    publish_amount_rule(data_dir, 1, 220)
    assert release_disagreements(spark, tiny_dir, data_dir).isEmpty()


def test_rejects_forest_too_large_to_broadcast(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(forest, "MAX_FOREST_NODES", 100)
    with pytest.raises(ValueError, match="nodes"):
        Registry(spark, tiny_dir).current_forest()


def test_permutation_importance_is_nonzero_only_for_used_feature(
    spark, sample_dir, data_dir
):
    publish_amount_rule(data_dir, 1, 100)
    importances = {
        row.input_name: row
        for row in permutation_importance(spark, sample_dir, data_dir).collect()
    }
    row_count, alert_rate, fraud_rate, error_rate = first_row(
        sample_dir,
        f"""SELECT count(*), avg(alert), avg(tx_fraud), avg(abs(alert - tx_fraud))
            FROM (SELECT *, (tx_amount > 100)::INT AS alert FROM ({load_sql("model_inputs")}) WHERE is_usable)""",
    )
    amount_row = importances.pop("tx_amount")
    assert (amount_row.row_count, amount_row.base_brier) == (
        row_count,
        pytest.approx(error_rate),
    )
    assert amount_row.shuffled_brier == pytest.approx(
        alert_rate * (1 - fraud_rate) + fraud_rate * (1 - alert_rate),
        abs=0.5 / math.sqrt(row_count),
    )
    assert amount_row.importance > 0
    assert [row.importance for row in importances.values()] == [0] * 9


def test_stream_loads_new_model_on_restart(spark, data_dir, output_dir):
    publish_amount_rule(data_dir, 1, 220)
    append_requests(data_dir, [("/predict", record(100)), ("/predict", "{")])
    stream_scoring(spark, data_dir, output_dir)
    publish_amount_rule(data_dir, 2, 50)
    append_requests(
        data_dir,
        [
            ("/predict", record(100)),
            ("/predict", "{"),
            ("/predict_batch", {"transactions": [None, record(100)]}),
        ],
    )
    scored_df = stream_scoring(spark, data_dir, output_dir).select(
        "request_id", "record_no", "model_id", "prediction"
    )
    assert sorted_tuples(scored_df) == [(0, 0, 1, 0.0), (2, 0, 2, None), (2, 1, 2, 1.0)]
    quarantined_df = spark.read.parquet(f"{output_dir}/records").filter(
        "accepted = 'false'"
    )
    assert sorted_tuples(quarantined_df.select("request_id", "verdict")) == [
        (1, "payload"),
        (2, "record"),
    ]


@pytest.mark.parametrize("job", [model_decay_by_batch, replay_with_live_model])
def test_releases_are_loaded_in_chunks(spark, tiny_dir, data_dir, monkeypatch, job):
    copy_tables(tiny_dir, data_dir, TRANSACTIONS, CUSTOMERS, TERMINALS)
    for model_id in range(1, 13):
        publish_amount_rule(data_dir, model_id, 10 * model_id)
    unload_calls = []
    original_unload = forest.Forest.unload
    monkeypatch.setattr(forest, "MAX_FOREST_NODES", 15)
    monkeypatch.setattr(
        forest.Forest,
        "unload",
        lambda model: unload_calls.append(original_unload(model)),
    )
    assert_matches_sql(job(spark, data_dir), data_dir, job.__name__)
    assert len(unload_calls) == 10


def test_deeply_nested_extra_field_is_syntax_checked_but_ignored(spark, data_dir):
    json_prefix = json.dumps(record(40))[:-1]
    depth = 20_000
    notes = [
        "[" * depth + inner + "]" * n_closed
        for inner, n_closed in (('"]"', depth), ("1,", depth), ("1", depth - 1))
    ]
    append_requests(
        data_dir, [("/predict", f'{json_prefix}, "note": {note}}}') for note in notes]
    )
    results_df = validate_records(spark, data_dir).select("request_id", "verdict")
    assert sorted_tuples(results_df) == [(0, "ok"), (1, "payload"), (2, "payload")]
