"""Unit tests for column expressions."""

import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql.functions import col, lit

from swipewatch.functions import csv_fields, dates
from swipewatch.functions.draws import KeyedRandom
from swipewatch.functions.labels import (
    confusion_counts,
    hard_pr_area,
    is_alert,
    is_large,
)
from swipewatch.functions.numbers import round_to_cents
from swipewatch.sources.tables import literal_table


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, data_type, values):
        df = literal_table(spark, list(zip(values)), f"value {data_type}")
        return df.select(expression(col("value"))).toArrow().column(0).to_pylist()

    return evaluate_expression


def test_round_to_cents_rounds_doubles_half_to_even(evaluate):
    assert evaluate(round_to_cents, "double", [0.125, 1.015, 2.675]) == [
        0.12,
        1.01,
        2.68,
    ]


def test_is_large_requires_finite_amount_above_threshold(evaluate):
    assert evaluate(is_large, "double", [220.0, 220.01, math.nan, math.inf, None]) == [
        False,
        True,
        False,
        False,
        False,
    ]


def test_batch_start_is_sunday_before_and_after_origin_date(evaluate):
    timestamps = [
        datetime(2018, 6, 17),
        datetime(2018, 6, 23, 23, 59, 59),
        datetime(1969, 12, 31),
        datetime(2020, 2, 29),
    ]
    expected = [
        date(2018, 6, 17),
        date(2018, 6, 17),
        date(1969, 12, 28),
        date(2020, 2, 23),
    ]
    assert evaluate(dates.batch_start, "timestamp_ntz", timestamps) == expected


def test_timestamp_in_session_time_zone_dst_gap_is_not_shifted(evaluate):
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 0, 250_000)
    assert evaluate(dates.hour_start, "timestamp_ntz", [dst_gap_time]) == [
        datetime(2025, 3, 9, 2)
    ]
    assert evaluate(dates.micros_of_day, "timestamp_ntz", [dst_gap_time]) == [
        9_000_250_000
    ]


def test_epoch_micros_is_negative_before_1970(evaluate):
    assert evaluate(
        dates.epoch_micros,
        "timestamp_ntz",
        [datetime(1969, 12, 31, 23, 59, 59, 999_999)],
    ) == [-1]


def test_in_batch_rejects_non_sunday_start_date():
    with pytest.raises(ValueError, match="Sunday"):
        dates.in_batch(date(2025, 3, 3))


def test_parses_start_date_from_batch_name(evaluate):
    batch_names = [
        "17_06_2018-23_06_2018",
        "31_02_2018-",
        "7_6_2018-23_06_2018",
        "2018-06-17",
        "",
    ]
    assert evaluate(dates.first_day_of, "string", batch_names) == [
        date(2018, 6, 17),
        None,
        None,
        None,
        None,
    ]


def test_split_fields_respects_quotes_and_preserves_whitespace(evaluate):
    cases = {
        "": [""],
        "a, b,": ["a", " b", ""],
        '"a,b","",c': ["a,b", "", "c"],
        'a,"b': None,
        '"a"b,c': ['"a"b', "c"],
    }
    assert evaluate(csv_fields.split_fields, "string", cases) == list(cases.values())


def test_long_id_list_is_parsed_without_truncation(evaluate):
    ids = list(range(100_000))
    parsed = evaluate(
        lambda line: csv_fields.read_id_list(csv_fields.split_fields(line)[1]),
        "string",
        [f'1,"{ids}",2'],
    )
    assert parsed == [ids]


@pytest.mark.parametrize(
    ("kind", "readable", "unreadable"),
    [
        (
            "bigint",
            {"3": 3, "3.0": 3, "-007": -7, str(2**63 - 1): 2**63 - 1},
            ["3.00", "+3", " 3", "3\n", str(2**63), "٣"],
        ),
        (
            "double",
            {"0": 0.0, "-1.5e2": -150.0},
            ["NaN", "Infinity", "1e999", ".5", "5.", "05", "1d", "0x1"],
        ),
        (
            "timestamp_ntz",
            {"2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59)},
            ["2025-02-29 00:00:00", "2025-01-01 24:00:00"],
        ),
        (
            "array<bigint>",
            {"[]": [], "[4, 17]": [4, 17]},
            ["[4,17]", "[4, ]", "4", f"[{2**63}]"],
        ),
    ],
)
def test_fields_are_parsed_strictly(evaluate, kind, readable, unreadable):
    parsed = evaluate(
        csv_fields.FIELD_PARSERS[kind], "string", [*readable, *unreadable]
    )
    assert parsed == [*readable.values(), *[None] * len(unreadable)]


@pytest.mark.parametrize(
    "counts",
    [
        (3, 1, 2, 14),
        (0, 0, 5, 15),
        (0, 2, 5, 13),
        (0, 2, 0, 18),
        (5, 0, 0, 15),
        (5, 15, 0, 0),
    ],
)
def test_closed_form_pr_auc_matches_spark_evaluator(spark, counts):
    confusion_cells = [(1, 1.0), (0, 1.0), (1, 0.0), (0, 0.0)]
    rows = [
        cell
        for cell, count in zip(confusion_cells, counts, strict=True)
        for _ in range(count)
    ]
    predictions_df = literal_table(spark, rows, "tx_fraud int, probability double")
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="tx_fraud", metricName="areaUnderPR"
    )
    (pr_auc,) = (
        predictions_df.agg(*confusion_counts(is_alert())).select(hard_pr_area()).first()
    )
    assert pr_auc == pytest.approx(evaluator.evaluate(predictions_df))


def test_keyed_random_samples_match_distributions_and_are_uncorrelated(spark):
    rng = KeyedRandom(1, "id")
    columns = (
        rng.uniform("a", 2, 4),
        rng.uniform("b"),
        KeyedRandom(2, "id").uniform("a"),
        rng.normal("c", 10, 3),
        rng.poisson("d", lit(3.5)),
    )
    samples = np.array(spark.range(100_000).select(*columns).toArrow().columns, float)
    assert samples.mean(axis=1) == pytest.approx([3, 0.5, 0.5, 10, 3.5], rel=0.01)
    assert samples.var(axis=1) == pytest.approx(
        [1 / 3, 1 / 12, 1 / 12, 9, 3.5], rel=0.02
    )
    assert np.abs(np.corrcoef(samples) - np.eye(len(columns))).max() < 0.015
