"""Tests for random forest training parallelism and scoring."""

import threading
import time

from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col, sin

from swipewatch.ml import fitting
from swipewatch.ml.inputs import NUMERIC_INPUTS
from swipewatch.sources.tables import (
    CUSTOMERS,
    PROFILE_NUMERIC_COLUMNS,
    TERMINALS,
    TRANSACTIONS,
)
from tests.support import executed_plan


def test_only_small_fits_run_in_parallel(spark):
    assert (
        fitting.max_parallel_fits(spark, 0)
        >= fitting.max_parallel_fits(spark, 10_000)
        > 1
    )
    assert fitting.max_parallel_fits(spark, 10**10) == 1


def test_scoring_matches_model_transform_with_fewer_udf_calls(spark):
    df = spark.range(200).selectExpr(
        "id as transaction_id", "int(id % 24) as hour", "int(id % 7 + 1) as day_of_week"
    )
    df = df.withColumns(
        {
            name: sin(col("transaction_id") * n)
            for n, name in enumerate(NUMERIC_INPUTS, 1)
        }
    )
    df = df.withColumn("tx_fraud", (col("tx_amount") > 0.5).cast("int"))
    model = fitting.fit_model(df, 200, fitting.fraud_forest(maxDepth=3))
    baseline_df = model.transform(df).select(
        "transaction_id", vector_to_array(col("probability"))
    )
    scored_df = fitting.with_class_probabilities(df, model, "shares").select(
        "transaction_id", "shares"
    )
    assert scored_df.collect() == baseline_df.collect()
    assert executed_plan(scored_df).count("UDF(") < executed_plan(baseline_df).count(
        "UDF("
    )
    assert "rawPrediction" in model.transform(df).columns
