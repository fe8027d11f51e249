"""Test forests truncated from a deeper model against forests fitted directly at the target depth."""

from pyspark.sql.functions import col, expr

from swipewatch.ml.fitting import TrainingSet, fit_model, fraud_forest, with_probability
from swipewatch.ml.inputs import NUMERIC_INPUTS
from swipewatch.plans.training import selection
from swipewatch.plans.training.selection import Trial, run_trials
from tests.support import sorted_tuples


def test_depths_share_one_fit_and_match_direct_fit(spark, monkeypatch):
    numeric_exprs = (
        f"pmod(xxhash64(id, '{name}'), 1000) / 10 as {name}" for name in NUMERIC_INPUTS
    )
    calendar_exprs = "int(id % 24) as hour", "int(id % 7 + 1) as day_of_week"
    df = spark.range(1_500).selectExpr(
        "id as transaction_id", *calendar_exprs, *numeric_exprs
    )
    df = df.withColumn(
        "tx_fraud", expr("int(tx_amount + pmod(xxhash64(transaction_id), 100) > 130)")
    )
    fitted_depths, original_fit = [], TrainingSet.fit

    def spy_fit(training_set, forest):
        fitted_depths.append(forest.getMaxDepth())
        return original_fit(training_set, forest)

    monkeypatch.setattr(TrainingSet, "fit", spy_fit)
    shallow, deep = run_trials([Trial(4, 32), Trial(7, 32)], df, 1_500, df)
    assert fitted_depths == [7]
    assert [trial.model.stages[-1].getMaxDepth() for trial in (shallow, deep)] == [4, 7]
    reference_model = fit_model(df, 1_500, fraud_forest(maxDepth=4))
    assert (
        shallow.model.stages[-1].totalNumNodes
        == reference_model.stages[-1].totalNumNodes
    )
    assert sorted_tuples(with_probability(df, shallow.model)) == sorted_tuples(
        with_probability(df, reference_model)
    )


def test_all_trials_are_scored_in_one_pass(spark, monkeypatch, capsys):
    numeric_exprs = (
        f"pmod(xxhash64(id, '{name}'), 1000) / 10 as {name}" for name in NUMERIC_INPUTS
    )
    df = spark.range(200).selectExpr(
        "id as transaction_id", "1 as hour", "1 as day_of_week", *numeric_exprs
    )
    df = df.withColumn(
        "tx_fraud", expr("int(tx_amount + pmod(xxhash64(transaction_id), 100) > 130)")
    )
    captured_dfs = []
    original_rank_quality = selection.rank_quality

    def spy_rank_quality(scores, keys):
        captured_dfs.append(scores)
        return original_rank_quality(scores, keys)

    monkeypatch.setattr(selection, "rank_quality", spy_rank_quality)
    trials = run_trials([Trial(2, 4), Trial(2, 32)], df, 200, df)
    (scores_df,) = captured_dfs
    scores_df.explain()
    assert capsys.readouterr().out.count("Range (") == 1
    for index, trial in enumerate(trials):
        expected_df = with_probability(df, trial.model).select(
            "tx_fraud", "probability"
        )
        assert sorted_tuples(
            scores_df.filter(col("trial") == index).select("tx_fraud", "fraud_score")
        ) == sorted_tuples(expected_df)
