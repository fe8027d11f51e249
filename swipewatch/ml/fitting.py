"""Reproducible training of Spark ML classifiers on the encoded inputs."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.util import HasTrainingSummary
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unwrap_udt

from swipewatch.ml.inputs import encoder
from swipewatch.sources.storage import cached

# Lower this setting to train on more cores. Like a seed, it changes which bootstrap samples are drawn.
PARTITION_ROWS_SETTING = "spark.swipewatch.trainingPartitionRows"
DEFAULT_PARTITION_ROWS = 2_000_000

# Spark ML caches several hundred bytes of objects per row while fitting a forest.
_CACHED_ROWS_PER_CORE = 500_000


def fraud_forest(**overrides) -> RandomForestClassifier:
    """Build the production random forest (10 Gini trees, depth 15, 32 bins, seed 42), applying any ``overrides``."""
    defaults = {
        "numTrees": 10,
        "maxDepth": 15,
        "maxBins": 32,
        "impurity": "gini",
        "seed": 42,
    }
    return RandomForestClassifier(cacheNodeIds=True, **(defaults | overrides))


def max_parallel_fits(spark: SparkSession, row_count: int) -> int:
    """Return how many models to fit concurrently. Large fits saturate the cores and would evict each other's cached rows."""
    return max(
        _CACHED_ROWS_PER_CORE
        * spark.sparkContext.defaultParallelism
        // max(row_count, 1),
        1,
    )


@dataclass(frozen=True)
class TrainingSet:
    """Encoded training data that can be reused to fit multiple classifiers."""

    encoding: PipelineModel
    vectors: DataFrame

    def fit(self, classifier: Estimator) -> PipelineModel:
        """Fit the classifier and return it in a pipeline with the encoding stages, ready to score raw input columns."""
        model = classifier.fit(self.vectors)
        if isinstance(model, HasTrainingSummary):
            # The summary references the session, which would be shipped with every scoring task and is not always serializable.
            model._call_java(
                "setSummary", self.vectors.sparkSession._jvm.scala.Option.empty()
            )
        return PipelineModel([*self.encoding.stages, model])


@contextmanager
def training_set(
    rows: DataFrame,
    row_count: int,
    label: str = "tx_fraud",
    classes: int = 2,
    extra_inputs: Sequence[str] = (),
    weight: Column | None = None,
) -> Iterator[TrainingSet]:
    """Encode and cache training rows as ``features``, ``label`` and, if provided, ``weight``.

    Spark ML draws bootstrap samples by position within a partition. The rows are therefore partitioned and sorted
    by ``transaction_id``, with a partition count derived from ``row_count`` rather than cluster size, so that the
    same rows give the same model on any cluster and a lost partition is recomputed identically.
    """
    max_partition_rows = int(
        rows.sparkSession.conf.get(PARTITION_ROWS_SETTING, str(DEFAULT_PARTITION_ROWS))
    )
    num_partitions = max(
        math.ceil(math.sqrt(row_count) / 50),
        math.ceil(row_count / max_partition_rows),
        1,
    )
    partitioned_df = rows.repartition(
        num_partitions, "transaction_id"
    ).sortWithinPartitions("transaction_id")
    encoding = encoder(rows.sparkSession, extra_inputs)
    label_col = (
        col(label)
        .cast("double")
        .alias("label", metadata={"ml_attr": {"type": "nominal", "num_vals": classes}})
    )
    weight_cols = [] if weight is None else [weight.alias("weight")]
    # Drop the metadata so that one-hot slots are split as continuous features, which also works on a single row.
    features_col = col("features").alias("features", metadata={})
    with cached(
        encoding.transform(partitioned_df).select(features_col, label_col, *weight_cols)
    ) as vectors:
        yield TrainingSet(encoding, vectors)


def fit_model(
    rows: DataFrame, row_count: int, classifier: Estimator, **training_options
) -> PipelineModel | None:
    """Fit a classifier on about ``row_count`` rows, or return None if zero. Options are passed to ``training_set``."""
    if not row_count:
        return None
    with training_set(rows, row_count, **training_options) as training_data:
        return training_data.fit(classifier)


def with_class_probabilities(
    rows: DataFrame, model: PipelineModel | None, output_col: str
) -> DataFrame:
    """Add the predicted class probabilities as an array column. Return an empty DataFrame if ``model`` is None."""
    if model is None:
        return rows.filter(lit(False)).withColumn(
            output_col, lit(None).cast("array<double>")
        )
    # Every vector function deserializes its input again, so skip the raw prediction and unwrap the dense vector directly.
    scored_df = model.transform(rows, {model.stages[-1].rawPredictionCol: ""})
    return scored_df.select(
        *rows.columns, unwrap_udt("probability")["values"].alias(output_col)
    )


def with_probability(
    rows: DataFrame, model: PipelineModel | None, output_col: str = "probability"
) -> DataFrame:
    """Add the predicted probability of fraud."""
    return with_class_probabilities(rows, model, output_col).withColumn(
        output_col, col(output_col)[1]
    )
