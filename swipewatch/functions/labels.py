"""Column expressions for fraud labels, predictions and evaluation metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, try_divide

from swipewatch.functions import ColumnOrName, as_column
from swipewatch.functions.numbers import finite_or_null, holds

# Values of tx_fraud_scenario.
GENUINE = 0
LARGE_AMOUNT = 1
COMPROMISED_TERMINAL = 2
COMPROMISED_CUSTOMER = 3

# Amounts above AMOUNT_LIMIT are fraud by rule; probabilities above ALERT_THRESHOLD are predicted as fraud.
AMOUNT_LIMIT = 220.0
ALERT_THRESHOLD = 0.5

CONFUSION_CELLS = ("tp", "fp", "fn", "tn")


def is_fraud() -> Column:
    """Return true where ``tx_fraud`` is 1; never null."""
    return col("tx_fraud").eqNullSafe(1)


def is_genuine() -> Column:
    """Return true where ``tx_fraud`` is 0; never null."""
    return col("tx_fraud").eqNullSafe(0)


def is_labelled() -> Column:
    """Return true where ``tx_fraud`` is 0 or 1; any other value means unlabelled."""
    return is_fraud() | is_genuine()


def is_large(amount: ColumnOrName = "tx_amount", limit: float = AMOUNT_LIMIT) -> Column:
    """Apply the large-amount rule: true if the amount is finite and strictly above ``limit``; never null."""
    return holds(finite_or_null(amount) > limit)


def is_alert(probability: ColumnOrName = "probability") -> Column:
    """Return true where the probability exceeds ``ALERT_THRESHOLD``; null if the probability is null."""
    return as_column(probability) > ALERT_THRESHOLD


def prediction(probability: ColumnOrName = "probability") -> Column:
    """Build the ``prediction`` column: 1.0 for an alert, otherwise 0.0; null if the probability is null."""
    return is_alert(probability).cast("double").alias("prediction")


def squared_error(probability: ColumnOrName = "probability") -> Column:
    """Return the per-row squared error, whose mean is the Brier score."""
    return F.pow(as_column(probability) - col("tx_fraud"), 2)


def confusion_counts(alert: Column) -> list[Column]:
    """Return the confusion matrix aggregates ``tp``, ``fp``, ``fn`` and ``tn`` for ``alert`` against ``tx_fraud``."""
    conditions = (
        alert & is_fraud(),
        alert & is_genuine(),
        ~alert & is_fraud(),
        ~alert & is_genuine(),
    )
    return [
        count_if(condition).alias(name)
        for name, condition in zip(CONFUSION_CELLS, conditions, strict=True)
    ]


def hard_pr_area() -> Column:
    """Compute ``area_under_pr`` for binary predictions from the ``confusion_counts`` columns.

    The precision-recall curve has a single interior point, so the area has a closed form. The result matches
    ``BinaryClassificationEvaluator``, but can be computed for any number of groups in one aggregation.
    """
    tp, fp, fn, tn = map(col, CONFUSION_CELLS)
    precision = try_divide(tp, tp + fp)
    recall = try_divide(tp, tp + fn)
    fraud_rate = try_divide(tp + fn, tp + fp + fn + tn)
    area = recall * precision + (1 - recall) * (precision + fraud_rate) / 2
    return coalesce(area, fraud_rate).alias("area_under_pr")
