"""Streaming model scoring. The current model is loaded at startup; a newer one takes effect on restart."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from swipewatch.functions.labels import is_alert, is_large, prediction
from swipewatch.jobs import job
from swipewatch.ml.forest import Forest
from swipewatch.ml.inputs import with_inputs
from swipewatch.ml.registry import Registry
from swipewatch.plans.scoring.requests import (
    check_records,
    is_accepted,
    is_scoring_request,
)
from swipewatch.sources.storage import cached, work_folder
from swipewatch.sources.tables import CUSTOMERS, REQUESTS, TERMINALS, TRANSACTIONS
from swipewatch.streaming.feeds import (
    append_to_table,
    read_raw_stream,
    deduplicate_stream,
    for_each_micro_batch,
)
from swipewatch.streaming.history import FeedHistory

_ALERT_SCHEMA = (
    "transaction_id bigint, customer_id bigint, tx_datetime timestamp_ntz, tx_amount double, probability double, "
    "reason string"
)


@job
def stream_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Score the records in JSON requests, rejecting invalid records individually.

    Scored records go to ``records/accepted=true``. Rejected records and malformed payloads are quarantined in
    ``records/accepted=false``, with their ``verdict`` and ``bad_field``.
    """
    forest = Registry(spark, registry_dir or data_dir).current_forest()
    requests = read_raw_stream(spark, REQUESTS, data_dir, "endpoint", "payload").filter(
        is_scoring_request()
    )
    scored = (
        check_records(deduplicate_stream(requests, REQUESTS.copy_key))
        .filter(isnotnull("record_no"))
        .withColumns(
            {
                "accepted": is_accepted(),
                "model_id": forest.id_column(),
                "probability": forest.probability(),
            }
        )
        .select(
            "request_id",
            "record_no",
            "accepted",
            "model_id",
            "probability",
            prediction(),
            "verdict",
            "bad_field",
        )
    )
    stored = append_to_table(
        scored, work_folder(spark, output_dir), "records", "accepted"
    )
    return stored.filter(col("record_no") >= 0).drop("verdict", "bad_field")


def find_alerts(inputs: DataFrame, forest: Forest) -> DataFrame:
    """Return flagged transactions with a ``reason``. The amount rule also applies to rows the model cannot score."""
    reason = (
        when(is_alert() & is_large(), "both")
        .when(is_alert(), "model")
        .when(is_large(), "amount")
    )
    passthrough_columns = ("transaction_id", "customer_id", "tx_datetime", "tx_amount")
    scored = inputs.select(
        *passthrough_columns, forest.probability().alias("probability")
    )
    return scored.withColumn("reason", reason).filter(isnotnull("reason"))


@job
def stream_fraud_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Write one row to ``alerts`` for each transaction flagged by the model, the large-amount rule or both.

    Alerts are deduplicated against those already stored, which is cheaper than deduplicating all transactions.
    """
    forest = Registry(spark, registry_dir or data_dir).current_forest()
    folder = work_folder(spark, output_dir)
    profiles = CUSTOMERS.read(spark, data_dir), TERMINALS.read(spark, data_dir)
    alerts = FeedHistory(spark, f"{folder}/alerts", "transaction_id", "tx_datetime")
    alerts.create(_ALERT_SCHEMA)

    def append_alerts(payments: DataFrame, epoch: int) -> None:
        with cached(find_alerts(with_inputs(payments, *profiles), forest)) as flagged:
            alerts.admit(flagged, epoch)

    payment_feed = read_raw_stream(
        spark,
        TRANSACTIONS,
        data_dir,
        "tx_datetime",
        "customer_id",
        "terminal_id",
        "tx_amount",
    )
    for_each_micro_batch(payment_feed, folder, "alerts", append_alerts)
    return alerts.read().drop("batch_start", "epoch")
