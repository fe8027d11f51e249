"""Stream-stream joins in which either side may arrive first."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    sequence,
    unix_date,
    when,
)

from swipewatch.functions.dates import batch_start, date_of
from swipewatch.functions.entities import CUSTOMER, TERMINAL, explode_entities
from swipewatch.functions.labels import confusion_counts, is_alert, is_labelled
from swipewatch.functions.numbers import holds
from swipewatch.jobs import job
from swipewatch.operators import union_all
from swipewatch.operators.skew import (
    repartition_by_keys,
    fits_broadcast,
    salted_lookup_join,
    estimate_num_partitions,
)
from swipewatch.plans.evaluation.runs import is_valid_score
from swipewatch.plans.preparation.compromises import (
    REPORT_COLUMNS,
    WINDOW_DAYS,
    window_contains,
    window_days,
)
from swipewatch.sources.storage import work_folder
from swipewatch.sources.stored_table import StoredTable
from swipewatch.sources.tables import REPORTS, RUN_SCORES, TRANSACTIONS
from swipewatch.streaming.feeds import (
    read_deduplicated_stream,
    read_raw_stream,
    for_each_micro_batch,
    with_staging_table,
)
from swipewatch.streaming.history import (
    FeedHistory,
    arrived_in_epoch,
    overlapping_weeks,
)

_MATCH_SCHEMA = "transaction_id bigint, report_id bigint, matched_on string, known_at timestamp_ntz, retroactive boolean"
_RUN_DAY_KEY = ("run_id", "score_date")
_HASHED_ROWS_PER_TASK = 100_000


def _explode_entities(df: DataFrame) -> DataFrame:
    return df.select("*", explode_entities()).filter(isnotnull("entity_id"))


def _period(day: Column) -> Column:
    return floor(unix_date(day) / window_days())


def match_reports(payments: DataFrame, reports: DataFrame) -> DataFrame:
    """Return one row per payment and report that covers the payment's terminal, customer or both.

    The join key is the entity plus a time bucket one window long, so only rows that are close in time are compared.
    """
    start = col("start_date")
    report_entities = (
        _explode_entities(reports.select("report_id", *REPORT_COLUMNS))
        .withColumnsRenamed(
            {f"{kind}_id": f"reported_{kind}_id" for kind in WINDOW_DAYS}
        )
        .withColumn(
            "period",
            explode(
                sequence(_period(start), _period(date_add(start, window_days() - 1)))
            ),
        )
    )
    payment_entities = _explode_entities(payments).withColumn(
        "period", _period(date_of())
    )
    pairs = salted_lookup_join(
        payment_entities,
        report_entities,
        ["entity_kind", "entity_id", "period"],
        "transaction_id",
        "inner",
    )
    terminal_match, customer_match = (
        holds(col(f"{kind}_id") == col(f"reported_{kind}_id"))
        & window_contains(start, WINDOW_DAYS[kind], date_of())
        for kind in (TERMINAL, CUSTOMER)
    )
    # A pair that matches on both entities appears twice in the join, so keep only its terminal row.
    is_match = when(col("entity_kind") == TERMINAL, terminal_match).otherwise(
        customer_match & ~terminal_match
    )
    return pairs.filter(is_match).select(
        "transaction_id",
        "report_id",
        when(terminal_match & customer_match, "both")
        .otherwise(col("entity_kind"))
        .alias("matched_on"),
        greatest("received_at", "reported_at").alias("known_at"),
        (col("reported_at") > col("received_at")).alias("retroactive"),
    )


@job
def stream_compromise_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each matching transaction and compromise report to ``matches`` exactly once, as soon as both have arrived.

    New reports are joined to all transactions in the weeks they cover, and new transactions to earlier reports.
    """
    folder = work_folder(spark, output_dir)
    payment_feed = read_raw_stream(
        spark,
        TRANSACTIONS,
        data_dir,
        "tx_datetime",
        "customer_id",
        "terminal_id",
        "received_at",
    )
    report_feed = read_raw_stream(spark, REPORTS, data_dir, *REPORT_COLUMNS).filter(
        isnotnull("start_date")
    )
    payments = FeedHistory(
        spark, f"{folder}/match_payments", "transaction_id", "tx_datetime"
    )
    reports = FeedHistory(spark, f"{folder}/match_reports", "report_id", "start_date")
    matches = StoredTable(spark, f"{folder}/matches", partition_by="week_known")
    matches.create(_MATCH_SCHEMA)
    max_offset_days = max(WINDOW_DAYS.values()) - 1

    def match_new_rows(batch_df: DataFrame, epoch: int) -> None:
        new_payments = payments.admit(
            batch_df.filter(isnull("report_id")).select(*payment_feed.columns), epoch
        )
        new_reports = reports.admit(
            batch_df.filter(isnotnull("report_id")).select(*report_feed.columns), epoch
        )
        candidate_payments = payments.read(
            overlapping_weeks(
                new_reports, "start_date", date_add("start_date", max_offset_days)
            )
        )
        candidate_reports = reports.read(
            overlapping_weeks(
                new_payments, date_sub(date_of(), max_offset_days), date_of()
            )
        )
        match_dfs = match_reports(candidate_payments, new_reports), match_reports(
            new_payments, candidate_reports.filter(~arrived_in_epoch(epoch))
        )
        matches.append(
            union_all(match_dfs).withColumn("week_known", batch_start("known_at")),
            epoch,
        )

    for_each_micro_batch(
        union_all([payment_feed, report_feed]), folder, "matches", match_new_rows
    )
    return matches.read().drop("week_known")


def _join_new_to_stored(new_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Join a micro-batch's rows to the stored rows of the other feed.

    Stored rows are filtered to the new rows' id range, so the scan skips older files when ids increase over time.
    Each task builds a hash table from a bounded share of the new rows and probes it with the stored rows. There are
    no hot keys, as each id has one label and one score per run.
    """
    join_key = "transaction_id"
    row_count, min_id, max_id = new_df.agg(
        count(join_key), F.min(join_key), F.max(join_key)
    ).first()
    candidates = stored_df.filter(col(join_key).between(lit(min_id), lit(max_id)))
    if fits_broadcast(new_df):
        return candidates.join(new_df, join_key)
    num_partitions = max(
        row_count // _HASHED_ROWS_PER_TASK + 1, estimate_num_partitions(stored_df) or 1
    )
    return repartition_by_keys(candidates, [join_key], num_partitions).join(
        repartition_by_keys(new_df, [join_key], num_partitions).hint("shuffle_hash"),
        join_key,
    )


def _count_events(events: DataFrame) -> DataFrame:
    """Compute count deltas per run and day. A score appears unlabelled on arrival, and again once joined to a label."""
    is_new_score = isnull("tx_fraud")
    is_valid = holds(is_valid_score())
    return events.groupBy(*_RUN_DAY_KEY).agg(
        count_if(is_new_score).alias("scores"),
        count_if(is_new_score & ~is_valid).alias("bad_scores"),
        count_if(is_new_score & is_valid & is_alert("fraud_score")).alias("alerts"),
        (count_if(is_new_score & is_valid) - count("tx_fraud")).alias("pending"),
        *confusion_counts(is_alert("fraud_score")),
    )


@job
def stream_model_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each run's daily alert and error counts in ``monitor``. A score is ``pending`` until its label arrives.

    Scores do not identify their transaction's week, so the join is on id alone: new scores are joined to all labels,
    and new labels to earlier scores. Both sides are stored in tables because Spark's stream-stream join state costs
    several reads and writes per row.
    """
    folder = work_folder(spark, output_dir)
    scores = read_deduplicated_stream(
        spark, RUN_SCORES, data_dir, "fraud_score", "scored_at"
    )
    scores = scores.withColumn("score_date", date_of("scored_at")).drop("scored_at")
    labels = read_deduplicated_stream(spark, TRANSACTIONS, data_dir, "tx_fraud").filter(
        is_labelled()
    )
    events = union_all([scores, labels])
    stored_scores = StoredTable(spark, f"{folder}/monitor_scores")
    stored_scores.create(scores.schema)
    stored_labels = StoredTable(spark, f"{folder}/monitor_labels")
    stored_labels.create(labels.schema)
    monitor = StoredTable(spark, f"{folder}/monitor")
    monitor.create(_count_events(events).schema)

    def update_counts(new_events: DataFrame, epoch: int) -> None:
        new_scores = new_events.filter(isnull("tx_fraud")).select(*scores.columns)
        new_labels = new_events.filter(isnotnull("tx_fraud")).select(*labels.columns)
        valid_scores = new_scores.filter(is_valid_score())
        stored_labels.append(new_labels, epoch)
        if not monitor.has_epoch(epoch):
            labelled_dfs = _join_new_to_stored(
                valid_scores, stored_labels.read()
            ), _join_new_to_stored(new_labels, stored_scores.read())
            counts = monitor.read().unionByName(
                _count_events(union_all([new_scores, *labelled_dfs]))
            )
            totals = (
                F.sum(name).alias(name)
                for name in counts.columns
                if name not in _RUN_DAY_KEY
            )
            monitor.replace(counts.groupBy(*_RUN_DAY_KEY).agg(*totals), epoch)
        # Store scores only after counting them, so a replay cannot mistake them for earlier scores.
        stored_scores.append(valid_scores, epoch)

    for_each_micro_batch(
        events, folder, "monitor", with_staging_table(spark, folder, update_counts)
    )
    return monitor.read()
