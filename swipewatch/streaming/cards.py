"""Per-card streaming jobs: running spending profiles, velocity alerts and burst detection."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    inline,
    lit,
    make_dt_interval,
    stddev_samp,
    struct,
    window,
    xxhash64,
)

from swipewatch.functions.dates import batch_start
from swipewatch.functions.numbers import finite_or_null, finite_sum, holds
from swipewatch.jobs import job
from swipewatch.operators.sessions import sessionize_events
from swipewatch.operators.skew import salted_lookup_join
from swipewatch.sources.storage import cached, work_folder
from swipewatch.sources.stored_table import StoredTable
from swipewatch.sources.tables import CUSTOMERS, TRANSACTIONS
from swipewatch.streaming.feeds import (
    read_deduplicated_stream,
    read_raw_stream,
    for_each_micro_batch,
    upsert_aggregates,
    with_staging_table,
)
from swipewatch.streaming.history import FeedHistory, overlapping_weeks

# A card's daily transaction limit is the greater of MIN_DAILY_LIMIT and RATE_MULTIPLE times its mean daily count.
MIN_DAILY_LIMIT = 4
RATE_MULTIPLE = 3

# A window spans four slots. Longer periods would slightly reduce the row count but use more memory per row.
_SLIDE_INTERVAL = timedelta(hours=6)
_WINDOW_SLOTS, _PERIOD_SLOTS = 4, 8

_PAYMENT_COLUMNS = ("tx_datetime", "customer_id", "terminal_id", "tx_amount")
_BURST_SCHEMA = (
    "customer_id bigint, first_at timestamp_ntz, last_at timestamp_ntz, transactions bigint, terminals bigint, "
    "amount_sum double, batch_start date"
)


@job
def stream_customer_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each card's spending profile and latest transaction in the ``cards`` table for online scoring."""
    amount = finite_or_null("tx_amount")
    latest_tx = F.max(struct("tx_datetime", "transaction_id", "terminal_id"))
    card_profiles = (
        read_deduplicated_stream(spark, TRANSACTIONS, data_dir, *_PAYMENT_COLUMNS)
        .groupBy("customer_id")
        .agg(
            count("*").alias("transactions"),
            avg(amount).alias("mean_amount"),
            stddev_samp(amount).alias("std_amount"),
            F.max(amount).alias("max_amount"),
            latest_tx["transaction_id"].alias("last_transaction_id"),
            latest_tx["tx_datetime"].alias("last_at"),
            latest_tx["terminal_id"].alias("last_terminal_id"),
        )
    )
    return upsert_aggregates(
        card_profiles, work_folder(spark, output_dir), "cards", ["customer_id"]
    )


def _aggregate_sliding_windows(payments: DataFrame) -> DataFrame:
    """Return ``customer_id, window_start, transactions, amount_sum`` per sliding window, including some empty ones.

    Grouping by window would shuffle and store every payment four times. Instead, one row per card and period holds
    per-slot totals for all windows that start in that period, and window totals are derived after the shuffle.
    """
    slots = range(_PERIOD_SLOTS + _WINDOW_SLOTS - 1)
    duration, slide = (
        f"{num_slots * _SLIDE_INTERVAL.seconds} seconds"
        for num_slots in (len(slots), _PERIOD_SLOTS)
    )
    with_period = payments.withColumn(
        "period_start", window("tx_datetime", duration, slide)["start"]
    )
    offset_seconds = (col("tx_datetime") - col("period_start")).cast("long")
    slot_totals = (
        with_period.withColumn("slot", floor(offset_seconds / _SLIDE_INTERVAL.seconds))
        .groupBy("customer_id", "period_start")
        .agg(
            *(count_if(col("slot") == slot).alias(f"count_{slot}") for slot in slots),
            *(
                finite_sum("tx_amount", col("slot") == slot).alias(f"sum_{slot}")
                for slot in slots
            ),
        )
    )

    def build_window_struct(first_slot: int) -> Column:
        window_slots = slots[first_slot : first_slot + _WINDOW_SLOTS]
        return struct(
            (col("period_start") + first_slot * _SLIDE_INTERVAL).alias("window_start"),
            sum(col(f"count_{slot}") for slot in window_slots).alias("transactions"),
            sum(col(f"sum_{slot}") for slot in window_slots).alias("amount_sum"),
        )

    return slot_totals.select(
        "customer_id", inline(array(*map(build_window_struct, range(_PERIOD_SLOTS))))
    )


@job
def stream_velocity_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a row into ``velocity_alerts`` for each card and sliding window that exceeds the card's daily limit.

    Windows are 24 hours long and slide by 6 hours. Counts only increase, so alerts are updated but never retracted.
    """
    folder = work_folder(spark, output_dir)
    candidate_windows = (
        read_deduplicated_stream(
            spark, TRANSACTIONS, data_dir, "tx_datetime", "customer_id", "tx_amount"
        )
        .transform(_aggregate_sliding_windows)
        .filter(col("transactions") > MIN_DAILY_LIMIT)
        .withColumn("batch_start", batch_start("window_start"))
    )
    limits = CUSTOMERS.read(spark, data_dir).select(
        "customer_id",
        (RATE_MULTIPLE * finite_or_null("mean_nb_tx_per_day")).alias("limit"),
    )
    alerts = StoredTable(spark, f"{folder}/velocity_alerts", partition_by="batch_start")
    alerts.create(candidate_windows.schema)

    def upsert_alerts(windows: DataFrame, _: int) -> None:
        with_limits = salted_lookup_join(
            windows, limits, "customer_id", xxhash64("customer_id", "window_start")
        )
        over_limit = with_limits.filter(
            ~holds(col("transactions") <= col("limit"))
        ).drop("limit")
        # A new payment re-emits every window in its period, so skip stored alerts that have not changed.
        stored = alerts.read(alerts.partitions_of(windows))
        is_unchanged = [
            over_limit[name].eqNullSafe(stored[name])
            for name in ("customer_id", "window_start", "transactions")
        ]
        alerts.upsert(
            over_limit.join(stored, is_unchanged, "left_anti"),
            ["customer_id", "window_start"],
        )

    for_each_micro_batch(
        candidate_windows,
        folder,
        "velocity_alerts",
        with_staging_table(spark, folder, upsert_alerts),
        mode="update",
    )
    return alerts.read().drop("batch_start")


class BurstTracker:
    """Maintains an exact table of bursts as late payments extend or merge sessions.

    Spark's session windows require a watermark, which drops late rows. Instead, payments are stored partitioned by
    week, and each micro-batch recomputes only the time range of each card's history that its new payments can affect.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap_seconds: int, min_payments: int
    ):
        self._gap_seconds = gap_seconds
        self._min_payments = min_payments
        self._payments = FeedHistory(
            spark, f"{folder}/burst_payments", "transaction_id", "tx_datetime"
        )
        self.bursts = StoredTable(spark, f"{folder}/bursts", partition_by="batch_start")
        self.bursts.create(_BURST_SCHEMA)

    def find_bursts(self, payments: DataFrame) -> DataFrame:
        """Return one row per session of at least ``min_payments`` payments, with the weekly batch it starts in."""
        sessionized = sessionize_events(
            payments,
            "customer_id",
            "tx_datetime",
            "transaction_id",
            self._gap_seconds,
            self._min_payments,
        )
        bursts = sessionized.groupBy("customer_id", "session_no").agg(
            F.min("tx_datetime").alias("first_at"),
            F.max("tx_datetime").alias("last_at"),
            count("*").alias("transactions"),
            count_distinct("terminal_id").alias("terminals"),
            finite_sum("tx_amount").alias("amount_sum"),
        )
        return bursts.drop("session_no").withColumn(
            "batch_start", batch_start("first_at")
        )

    def add(self, batch_df: DataFrame, epoch: int) -> None:
        """Update the bursts table from one micro-batch of payments. Idempotent on replay."""
        payments = self._payments.admit(batch_df, epoch)
        if epoch == 0:
            self.bursts.replace(self.find_bursts(payments))
            return
        affected_ranges = payments.groupBy("customer_id").agg(
            (F.min("tx_datetime") - self._gaps(1)).alias("since"),
            (F.max("tx_datetime") + self._gaps(1)).alias("until"),
        )
        stale = self._marked(self.bursts.read(), affected_ranges).filter("is_touched")
        recomputed = self._marked(
            self.find_bursts(self._history(affected_ranges, stale)), affected_ranges
        ).filter("is_touched")
        with cached(recomputed):
            weeks = self.bursts.partitions_of(stale.unionByName(recomputed))
            unaffected = self._marked(self.bursts.read(weeks), affected_ranges).filter(
                ~col("is_touched")
            )
            self.bursts.replace_partitions(
                unaffected.unionByName(recomputed).drop("is_touched"), weeks
            )

    def _gaps(self, num_gaps: int) -> Column:
        return make_dt_interval(secs=lit(num_gaps * self._gap_seconds))

    def _marked(self, bursts: DataFrame, affected_ranges: DataFrame) -> DataFrame:
        """Add ``is_touched``, true if the burst overlaps the time range affected by its card's new payments."""
        overlaps = (col("last_at") >= col("since")) & (col("first_at") <= col("until"))
        joined = salted_lookup_join(
            bursts, affected_ranges, "customer_id", xxhash64("customer_id", "first_at")
        )
        return joined.select(*bursts.columns, holds(overlaps).alias("is_touched"))

    def _history(
        self, affected_ranges: DataFrame, stale_bursts: DataFrame
    ) -> DataFrame:
        """Return the payments of every session that overlaps an affected range, plus some adjacent payments.

        Such a session either ends at a stored burst's boundary, or was too short to be a burst and so extends at
        most ``min_payments`` session gaps beyond the range.
        """
        margin = self._gaps(self._min_payments)
        scan_ranges = (
            affected_ranges.select(
                "customer_id", col("since") - margin, col("until") + margin
            )
            .union(stale_bursts.select("customer_id", "first_at", "last_at"))
            .toDF(*affected_ranges.columns)
            .groupBy("customer_id")
            .agg(F.min("since").alias("since"), F.max("until").alias("until"))
        )
        weeks = overlapping_weeks(scan_ranges, "since", "until")
        candidates = salted_lookup_join(
            self._payments.read(weeks),
            scan_ranges,
            "customer_id",
            "transaction_id",
            "inner",
        )
        return candidates.filter(
            col("tx_datetime").between(col("since"), col("until"))
        ).drop("since", "until")


@job
def stream_card_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gap_seconds: int = 300,
    min_payments: int = 3,
) -> DataFrame:
    """Maintain one row in ``bursts`` per session of rapid payments on a card, a pattern typical of card testing."""
    folder = work_folder(spark, output_dir)
    tracker = BurstTracker(spark, folder, gap_seconds, min_payments)
    for_each_micro_batch(
        read_raw_stream(spark, TRANSACTIONS, data_dir, *_PAYMENT_COLUMNS),
        folder,
        "bursts",
        tracker.add,
    )
    return tracker.bursts.read().drop("batch_start")
