"""Compromise windows: the date ranges during which a terminal or card is reported as compromised."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    floor,
    sequence,
    size,
    struct,
    unix_date,
    when,
)

from swipewatch.functions.dates import date_of
from swipewatch.functions.entities import CUSTOMER, TERMINAL
from swipewatch.operators.skew import salted_lookup_join

# A report that starts on day d covers the days [d, d + length).
WINDOW_DAYS = {TERMINAL: 28, CUSTOMER: 14}

REPORT_COLUMNS = ("start_date", "terminal_id", "customer_id", "reported_at")


def window_days(kind_col: str = "entity_kind") -> Column:
    """Return the window length in days for the entity kind in ``kind_col``."""
    return when(col(kind_col) == TERMINAL, WINDOW_DAYS[TERMINAL]).otherwise(
        WINDOW_DAYS[CUSTOMER]
    )


def window_contains(start: Column, days: Column | int, day: Column) -> Column:
    """Return whether ``day`` falls in the window ``[start, start + days)``."""
    return datediff(day, start).between(0, days - 1)


def with_active_windows(
    df: DataFrame,
    reports: DataFrame,
    kind: str,
    day: Column,
    row_id: str,
    days: int | None = None,
) -> DataFrame:
    """Add ``<kind>_windows``, an array of the windows for the row's terminal or customer that cover ``day``.

    Each element is a struct of ``start_date`` and the earliest ``reported_at`` for that date; the array may be empty.
    Windows are grouped by entity and by time bucket, each one window long. Every row therefore joins to one short
    array instead of all reports for its entity, and overlapping reports cannot cause join fan-out.
    """
    key, output_col, days = f"{kind}_id", f"{kind}_windows", days or WINDOW_DAYS[kind]

    def to_bucket(date_col: Column) -> Column:
        return floor(unix_date(date_col) / days)

    start = col("start_date")
    valid_reports = reports.dropna(subset=[key, "start_date"])
    window_starts = valid_reports.groupBy(key, start).agg(
        F.min("reported_at").alias("reported_at")
    )
    bucketed_windows = (
        window_starts.withColumn(
            "_period",
            explode(sequence(to_bucket(start), to_bucket(date_add(start, days - 1)))),
        )
        .groupBy(key, "_period")
        .agg(collect_list(struct(start, "reported_at")).alias(output_col))
    )
    joined = salted_lookup_join(
        df.withColumn("_period", to_bucket(day)),
        bucketed_windows,
        [key, "_period"],
        row_id,
    )
    windows = coalesce(
        F.filter(
            output_col, lambda window: window_contains(window["start_date"], days, day)
        ),
        array(),
    )
    return joined.select(*df.columns, windows.alias(output_col))


def in_window(kind: str) -> Column:
    """Return whether any window covers the row (never null). Requires the column added by ``with_active_windows``."""
    return size(f"{kind}_windows") > 0


def with_terminal_coverage(transactions: DataFrame, reports: DataFrame) -> DataFrame:
    """Add ``is_covered``: whether a report covers the transaction's terminal on the date of ``tx_datetime``."""
    with_windows = with_active_windows(
        transactions, reports, TERMINAL, date_of(), "transaction_id"
    )
    return with_windows.select(
        *transactions.columns, in_window(TERMINAL).alias("is_covered")
    )
