"""Gap-based sessionization and fixed-length periods over each key's events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lag,
    lit,
    pmod,
    sort_array,
    try_element_at,
    when,
    xxhash64,
)

from swipewatch.functions.dates import MICROS_PER_SECOND, epoch_micros
from swipewatch.operators import union_all
from swipewatch.operators.skew import salted_lookup_join, slice_rows
from swipewatch.sources.storage import materialize


def sessionize_events(
    events: DataFrame,
    key: str,
    time_col: str,
    row_id: str,
    gap_seconds: int,
    min_events: int,
) -> DataFrame:
    """Add a per-key ``session_no`` and return the events of sessions with at least ``min_events`` events.

    A gap of more than ``gap_seconds`` ends a session. Events in the same time bucket of that length always
    share a session, so the window sorts only one row per bucket, even for a hot key.
    """
    gap_micros = gap_seconds * MICROS_PER_SECOND
    with_micros = events.withColumn("_instant", epoch_micros(time_col))
    bucketed = with_micros.withColumn(
        "_slot", col("_instant") - pmod("_instant", lit(gap_micros))
    )
    bucket_stats = bucketed.groupBy(key, "_slot").agg(
        F.min("_instant").alias("first"),
        F.max("_instant").alias("last"),
        count("*").alias("events"),
    )
    key_window = Window.partitionBy(key).orderBy("_slot")
    sessions = (
        bucket_stats.withColumn(
            "after_pause", col("first") - lag("last").over(key_window) > gap_micros
        )
        .withColumn("session_no", count_if("after_pause").over(key_window))
        .withColumn(
            "events", F.sum("events").over(Window.partitionBy(key, "session_no"))
        )
        .filter(col("events") >= min_events)
        .select(key, "_slot", "session_no")
    )
    return salted_lookup_join(bucketed, sessions, [key, "_slot"], row_id, "inner").drop(
        "_instant", "_slot"
    )


def find_period_starts(
    events: DataFrame, key: str, time_col: str, duration: Column
) -> DataFrame:
    """Return the ``key`` and ``time_col`` of each event that starts a period of length ``duration``.

    A key's first event starts a period, as does its first event at or after each period's end, so each start
    depends on the previous one. Keys with few events are folded over a small sorted array. Hot keys are processed
    together with distributed aggregations, one period per iteration.
    """

    def append_if_new_period(starts: Column, ts: Column) -> Column:
        return when(ts < try_element_at(starts, lit(-1)) + duration, starts).otherwise(
            array_append(starts, ts)
        )

    row_id = xxhash64(key, time_col)
    events = materialize(events.select(key, time_col).distinct())
    hot_keys = materialize(
        events.groupBy(key)
        .count()
        .filter(col("count") > slice_rows(events.sparkSession))
        .select(key)
    )
    small_groups = salted_lookup_join(
        events, hot_keys, key, row_id, "left_anti"
    ).groupBy(key)
    small_groups = small_groups.agg(sort_array(collect_list(time_col)).alias("_times"))
    empty_array = array().cast(
        f"array<{events.schema[time_col].dataType.simpleString()}>"
    )
    start_dfs = [
        small_groups.select(
            key,
            explode(aggregate("_times", empty_array, append_if_new_period)).alias(
                time_col
            ),
        )
    ]
    remaining = salted_lookup_join(events, hot_keys, key, row_id, "left_semi")
    while not remaining.isEmpty():
        start_dfs.append(
            materialize(remaining.groupBy(key).agg(F.min(time_col).alias(time_col)))
        )
        period_ends = start_dfs[-1].select(
            key, (col(time_col) + duration).alias("_end")
        )
        after_period = salted_lookup_join(
            remaining, period_ends, key, row_id, "inner"
        ).filter(col(time_col) >= col("_end"))
        remaining = materialize(after_period.drop("_end"))
    return union_all(start_dfs)
