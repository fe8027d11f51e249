"""Hot key detection and salted joins for skewed data.

An online gateway or a fleet card can account for a third of all payments. Such keys are detected by sampling
and split into slices of at least ``spark.swipewatch.sliceRows`` rows. The sample only determines which task
processes a row; it never affects a result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    from_json,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from swipewatch.functions import ColumnOrName

SLICE_ROWS_SETTING = "spark.swipewatch.sliceRows"
TASK_BYTES_SETTING = "spark.swipewatch.taskBytes"
SAMPLES_PER_SLICE = 8
MAX_SLICES = 32_768
# Sampled keys are embedded in the query plan as a JSON literal, which must preserve full timestamp precision.
PRECISE_TIMESTAMP_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}

_SLICES_PER_TASK = 8
_SPLITTABLE_BYTES = 8 << 20
# Overestimates the stored row size, so the derived sampling rate errs on the side of oversampling.
_ROW_BYTES_UPPER_ESTIMATE = 512
_UNKNOWN_BYTES = 2**63 - 1


def slice_rows(spark: SparkSession) -> int:
    """Return the approximate minimum rows per slice. The default scales with cluster size, as table sizes do."""
    default = max(25_000, 100 * spark.sparkContext.defaultParallelism)
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(default)))


def target_slice_count(spark: SparkSession) -> int:
    """Return the number of slices needed to give each task several, capped at ``MAX_SLICES``."""
    num_tasks = max(
        spark._jconf.numShufflePartitions(), spark.sparkContext.defaultParallelism
    )
    return min(_SLICES_PER_TASK * num_tasks, MAX_SLICES)


def sample_for_slicing(
    df: DataFrame,
    row_id: Sequence[ColumnOrName],
    columns: Sequence[ColumnOrName],
    max_slices: int,
) -> DataFrame:
    """Sample ``columns`` from about ``SAMPLES_PER_SLICE`` rows per slice, for at most ``max_slices`` slices.

    Rows are selected by a hash of their id. Unlike ``DataFrame.sample``, this filter is pushed down through
    joins and aggregations, so sampling usually costs a narrow scan and no large shuffle. The sampling rate drops
    as the input grows, so the task that applies the limit reads a bounded multiple of the sample size.
    """
    estimated_slice_rows = _largest_input_bytes(df) // (
        _ROW_BYTES_UPPER_ESTIMATE * max_slices
    )
    sample_interval = max(
        max(slice_rows(df.sparkSession), estimated_slice_rows) // SAMPLES_PER_SLICE, 1
    )
    row_hash = xxhash64(lit("sample"), *row_id)
    sampled = df.filter(row_hash % sample_interval == 0).select(
        *columns, row_hash.alias("_luck")
    )
    return sampled.orderBy("_luck").limit(SAMPLES_PER_SLICE * max_slices).drop("_luck")


def _largest_input_bytes(df: DataFrame) -> int:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    return max((size for size in sizes if size < _UNKNOWN_BYTES), default=0)


def _estimated_bytes(df: DataFrame) -> int:
    """Return the size estimate that ``explain("cost")`` shows and Spark uses to choose a join strategy."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows' estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return _estimated_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input across all cores if it is too small for Spark to split. Use before costly per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if _estimated_bytes(df) > num_cores * _SPLITTABLE_BYTES:
        return df
    return df.repartition(num_cores)


def estimate_num_partitions(df: DataFrame) -> int | None:
    """Return a partition count that bounds the input bytes per task, or None if the session default is enough."""
    spark = df.sparkSession
    num_partitions = min(
        _largest_input_bytes(df)
        // int(spark.conf.get(TASK_BYTES_SETTING, str(4 << 20))),
        MAX_SLICES,
    )
    return (
        num_partitions if num_partitions > spark._jconf.numShufflePartitions() else None
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Hash-partition by ``keys`` into ``num_partitions`` partitions, or the session default if None."""
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


def salted_lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: str | Sequence[str],
    row_id: ColumnOrName,
    how: str = "left",
    num_partitions: int | None = None,
) -> DataFrame:
    """Join a fact table with possibly skewed keys to a lookup table with few rows per key.

    A small lookup table is left for Spark to broadcast. Otherwise, the fact rows of each hot key are salted
    by hashing ``row_id``, which identifies them, and only the lookup rows of those keys are replicated.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. ``num_partitions`` overrides the session's
    shuffle partition count.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if fits_broadcast(lookup):
        return facts.join(lookup, keys, how)

    def shuffle_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        return (
            repartition_by_keys(left, on, num_partitions).join(
                repartition_by_keys(right, on, num_partitions), on, how
            )
            if num_partitions
            else left.join(right, on, how)
        )

    sample_by_key = sample_for_slicing(facts, [row_id], keys, MAX_SLICES).groupBy(*keys)
    salt_counts = sample_by_key.agg(
        ceil(count("*") / SAMPLES_PER_SLICE).alias("_salts")
    ).filter("_salts > 1")
    (hot_keys_json,) = salt_counts.agg(
        to_json(collect_list(struct("*")), PRECISE_TIMESTAMP_FORMATS)
    ).first()
    if hot_keys_json == "[]":
        return shuffle_join(facts, lookup, keys)
    hot_key_rows = inline(
        from_json(
            lit(hot_keys_json), ArrayType(salt_counts.schema), PRECISE_TIMESTAMP_FORMATS
        )
    )
    hot_keys = facts.sparkSession.range(1, numPartitions=1).select(hot_key_rows)
    num_salts = coalesce("_salts", lit(1))
    salted_facts = _with_salts(facts, hot_keys, keys).withColumn(
        "_salt", pmod(xxhash64(row_id), num_salts)
    )
    replicated_lookup = _with_salts(lookup, hot_keys, keys).withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return shuffle_join(
        salted_facts.drop("_salts"), replicated_lookup.drop("_salts"), [*keys, "_salt"]
    ).drop("_salt")


def _with_salts(df: DataFrame, hot_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the salt count of each hot key by broadcasting ``hot_keys``, which has at most ``MAX_SLICES`` rows.

    The join is null-safe, since a null key can be hot too.
    """
    key_aliases = {key: f"_hot_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        broadcast(hot_keys.withColumnsRenamed(key_aliases)), join_condition, "left"
    ).drop(*key_aliases.values())
