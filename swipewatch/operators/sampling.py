"""Deterministic exact sampling and train/validation splits that do not depend on partitioning."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    count,
    first,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from swipewatch.functions.draws import KeyedRandom
from swipewatch.operators.ordering import (
    OrderedGroups,
    group_size,
    with_zero_based_index,
    row_number,
)

TRAIN = "train"
VALID = "valid"
TRAIN_FRACTION = 0.8
SPLIT_SEED = 26

_ROWS_PER_CYCLE = 20_000


def split_random_value(
    row_id: str = "transaction_id", seed: int = SPLIT_SEED
) -> Column:
    """Return the uniform random value that determines a row's split. Low values go to the training set."""
    return KeyedRandom(seed, row_id).uniform("split")


def split_name(
    row_id: str = "transaction_id",
    train_share: float = TRAIN_FRACTION,
    seed: int = SPLIT_SEED,
) -> Column:
    """Assign ``train`` or ``valid`` from the row id alone. The split is neither stratified nor chronological."""
    return when(split_random_value(row_id, seed) < train_share, TRAIN).otherwise(VALID)


def sample_exact_fraction(
    df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    fraction: Fraction,
    rng: KeyedRandom,
) -> DataFrame:
    """Randomly sample exactly ``floor(n * fraction)`` of each group's n rows, without replacement."""
    random_order = [rng.bits("pick"), row_id]
    ranked_df = OrderedGroups(df, keys, random_order, [row_id]).measure(
        df, _place=row_number(), _size=group_size()
    )
    is_sampled = (
        col("_place") * fraction.denominator <= col("_size") * fraction.numerator
    )
    return ranked_df.filter(is_sampled).drop("_place", "_size")


def sample_without_replacement(
    keys_df: DataFrame,
    population_df: DataFrame,
    sample_size: int,
    stream_name: str,
    seed: int = 0,
) -> DataFrame:
    """For each row of ``keys_df``, sample ``sample_size`` distinct rows of ``population_df``, or all if it has fewer.

    The result has the columns of both, plus a 1-based ``draw_no``. Each key samples indices into the sorted
    population and joins on them, so the cost is the sum of the two sizes rather than their product.
    """

    def draw_next_index(drawn_indices: Column, num_drawn: Column) -> Column:
        index_in_remaining = KeyedRandom(seed, *keys_df.columns, num_drawn).index(
            stream_name, col("_size") - num_drawn
        )
        index = aggregate(
            sort_array(drawn_indices),
            index_in_remaining,
            lambda acc, x: acc + (x <= acc).cast("long"),
        )
        return array_append(drawn_indices, index)

    sized_df = keys_df.withColumn(
        "_size", population_df.agg(count("*")).scalar()
    ).filter("_size > 0")
    draw_numbers = sequence(lit(0), least(lit(sample_size), "_size") - 1)
    sampled_indices = aggregate(
        draw_numbers, array().cast("array<bigint>"), draw_next_index
    )
    draws_df = sized_df.select(
        *keys_df.columns, posexplode(sampled_indices).alias("_turn", "_place")
    )
    indexed_df = with_zero_based_index(
        population_df, [], population_df.columns, "_place"
    )
    return draws_df.join(indexed_df, "_place").select(
        *keys_df.columns, (col("_turn") + 1).alias("draw_no"), *population_df.columns
    )


def with_permuted_columns(
    df: DataFrame, columns: Sequence[str], row_id: str, output_col: str, seed: int = 0
) -> DataFrame:
    """Add a struct ``output_col`` with the ``columns`` of another row, using each row's values exactly once.

    Rows are randomly assigned to cycles of bounded size, and each takes the values of the next row in its cycle.
    """
    rng = KeyedRandom(seed, row_id)
    num_cycles = df.count() // _ROWS_PER_CYCLE + 1
    cycle_window = Window.partitionBy(rng.index("cycle", lit(num_cycles))).orderBy(
        rng.bits("seat"), row_id
    )
    struct_df = df.withColumn(output_col, struct(*columns))
    return struct_df.withColumn(
        output_col,
        coalesce(
            lead(output_col).over(cycle_window), first(output_col).over(cycle_window)
        ),
    )
