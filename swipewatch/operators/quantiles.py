"""Exact order statistics from value counts. The built-in ``percentile`` holds a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    sort_array,
)

from swipewatch.operators.ordering import GroupSum, RunningSum, with_window_measures


def _with_cumulative_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return with_window_measures(
        counts, keys, ["value"], last_place=RunningSum("count"), total=GroupSum("count")
    )


def _contains_rank(rank: Column) -> Column:
    return rank.between(col("last_place") - col("count") + 1, col("last_place"))


def medians(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's ``median`` from value counts: one row per group and ``value``, with its ``count``."""
    median_rank = (col("total") + 1) / 2
    middle_df = _with_cumulative_counts(counts, keys).filter(
        _contains_rank(floor(median_rank)) | _contains_rank(ceil(median_rank))
    )
    return middle_df.groupBy(*keys).agg(avg("value").alias("median"))


def quantile_edges(counts: DataFrame, keys: Sequence[str], num_bins: int) -> DataFrame:
    """Compute each group's quantile bin ``edges`` from value counts, in the same format as for ``medians``.

    Edge k, for k from 1 to ``num_bins - 1``, is the value at rank ``ceil(k * n / num_bins)`` of the n sorted values.
    """
    edge_ranks = array(
        *(ceil(col("total") * edge_no / num_bins) for edge_no in range(1, num_bins))
    )
    edges_df = (
        _with_cumulative_counts(counts, keys)
        .withColumn("place", explode(edge_ranks))
        .filter(_contains_rank(col("place")))
    )
    return edges_df.groupBy(*keys).agg(sort_array(collect_list("value")).alias("edges"))
