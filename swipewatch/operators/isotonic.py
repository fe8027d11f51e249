"""Exact per-group isotonic regression of a binary outcome."""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from swipewatch.operators import union_all
from swipewatch.operators.ordering import SLICE, LastNonNull, OrderedGroups
from swipewatch.session import register_pickle_by_value

register_pickle_by_value(__name__)

_SLICES_PER_MERGE = 128


def _pool_adjacent_violators(points: pd.DataFrame) -> pd.DataFrame:
    """Pool adjacent points until their rates are strictly increasing (PAVA). Each pool is keyed by its first point."""
    points = points.sort_values("_at")
    pools: list[tuple[int, int, int]] = []
    for start_idx, (hits, trials) in enumerate(
        zip(points["_hits"].tolist(), points["_trials"].tolist(), strict=True)
    ):
        while pools and pools[-1][1] * trials >= hits * pools[-1][2]:
            start_idx, prev_hits, prev_trials = pools.pop()
            hits = hits + prev_hits
            trials = trials + prev_trials
        pools.append((start_idx, hits, trials))
    start_indices, hits, trials = map(list, zip(*pools, strict=True))
    return points.iloc[start_indices].assign(_hits=hits, _trials=trials)


def with_isotonic_fit(
    points: DataFrame,
    keys: Sequence[str],
    x_col: str,
    hits: str,
    trials: str,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the weighted least-squares fit of ``hits / trials``, non-decreasing in ``x_col``.

    ``points`` has one row per group and value of ``x_col``. Adjacent violators can be pooled in any order,
    so they are pooled within each slice first and then merged hierarchically across slices. A slice's pools
    have distinct rates, and n trials allow only about n^(2/3) of those, so the merge stages are small.
    """
    groups = OrderedGroups(points, keys, [x_col])
    sliced_df = groups.with_slice(points).select(*keys, SLICE, x_col, hits, trials)
    pools = sliced_df.withColumnsRenamed(
        {x_col: "_at", hits: "_hits", trials: "_trials"}
    )
    stages = (
        [[col(SLICE)], [floor(col(SLICE) / _SLICES_PER_MERGE)], []]
        if groups.is_sliced
        else [[]]
    )
    for stage_keys in stages:
        pools = pools.groupBy(*keys, *stage_keys).applyInPandas(
            _pool_adjacent_violators, pools.schema
        )
    pool_starts = pools.select(
        *keys, col("_at").alias(x_col), (col("_hits") / col("_trials")).alias("_rate")
    )
    combined = union_all([points, pool_starts]).groupBy(*keys, x_col)
    combined = combined.agg(
        *(F.max(column).alias(column) for column in (hits, trials, "_rate"))
    )
    return groups.measure(combined, **{name: LastNonNull("_rate")}).drop("_rate")
