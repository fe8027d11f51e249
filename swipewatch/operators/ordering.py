"""Skew-tolerant window functions for groups that are too large for one task.

``Window.partitionBy(key)`` sorts all the rows of a key in a single task. ``OrderedGroups`` splits large
groups into contiguous slices at sampled split points, aggregates each slice, and adds to every slice one
carry row that summarizes the rest of its group. A regular window over each slice then gives the exact result.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    from_json,
    get,
    lag,
    last,
    lit,
    max_by,
    shiftleft,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from swipewatch.functions import ColumnOrName, as_column
from swipewatch.functions.numbers import holds
from swipewatch.operators import union_all
from swipewatch.operators.skew import (
    PRECISE_TIMESTAMP_FORMATS,
    SAMPLES_PER_SLICE,
    sample_for_slicing,
    target_slice_count,
)

SLICE = "_slice"

_START = Window.unboundedPreceding
_HERE = Window.currentRow
_END = Window.unboundedFollowing


class WindowMeasure(ABC):
    """A window function of ``value`` that can be computed slice by slice."""

    def __init__(self, value: ColumnOrName):
        self.value = as_column(value)

    @abstractmethod
    def of_slice(self, value: Column, sort_key: Column) -> Column:
        """Return the partial aggregate that summarizes one slice for the other slices."""

    @abstractmethod
    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Combine the other slices' partial aggregates into the carry value prepended to this slice."""

    @abstractmethod
    def of_row(self, value: Column, rows: WindowSpec) -> Column:
        """Return the row-level window expression."""


class RunningSum(WindowMeasure):
    """Cumulative sum up to and including the current row."""

    def of_slice(self, value, sort_key):
        return F.sum(value)

    def carried(self, summary, slice_window):
        return F.sum(summary).over(slice_window.rowsBetween(_START, -1))

    def of_row(self, value, rows):
        return F.sum(value).over(rows.rowsBetween(_START, _HERE))


class GroupSum(WindowMeasure):
    """Sum of integer values over the entire group."""

    def of_slice(self, value, sort_key):
        return F.sum(value)

    def carried(self, summary, slice_window):
        return self.of_row(summary, slice_window) - coalesce(summary, lit(0))

    def of_row(self, value, rows):
        return F.sum(value).over(rows.rowsBetween(_START, _END))


class Lag(WindowMeasure):
    """Value of the previous row, or null for a group's first row."""

    def of_slice(self, value, sort_key):
        return max_by(value, sort_key)

    def carried(self, summary, slice_window):
        return self.of_row(summary, slice_window)

    def of_row(self, value, rows):
        return lag(value).over(rows)


class LastNonNull(WindowMeasure):
    """Last non-null value at or before the current row (forward fill), as needed for as-of joins."""

    def of_slice(self, value, sort_key):
        return max_by(value, when(value.isNotNull(), sort_key))

    def carried(self, summary, slice_window):
        return last(summary, ignorenulls=True).over(
            slice_window.rowsBetween(_START, -1)
        )

    def of_row(self, value, rows):
        return last(value, ignorenulls=True).over(rows.rowsBetween(_START, _HERE))


def row_number() -> WindowMeasure:
    """Return a measure for the 1-based row number within the group, as a 64-bit integer."""
    return RunningSum(lit(1))


def group_size() -> WindowMeasure:
    """Return a measure for the number of rows in the group."""
    return GroupSum(lit(1))


class OrderedGroups:
    """Groups by ``keys``, sorted ascending by ``order_by``, with split points for the large groups.

    The constructor samples ``rows`` once. The instance can then be reused for any DataFrame with the same key
    and sort columns. ``row_id`` identifies rows for sampling and defaults to the key and sort columns.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[ColumnOrName],
        row_id: Sequence[ColumnOrName] | None = None,
    ):
        self._keys = list(keys)
        self._order = [as_column(column) for column in order_by]
        # Without keys there is one group. A literal id would make Spark warn about windows that are in fact small.
        self._group = xxhash64(*keys) if keys else xxhash64(*self._order).bitwiseAND(0)
        order_fields = (column.alias(f"by_{i}") for i, column in enumerate(self._order))
        self._position = struct(self._group.alias("group"), *order_fields)

        # Every row searches the split points, so use only as many as are needed to balance the tasks.
        num_slices = target_slice_count(rows.sparkSession)
        sample_df = sample_for_slicing(
            rows,
            row_id or [*keys, *order_by],
            [self._position.alias("cut")],
            num_slices,
        )
        self._position_type = sample_df.schema["cut"].dataType.toNullable()
        self._cuts = _choose_split_points(sample_df)
        self.is_sliced = bool(self._cuts)
        self.in_sliced_group = (
            self._group.isin(sorted({point["group"] for point in self._cuts}))
            if keys
            else lit(True)
        )

    def with_slice(self, rows: DataFrame) -> DataFrame:
        """Add the ``SLICE`` column, which is non-decreasing in sort order and constant within an unsplit group.

        A binary search counts the split points below each row, using one constant array per search level.
        Spark constant-folds the JSON into that array, which is far cheaper to plan than thousands of literals.
        """
        rows = rows.withColumns(
            {"_position": self._position.cast(self._position_type), SLICE: lit(0)}
        )
        for level in reversed(range(len(self._cuts).bit_length())):
            pivots_json = json.dumps(self._cuts[2**level - 1 :: 2 ** (level + 1)])
            pivot = get(
                from_json(
                    lit(pivots_json),
                    ArrayType(self._position_type),
                    PRECISE_TIMESTAMP_FORMATS,
                ),
                SLICE,
            )
            is_after_pivot = holds(pivot < col("_position")).cast("int")
            # Bitwise operations avoid the per-row overflow checks of arithmetic, which would dominate the search.
            rows = rows.withColumn(SLICE, shiftleft(SLICE, 1).bitwiseOR(is_after_pivot))
        return rows.drop("_position")

    def measure(
        self, rows: DataFrame, extra_keys: Sequence[str] = (), **measures: WindowMeasure
    ) -> DataFrame:
        """Add one column per measure. ``extra_keys`` partitions the groups further, keeping the same sort order.

        The sort key must be unique within a group, or the measures must not depend on how ties are broken.
        """
        keys = [*self._keys, *extra_keys]
        if not keys:
            return self.measure(
                rows.withColumn("_group", self._group), ["_group"], **measures
            ).drop("_group")
        measures_by_col = {
            f"_value_of_{name}": measure for name, measure in measures.items()
        }
        value_cols = {
            column: measure.value for column, measure in measures_by_col.items()
        }
        sliced_df = self.with_slice(rows).withColumns(
            {**value_cols, "_is_row": lit(True)}
        )
        if self.is_sliced:
            sliced_df = union_all(
                [sliced_df, self._carried_rows(sliced_df, keys, measures_by_col)]
            )
        row_window = Window.partitionBy(*keys, SLICE).orderBy("_is_row", *self._order)
        window_exprs = (
            measure.of_row(col(column), row_window)
            for column, measure in measures_by_col.items()
        )
        result_df = sliced_df.withColumns(
            dict(zip(measures, window_exprs, strict=True))
        )
        return result_df.filter("_is_row").drop("_is_row", SLICE, *measures_by_col)

    def _carried_rows(
        self,
        sliced_df: DataFrame,
        keys: Sequence[str],
        measures: Mapping[str, WindowMeasure],
    ) -> DataFrame:
        """Build one carry row per slice of a large group, whose ``measures`` columns summarize the other slices."""
        partial_aggs = (
            measure.of_slice(col(name), self._position).alias(name)
            for name, measure in measures.items()
        )
        summary_df = (
            sliced_df.filter(self.in_sliced_group)
            .groupBy(*keys, SLICE)
            .agg(*partial_aggs)
        )
        slice_window = Window.partitionBy(*keys).orderBy(SLICE)
        carry_cols = (
            measure.carried(col(name), slice_window).alias(name)
            for name, measure in measures.items()
        )
        return summary_df.select(*keys, SLICE, *carry_cols, lit(False).alias("_is_row"))


def _choose_split_points(sample_df: DataFrame) -> list[dict]:
    """Return one sampled split point per slice of each group, sorted. There are at most ``MAX_SLICES`` in total."""
    row_num = F.row_number().over(Window.partitionBy("cut.group").orderBy("cut"))
    split_points = sample_df.withColumn("place", row_num).filter(
        col("place") % SAMPLES_PER_SLICE == 0
    )
    (points_json,) = split_points.agg(
        to_json(sort_array(collect_set("cut")), PRECISE_TIMESTAMP_FORMATS)
    ).first()
    return json.loads(points_json)


def with_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add measures partitioned by ``keys`` in ascending ``order_by`` order. Without keys, the table is one group."""
    return OrderedGroups(rows, keys, order_by).measure(rows, **measures)


def with_zero_based_index(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    index_col: str,
) -> DataFrame:
    """Add a consecutive zero-based row index within each group, in sort order."""
    return with_window_measures(
        rows, keys, order_by, **{index_col: row_number()}
    ).withColumn(index_col, col(index_col) - 1)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate to the last row per key, sorting nulls first. Rows are partially aggregated before the shuffle."""
    value_cols = [name for name in rows.columns if name not in keys]
    last_df = rows.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("_last")
    )
    return last_df.select(*keys, "_last.*").select(*rows.columns)


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, ranked from 1. Spark also applies the limit before the shuffle."""
    ranked_df = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(col(rank_col) <= n)
