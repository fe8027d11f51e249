"""Numeric expressions with well-defined handling of null, NaN and infinite values."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    isnotnull,
    lit,
    rint,
    sqrt,
    stddev_samp,
    when,
)

from swipewatch.functions import ColumnOrName, as_column

# Regex for a JSON number. Decimal CSV fields follow the same grammar.
JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def is_finite(value: ColumnOrName) -> Column:
    """Return false for null, NaN and infinite values; never null. Relies on Spark ordering NaN above infinity."""
    return isnotnull(value) & (F.abs(value) < math.inf)


def all_finite(values: Iterable[ColumnOrName]) -> Column:
    """Return true if all values are finite; never null."""
    return reduce(operator.and_, map(is_finite, values))


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace non-finite values with null so that aggregates and comparisons skip them."""
    return when(F.abs(value) < math.inf, as_column(value))


def finite_sum(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum a group's finite values, optionally filtered by ``where``. Return 0 if there are none."""
    finite_value = (
        finite_or_null(value) if where is None else when(where, finite_or_null(value))
    )
    return coalesce(F.sum(finite_value), lit(0.0))


def stddev_or_null(value: ColumnOrName) -> Column:
    """Return a group's sample standard deviation; null for constant values, where it would be rounding noise."""
    return when(F.min(value) < F.max(value), stddev_samp(value))


def holds(condition: Column) -> Column:
    """Coalesce a nullable condition to false."""
    return coalesce(condition, lit(False))


def round_to_cents(amount: ColumnOrName) -> Column:
    """Round to two decimals by scaling by 100, rounding half to even as a double, and scaling back."""
    return rint(as_column(amount) * 100) / 100


def length(dx: Column, dy: Column) -> Column:
    """Return the Euclidean norm. All distances use this formula so that jobs agree on boundary cases."""
    return sqrt(dx * dx + dy * dy)


def distance(
    point_a: Iterable[ColumnOrName], point_b: Iterable[ColumnOrName]
) -> Column:
    """Return the Euclidean distance between two ``(x, y)`` points."""
    return length(
        *(as_column(a) - as_column(b) for a, b in zip(point_a, point_b, strict=True))
    )
