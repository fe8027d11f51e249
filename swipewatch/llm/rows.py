"""Helpers for passing input columns through an operator and for uniquely identifying documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform, xxhash64

from swipewatch.functions import ColumnOrName, as_column
from swipewatch.operators.ordering import top_n_per_key

# Composite key that identifies a document and sorts by id, even when ids are null or reused for different texts.
DOCUMENT_KEY = ["doc_order", "doc_hash"]

_ROW = "_row"
_NULL_ID_ORDER = 2**63 - 1


def stash_columns(rows: DataFrame, *inputs: ColumnOrName) -> DataFrame:
    """Select ``inputs`` and stash the original row in a struct to avoid name collisions with intermediate columns."""
    return rows.select(struct("*").alias(_ROW), *inputs)


def aside(name: str) -> Column:
    """Return a column of the row stashed by ``stash_columns``."""
    return col(_ROW)[name]


def restore_columns(rows: DataFrame, *names: str, **outputs: ColumnOrName) -> DataFrame:
    """Restore the stashed columns and add ``names`` and ``outputs``, replacing any stashed column of the same name."""
    # In a single projection, Spark could resolve an intermediate column's name to a restored column's lateral alias.
    computed = rows.select(
        _ROW, *names, *(as_column(value).alias(name) for name, value in outputs.items())
    )
    columns = {
        name.lower(): aside(name).alias(name)
        for name in rows.schema[_ROW].dataType.names
    }
    return computed.select(
        *(columns | {name: name for name in (*names, *outputs)}).values()
    )


def document_key() -> list[Column]:
    """Build the ``DOCUMENT_KEY`` columns. Rows with equal ``doc_id`` and ``text`` share a key; null ids sort last."""
    order = coalesce(col("doc_id").cast("long"), lit(_NULL_ID_ORDER))
    return [order.alias("doc_order"), xxhash64("doc_id", "text").alias("doc_hash")]


def deduplicate_by_document_key(keyed_df: DataFrame) -> DataFrame:
    """Keep one row per ``DOCUMENT_KEY``. Rows are partially deduplicated before the shuffle."""
    return top_n_per_key(keyed_df, DOCUMENT_KEY, DOCUMENT_KEY, 1, "_copy").drop("_copy")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it for each element of an array."""
    return transform(array(value), lambda bound: body(bound))[0]
