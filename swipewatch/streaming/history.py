"""Table-backed feed history for jobs that need to look up complete earlier rows.

With unbounded lateness, a state store would retain every row indefinitely as an individual key-value entry. A table
partitioned by week stores the rows compressed, and each micro-batch reads only the partitions it needs.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, make_dt_interval, sequence
from pyspark.sql.types import StructType

from swipewatch.functions import ColumnOrName
from swipewatch.functions.dates import BATCH_DAYS, batch_start
from swipewatch.sources.stored_table import StoredTable
from swipewatch.sources.tables import as_struct_type


def overlapping_weeks(
    df: DataFrame, start: ColumnOrName, end: ColumnOrName
) -> list[date]:
    """Return the start dates of the weekly batches that overlap any row's range from ``start`` to ``end``."""
    week_starts = sequence(
        batch_start(start), batch_start(end), make_dt_interval(lit(BATCH_DAYS))
    )
    return [week for (week,) in df.select(explode(week_starts)).distinct().collect()]


class FeedHistory:
    """A feed's deduplicated rows, each with its arrival ``epoch`` and a ``batch_start`` based on ``time_column``."""

    def __init__(self, spark: SparkSession, path: str, key: str, time_column: str):
        self._key = key
        self._time = time_column
        self._table = StoredTable(spark, path, partition_by="batch_start")

    def create(self, schema: StructType | str) -> None:
        """Create an empty history table for rows of this schema if it does not exist."""
        self._table.create(
            StructType(
                [
                    *as_struct_type(schema),
                    *as_struct_type("batch_start date, epoch bigint"),
                ]
            )
        )

    def next_epoch(self) -> int:
        """Return the next epoch, for writes made outside a streaming query."""
        return self._table.next_epoch()

    def admit(self, batch_df: DataFrame, epoch: int) -> DataFrame:
        """Append and return the previously unseen rows of a micro-batch. A replay returns the same rows.

        A duplicate falls in the same week as its original, so only the micro-batch's weekly partitions are scanned.
        """
        self.create(batch_df.schema)
        weeks = overlapping_weeks(batch_df, self._time, self._time) if epoch else None
        new_rows = (
            batch_df.distinct()
            .join(self.read(weeks), self._key, "left_anti")
            .select(*batch_df.columns)
        )
        metadata_columns = {
            "batch_start": batch_start(self._time),
            "epoch": lit(epoch).cast("bigint"),
        }
        self._table.append(new_rows.withColumns(metadata_columns), epoch)
        return self.read(weeks).filter(arrived_in_epoch(epoch))

    def read(self, weeks: Iterable[date] | None = None) -> DataFrame:
        """Read the given weekly partitions (all by default), including newly appended rows."""
        return self._table.read(weeks)


def arrived_in_epoch(epoch: int) -> Column:
    """Return a predicate that matches the history rows appended by the given micro-batch."""
    return col("epoch") == epoch
