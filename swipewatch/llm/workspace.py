"""Intermediate tables for operators that make several passes over a corpus."""

import gc
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from swipewatch.sources.storage import FileSystem, read_with_schema_of, work_folder

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def free_finished_queries(spark: SparkSession) -> None:
    """Run Python and JVM garbage collection to free the plans and broadcasts of unreferenced queries.

    Spark frees a broadcast only after the JVM collects its handle, which Python may hold in a reference cycle. The JVM
    tends to grow the heap rather than collect, so a long series of queries fills it even when little is in use.
    """
    gc.collect()
    spark._jvm.System.gc()


class Workspace:
    """Manages intermediate tables in shared cluster storage, which truncate lineage and survive executor loss.

    A table's shuffle files are deleted once it is written, and the table itself when it is released or the
    ``with`` block exits. An operator's peak disk usage is therefore that of its largest step, not the sum of all steps.
    """

    def __init__(self, spark: SparkSession):
        self._files = FileSystem(spark)
        self._root = work_folder(spark)
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.release(*self._folders)

    def store(self, rows: DataFrame, **parquet_options: str) -> DataFrame:
        """Materialize ``rows`` as Parquet and return a DataFrame that reads them back."""
        folder = self._files.new_folder(f"{self._root}/")
        with setting(rows.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
            rows.write.options(**{"compression": "zstd", **parquet_options}).parquet(
                f"{folder}/rows"
            )
        stored_df = read_with_schema_of(rows, f"{folder}/rows")
        self._folders[stored_df] = folder
        return stored_df

    def store_in_shards(
        self, rows: DataFrame, num_shards: int, key: str, **parquet_options: str
    ) -> DataFrame:
        """Store rows already partitioned by ``repartition(num_shards, key)``, so that grouping by key needs no shuffle.

        Spark only recognizes this partitioning for a bucketed table in its catalog. The table is external and is
        dropped immediately; the returned DataFrame retains its files and bucketing.
        """
        spark = rows.sparkSession
        table_name = f"swipewatch_{uuid.uuid4().hex}"
        folder = self._files.new_folder(f"{self._root}/")
        writer = rows.write.options(**parquet_options).bucketBy(num_shards, key)
        # Each task writes one shard. Allowing a second concurrent writer stops Spark from sorting rows by shard first.
        with setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"), setting(
            spark, _MAX_WRITERS_SETTING, "2"
        ):
            writer.saveAsTable(
                table_name, "parquet", path=self._files.qualified(f"{folder}/rows")
            )
        try:
            stored_df = spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE {table_name}")
        self._folders[stored_df] = folder
        return stored_df

    def keep(self, rows: DataFrame) -> DataFrame:
        """Store ``rows`` for the lifetime of the application, exempt from workspace cleanup."""
        stored_df = self.store(rows)
        del self._folders[stored_df]
        return stored_df

    def release(self, *tables: DataFrame) -> None:
        """Delete tables returned by ``store``."""
        for table in tables:
            self._files.discard(self._folders.pop(table))
