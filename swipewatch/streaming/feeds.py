"""Helpers for reading tables as streams and running streaming queries with exactly-once semantics.

Payments can arrive weeks late, and duplicates later still, yet none may be dropped or double-counted. Queries
therefore use no watermark and state never expires. State is stored on disk in RocksDB rather than on the heap.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from swipewatch.sources.storage import FileSystem, read_with_schema_of
from swipewatch.sources.stored_table import StoredTable
from swipewatch.sources.tables import Table

MicroBatchJob = Callable[[DataFrame, int], None]

# Set TRIGGER_SETTING to an interval such as "1 minute" to keep a job running instead of stopping once caught up.
TRIGGER_SETTING = "spark.swipewatch.trigger"
TRIGGER_BYTES_SETTING = "spark.swipewatch.maxBytesPerTrigger"
DEFAULT_TRIGGER_BYTES = 64 << 30

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = Lock()
# Sized so that a full micro-batch written to a single partition produces 256 MB files.
_MAX_WRITERS_PER_FOLDER = DEFAULT_TRIGGER_BYTES >> 28


def read_raw_stream(
    spark: SparkSession, table: Table, data_dir: str, *columns: str
) -> DataFrame:
    """Stream the table's deduplication key and ``columns``, including duplicates. Files are read regardless of age."""
    reader = spark.readStream.schema(table.schema).options(
        maxBytesPerTrigger=spark.conf.get(
            TRIGGER_BYTES_SETTING, str(DEFAULT_TRIGGER_BYTES)
        ),
        maxFileAge="36500d",
    )
    # The streaming file source rejects a path to a single file, but accepts a glob pattern that matches one.
    return reader.parquet(f"{data_dir}/{{{table.name}}}.parquet").select(
        *table.copy_key, *columns
    )


def deduplicate_stream(stream: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Keep the first row to arrive for each key. The state store holds only the keys.

    Unlike in a batch query, streaming ``dropDuplicates`` shuffles every duplicate to the task that owns the key. Each
    Arrow batch is therefore deduplicated before the shuffle, so a producer in a retry loop cannot overload that task.
    """
    key_columns = list(key_columns)

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_columns)).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed_keys.group_by(
                key_columns, use_threads=False
            ).aggregate([("_row", "min")])
            yield batch.take(first_indices["_row_min"].to_numpy())

    return stream.mapInArrow(deduplicate_arrow_batches, stream.schema).dropDuplicates(
        key_columns
    )


def read_deduplicated_stream(
    spark: SparkSession, table: Table, data_dir: str, *columns: str
) -> DataFrame:
    """Like ``read_raw_stream``, but with duplicates removed."""
    return deduplicate_stream(
        read_raw_stream(spark, table, data_dir, *columns), table.copy_key
    )


def repartition_for_write(
    stream: DataFrame, id_column: str, *partition_by: str
) -> DataFrame:
    """Spread each output partition over a bounded number of tasks, as stateful streams cannot rebalance by size."""
    num_writers = min(
        stream.sparkSession.sparkContext.defaultParallelism, _MAX_WRITERS_PER_FOLDER
    )
    return stream.repartition(
        *partition_by, pmod(xxhash64(id_column), lit(num_writers))
    )


def append_to_table(
    stream: DataFrame, folder: str, name: str, *partition_by: str
) -> DataFrame:
    """Append a stream exactly once to the Parquet table ``name`` in ``folder``, and return that table."""
    path = f"{folder}/{name}"
    _run_query(
        stream.sparkSession,
        stream.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by),
        folder,
        name,
    )
    return read_with_schema_of(stream, path)


def for_each_micro_batch(
    stream: DataFrame,
    folder: str,
    name: str,
    batch_fn: MicroBatchJob,
    mode: str = "append",
) -> None:
    """Call ``batch_fn(batch_df, epoch)`` for each micro-batch. The last one may be replayed after a failure."""
    _run_query(
        stream.sparkSession,
        stream.writeStream.outputMode(mode).foreachBatch(batch_fn),
        folder,
        name,
    )


def with_staging_table(
    spark: SparkSession, folder: str, batch_fn: MicroBatchJob
) -> MicroBatchJob:
    """Wrap ``batch_fn`` so that each micro-batch of a stateful stream is first materialized to a staging table.

    State is then updated exactly once no matter how often the rows are read, and those reads use
    adaptive query execution, which Spark disables in stateful streams.
    """

    def stage_and_apply(batch_df: DataFrame, epoch: int) -> None:
        with FileSystem(spark).staging(folder) as staging_dir:
            batch_df.write.parquet(f"{staging_dir}/rows")
            batch_fn(
                spark.read.schema(batch_df.schema).parquet(f"{staging_dir}/rows"), epoch
            )

    return stage_and_apply


def upsert_aggregates(
    aggregates: DataFrame, folder: str, name: str, key_columns: Sequence[str]
) -> DataFrame:
    """Upsert a streaming aggregation by key into the table ``name`` in ``folder``, and return that table.

    Each micro-batch writes only the rows that changed. Periodic compaction removes superseded rows.
    """
    spark = aggregates.sparkSession
    table = StoredTable(spark, f"{folder}/{name}")
    table.create(aggregates.schema)
    upsert_batch = with_staging_table(
        spark,
        folder,
        lambda batch_df, epoch: table.append(batch_df, epoch, key_columns),
    )
    for_each_micro_batch(aggregates, folder, name, upsert_batch, mode="update")
    return table.read()


def _run_query(
    spark: SparkSession, writer: DataStreamWriter, folder: str, name: str
) -> None:
    interval = spark.conf.get(TRIGGER_SETTING, None)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _QUERY_START_LOCK, _default_state_settings(spark):
        query = writer.option(
            "checkpointLocation", f"{folder}/checkpoints/{name}"
        ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _default_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state settings. A query copies the session config when it starts."""
    defaults = dict(_STATE_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        # Each shuffle partition has its own state store, and Spark's default of 200 is too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
