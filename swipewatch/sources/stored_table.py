"""A versioned table that can be overwritten, in full or by partition, while it is being read.

An in-place overwrite corrupts the table if the job fails midway, and cannot read the data it
replaces. Instead, each commit writes new files under ``data/`` and then adds a small manifest to
``versions/`` that lists the current data directories. Readers use the latest manifest.
"""

import json
import uuid
from collections.abc import Iterable, Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from swipewatch.operators.ordering import last_per_key
from swipewatch.sources.storage import FileSystem, rebalance_for_write
from swipewatch.sources.tables import as_struct_type, read_folders

RETAINED_VERSIONS = 10
MAX_FOLDERS = 64

# Maps each partition value to its data directories, relative to the table root.
Folders = dict[str, list[str]]
_UNPARTITIONED = ""
_WRITE_VERSION_COLUMN = "_written_in"


class StoredTable:
    """A Parquet table with atomic commits. Supports one writer at a time.

    ``partition_by`` names a non-null, low-cardinality column, such as a batch or a run. Rows are shuffled
    by it before writing; set ``cluster`` to false to skip the shuffle when it has only two or three values.
    A commit may record an ``epoch``, the ID of the micro-batch that produced it.

    To limit storage growth in long-running streams, a writer deletes its own data files once they have been
    unreferenced for ``RETAINED_VERSIONS`` commits. It never deletes files written by an earlier run.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        cluster: bool = True,
    ):
        self._spark = spark
        self._files = FileSystem(spark)
        self._path = path
        self._partition_by = partition_by
        self._cluster = cluster
        self._versions = Pointer(spark, f"{path}/versions")
        self._unlisted_for: dict[str, int] = {}

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._versions.get() is not None

    def next_epoch(self) -> int:
        """Return the latest commit's epoch plus one, or 0 if there is none."""
        version = self._versions.get()
        return (
            0 if version is None or version["epoch"] is None else version["epoch"] + 1
        )

    def has_epoch(self, epoch: int) -> bool:
        """Return whether a micro-batch is already committed, in which case its replay must be skipped."""
        return epoch < self.next_epoch()

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (all by default). While retained, later commits do not affect it."""
        version = self._versions.get()
        if version is None:
            raise FileNotFoundError(f"no table at {self._path}")
        folders = version["folders"]
        selected_partitions = (
            folders if partitions is None else folders.keys() & map(str, partitions)
        )
        paths = (
            f"{self._path}/{folder}"
            for partition in sorted(selected_partitions)
            for folder in folders[partition]
        )
        rows = read_folders(self._spark, StructType.fromJson(version["schema"]), paths)
        if version.get("key") and any(
            len(folders[partition]) > 1 for partition in selected_partitions
        ):
            rows = last_per_key(rows, version["key"], [_WRITE_VERSION_COLUMN])
        return rows.drop(_WRITE_VERSION_COLUMN)

    def create(self, schema: StructType | str) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._commit(as_struct_type(schema), {})

    def replace(self, rows: DataFrame, epoch: int | None = None) -> None:
        """Overwrite the entire table with ``rows``."""
        self._commit(rows.schema, self._write(rows), epoch)

    def replace_partitions(
        self, rows: DataFrame, partitions: Iterable = (), epoch: int | None = None
    ) -> None:
        """Overwrite the partitions present in ``rows`` or listed in ``partitions``, leaving the others unchanged."""
        replaced_partitions = set(map(str, partitions))
        retained_folders = {
            partition: folders
            for partition, folders in self._folders().items()
            if partition not in replaced_partitions
        }
        self._commit(rows.schema, retained_folders | self._write(rows), epoch)

    def append(self, rows: DataFrame, epoch: int, key: Sequence[str] = ()) -> None:
        """Append a micro-batch idempotently, skipping it if its epoch is already committed.

        With a ``key``, new rows supersede earlier rows with the same key (merge-on-read).
        A partition that has reached ``MAX_FOLDERS`` directories is compacted into one as part of the write.
        """
        if self.has_epoch(epoch):
            return
        if key:
            rows = rows.withColumn(_WRITE_VERSION_COLUMN, lit(epoch).cast("bigint"))
        folders = self._folders()
        if partitions_to_compact := [
            partition
            for partition, paths in folders.items()
            if len(paths) >= MAX_FOLDERS
        ]:
            rows = rows.unionByName(
                self.read(partitions_to_compact), allowMissingColumns=bool(key)
            )
            rows = last_per_key(rows, key, [_WRITE_VERSION_COLUMN]) if key else rows
            folders = {
                partition: paths
                for partition, paths in folders.items()
                if partition not in partitions_to_compact
            }
        for partition, new_folders in self._write(rows).items():
            folders.setdefault(partition, []).extend(new_folders)
        self._commit(rows.schema, folders, epoch, key)

    def partitions_of(self, rows: DataFrame) -> list:
        """Return the distinct partition values in ``rows``."""
        if self._partition_by is None:
            return [_UNPARTITIONED]
        return [
            partition
            for (partition,) in rows.select(self._partition_by).distinct().collect()
        ]

    def upsert(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Upsert rows by ``key``, rewriting only the affected partitions."""
        self.create(rows.schema)
        unchanged_df = self.read(self.partitions_of(rows)).join(
            rows, list(key), "left_anti"
        )
        self.replace_partitions(rows.unionByName(unchanged_df))

    def _folders(self) -> Folders:
        return (self._versions.get() or {"folders": {}})["folders"]

    def _write(self, rows: DataFrame) -> Folders:
        write_dir = self._files.new_folder(f"{self._path}/data/")
        self._unlisted_for[write_dir] = 0
        target_path = f"{write_dir}/rows"
        relative_path = target_path.removeprefix(f"{self._path}/")
        if self._partition_by is None:
            rows.write.parquet(target_path)
            return {_UNPARTITIONED: [relative_path]}
        rows = rebalance_for_write(rows, self._partition_by) if self._cluster else rows
        rows.withColumn("part", col(self._partition_by)).write.partitionBy(
            "part"
        ).parquet(target_path)
        return {
            partition: [f"{relative_path}/{name}"]
            for partition, name in self._files.partitions(target_path).items()
        }

    def _commit(
        self,
        schema: StructType,
        folders: Folders,
        epoch: int | None = None,
        key: Sequence[str] = (),
    ) -> None:
        self._versions.set(
            {
                "epoch": epoch,
                "key": list(key),
                "folders": folders,
                "schema": schema.jsonValue(),
            }
        )
        referenced_folders = {
            f"{self._path}/{folder.partition('/rows')[0]}"
            for folder in chain(*folders.values())
        }
        for folder in self._unlisted_for.keys() - referenced_folders:
            self._unlisted_for[folder] += 1
            if self._unlisted_for[folder] > RETAINED_VERSIONS:
                del self._unlisted_for[folder]
                self._files.discard(folder)


class Pointer:
    """A small, atomically updated JSON value in shared storage, such as a cursor or a table manifest."""

    def __init__(self, spark: SparkSession, folder: str):
        self._files = FileSystem(spark)
        self._folder = folder
        self._count = max(
            (int(name.removesuffix(".json")) + 1 for name in self._files.names(folder)),
            default=0,
        )

    def get(self) -> dict | None:
        """Return the latest value, or None if none has been set."""
        count = self._count_values()
        return (
            json.loads(self._files.first_line(self._file(count - 1))) if count else None
        )

    def set(self, value: dict) -> None:
        """Set a new value. Previous values remain in the directory as history."""
        self._files.write_line(self._file(self._count_values()), json.dumps(value))

    def _file(self, version: int) -> str:
        return f"{self._folder}/{version:012d}.json"

    def _count_values(self) -> int:
        while self._files.exists(self._file(self._count)):
            self._count += 1
        return self._count


class CsvExport:
    """A versioned export of CSV files with headers. Each export atomically replaces the previous one in full."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._versions = Pointer(spark, f"{path}/versions")

    def replace(self, rows: DataFrame, *partition_by: str) -> None:
        """Write ``rows`` as the new export, partitioned by the ``partition_by`` columns."""
        folder = f"data/{uuid.uuid4().hex}"
        writer = rebalance_for_write(rows, *partition_by).write.partitionBy(
            *partition_by
        )
        writer.csv(f"{self._path}/{folder}", header=True)
        self._versions.set({"folder": folder, "schema": rows.schema.jsonValue()})

    def folder(self) -> str:
        """Return the directory of the current export."""
        return f"{self._path}/{self._current()['folder']}"

    def read(self) -> DataFrame:
        """Read the current export."""
        version = self._current()
        schema = StructType.fromJson(version["schema"])
        return self._spark.read.csv(
            f"{self._path}/{version['folder']}", schema, header=True
        )

    def _current(self) -> dict:
        version = self._versions.get()
        if version is None:
            raise FileNotFoundError(f"no export at {self._path}")
        return version
