"""Shared storage: working directories, intermediate tables and write-once batch partitions.

Paths go through the Hadoop FileSystem API, so they can be any URI that the cluster can write to.
Nothing is overwritten in place, and a run only deletes directories that it created.
"""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from swipewatch.sources.tables import read_folders


class FileSystem:
    """Wrapper around the Hadoop FileSystem API, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._conf = spark._jsc.hadoopConfiguration()
        self._made: set[str] = set()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its file system scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def partitions(self, table_path: str) -> dict[str, str]:
        """Map partition values to directory names for a table written with ``partitionBy``."""
        return {
            unquote(name.partition("=")[2]): name
            for name in self.names(table_path)
            if "=" in name
        }

    def first_line(self, path: str) -> str | None:
        """Read the first line of a text file."""
        fs, hadoop_path = self._locate(path)
        stream_reader = self._jvm.java.io.InputStreamReader(
            fs.open(hadoop_path), "UTF-8"
        )
        with closing(self._jvm.java.io.BufferedReader(stream_reader)) as reader:
            return reader.readLine()

    def write_line(self, path: str, line: str) -> None:
        """Atomically create a single-line file. The path must not already exist."""
        with self.staging(path.rpartition("/")[0]) as staging_dir:
            fs, hadoop_path = self._locate(f"{staging_dir}/line")
            with closing(fs.create(hadoop_path)) as stream:
                stream.write(f"{line}\n".encode())
            self.move({f"{staging_dir}/line": path})

    def refuse_existing(self, *paths: str) -> None:
        """Raise ``FileExistsError`` if any of the paths exists."""
        if existing_paths := [path for path in paths if self.exists(path)]:
            raise FileExistsError(f"refusing to overwrite {', '.join(existing_paths)}")

    def move(self, targets_by_source: Mapping[str, str]) -> None:
        """Rename each source path to its target. If any target already exists, nothing is moved."""
        self.refuse_existing(*targets_by_source.values())
        for source, target in targets_by_source.items():
            fs, hadoop_path = self._locate(target)
            fs.mkdirs(hadoop_path.getParent())
            if not fs.rename(self._path(source), hadoop_path):
                raise OSError(f"could not move {source} to {target}")

    def new_folder(self, prefix: str) -> str:
        """Create a directory whose path is ``prefix`` followed by a random suffix."""
        directory = f"{prefix}{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(directory)
        fs.mkdirs(hadoop_path)
        self._made.add(directory)
        return directory

    def discard(self, directory: str) -> None:
        """Delete a directory that this instance created with ``new_folder``. Any other path raises ``KeyError``."""
        self._made.remove(directory)
        fs, hadoop_path = self._locate(directory)
        fs.delete(hadoop_path, True)

    @contextmanager
    def staging(self, parent_dir: str) -> Iterator[str]:
        """Yield a staging directory that is hidden from readers of ``parent_dir`` and deleted when the block exits."""
        staging_dir = self.new_folder(f"{parent_dir}/_staging-")
        try:
            yield staging_dir
        finally:
            self.discard(staging_dir)

    def scratch(self, parent_dir: str) -> str:
        """Create a temporary directory that is deleted when the application exits."""
        directory = self.new_folder(f"{parent_dir}/swipewatch-")
        fs, hadoop_path = self._locate(directory)
        fs.deleteOnExit(hadoop_path)
        return directory


def shared_folder(spark: SparkSession) -> str:
    """The folder, reachable by every executor, that the cluster names in ``spark.checkpoint.dir``.

    Only a local session, whose executors share one machine, may do without the setting.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="swipewatch-"))
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a new temporary directory that is deleted when the application exits."""
    return output_dir or FileSystem(spark).scratch(shared_folder(spark))


def rebalance_for_write(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Shuffle rows by the partition columns, so that not every task writes a small file to every partition.

    Unlike ``repartition``, rebalancing splits a large partition across as many tasks as its size requires.
    """
    return rows.hint("rebalance", *partition_by) if partition_by else rows


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path exists."""
    rebalance_for_write(rows, *partition_by).write.partitionBy(*partition_by).parquet(
        path
    )
    return read_with_schema_of(rows, path)


def read_with_schema_of(rows: DataFrame, path: str) -> DataFrame:
    """Read the Parquet table at ``path`` with the schema and column order of ``rows``."""
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Compute a DataFrame once by writing it to shared storage and reading it back.

    This truncates the lineage, survives executor loss and gives the optimizer accurate size statistics.
    """
    return write_table(rows, f"{work_folder(rows.sparkSession)}/rows", *partition_by)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame in memory or on disk for the duration of the block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def add_batches(
    rows: DataFrame, table_path: str, batch_column: str, keep_existing: bool = False
) -> DataFrame:
    """Add one Parquet partition per batch to a table and read those batches back.

    Each partition is published atomically. If any already exists, nothing is written, unless
    ``keep_existing`` is set for a resumed job, in which case only the missing partitions are added.
    """
    spark = rows.sparkSession
    fs = FileSystem(spark)
    if not keep_existing and (existing_partitions := fs.partitions(table_path)):
        batch_value = col(batch_column).cast("string")
        conflicts = (
            rows.select(batch_value)
            .filter(batch_value.isin(list(existing_partitions)))
            .take(1)
        )
        fs.refuse_existing(
            *(f"{table_path}/{existing_partitions[value]}" for (value,) in conflicts)
        )
    with fs.staging(table_path) as staging_dir:
        rebalance_for_write(rows, batch_column).write.partitionBy(batch_column).parquet(
            f"{staging_dir}/rows"
        )
        partition_dirs = fs.names(f"{staging_dir}/rows")
        skipped_dirs = fs.names(table_path) if keep_existing else []
        fs.move(
            {
                f"{staging_dir}/rows/{name}": f"{table_path}/{name}"
                for name in partition_dirs
                if name not in skipped_dirs
            }
        )
    paths = (f"{table_path}/{name}" for name in partition_dirs)
    return read_folders(spark, rows.schema, paths, basePath=table_path).select(
        *rows.columns
    )
