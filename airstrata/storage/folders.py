"""Output directories on any Hadoop-compatible file system.

Tables and JSON documents are written to a hidden staging path and then renamed, so readers never see
partial output. Nothing is ever overwritten, and only a run's own temporary directories are deleted.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airstrata.session import run_concurrently
from airstrata.storage.checkpoints import shared_folder


@dataclass(frozen=True)
class Location:
    """A directory or file path. ``location / name`` returns a child location."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _hadoop_path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> Any:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme that Spark resolves for this path."""
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory is missing."""
        entries = (
            self._file_system.listStatus(self._hadoop_path) if self.exists() else []
        )
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def size(self) -> int:
        """Return the total size in bytes."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def read_table(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the Parquet table at this path."""
        return self.spark.read.load(self.path, format="parquet", schema=schema)

    def write_table(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write ``df`` to this path as Parquet, partitioned by the ``partition_by`` columns."""
        self._publish(
            lambda staging: df.write.parquet(
                staging.path, partitionBy=list(partition_by)
            )
        )

    def save(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` to this path and read it back."""
        self.write_table(df, partition_by)
        saved_df = self.read_table(df.schema)
        return saved_df.selectExpr(*df.columns) if partition_by else saved_df

    def load_or_save(
        self,
        schema: StructType | str,
        build_fn: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Read the table at this path, building and writing it first if it does not exist."""
        if not self.exists():
            self.write_table(build_fn(), partition_by)
        return self.read_table(schema)

    def write_tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Write tables concurrently, each to a subdirectory with its name."""
        run_concurrently(
            self.spark,
            *(partial((self / name).write_table, df) for name, df in tables.items()),
        )

    def read_json(self) -> Any:
        """Read a small JSON document from this path."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, document: Any) -> None:
        """Write a small JSON document to this path without starting a Spark job."""

        def write(staging: Location) -> None:
            stream = self._file_system.create(staging._hadoop_path, False)
            try:
                stream.write(json.dumps(document).encode())
            finally:
                stream.close()

        self._publish(write)

    def claim(self, **settings: Any) -> "Location":
        """Save the run's settings in this directory, or validate them against those of a previous run."""
        settings_file = self / "settings.json"
        requested = json.loads(json.dumps(settings, default=str))
        if not settings_file.exists():
            settings_file.write_json(requested)
        elif (stored := settings_file.read_json()) != requested:
            raise ValueError(f"{self.path} holds a run with other settings: {stored}")
        return self

    def _publish(self, write_fn: Callable[["Location"], None]) -> None:
        if self.exists():
            raise FileExistsError(
                f"{self.path} already exists; choose a new output folder"
            )
        parent = Location(
            self.spark,
            self._file_system.makeQualified(self._hadoop_path).getParent().toString(),
        )
        staging = parent / f"_draft-{uuid.uuid4().hex}"
        write_fn(staging)
        if self.exists() or not self._file_system.rename(
            staging._hadoop_path, self._hadoop_path
        ):
            raise OSError(f"could not publish {staging.path} as {self.path}")


def output_folder(spark: SparkSession, path: str | None, job: str) -> Location:
    """Return a job's output directory: ``path`` if given, otherwise a unique path under the shared directory."""
    if path is not None:
        return Location(spark, str(path))
    return Location(spark, shared_folder(spark)) / f"{job}-{uuid.uuid4().hex}"


def resumable_folder(
    spark: SparkSession, path: str | None, job: str, **settings: Any
) -> Location:
    """Return an output directory from which a later run with the same settings can resume."""
    return output_folder(spark, path, job).claim(job=job, **settings)


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[Location]:
    """Create a temporary directory accessible to all executors and delete it on exit."""
    folder = output_folder(spark, None, "scratch")
    folder._file_system.mkdirs(folder._hadoop_path)
    try:
        yield folder
    finally:
        folder._file_system.delete(folder._hadoop_path, True)
