"""Folders on any Hadoop file system, and versioned outputs that are replaced without deleting data.

A versioned output is a folder of numbered versions (`v000001`, `v000002`, ...). Readers use the
highest version with a `_SUCCESS` marker, so a failed run never corrupts the previous result.
"""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from codeloom.sources.tables import GRAPH_COMPRESSION, empty_table

_VERSION_PATTERN = re.compile(r"v(\d{6,})")


class Folder:
    """A Hadoop path wrapper that exposes the file system operations the writers need."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._file_system = self._location.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self._location.getName()

    @property
    def uri(self) -> str:
        """The fully qualified URI, including scheme and host, so it resolves the same way on every node."""
        return self._file_system.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def is_complete(self) -> bool:
        """Return whether this folder has the `_SUCCESS` marker of a finished Spark write."""
        return self._file_system.exists(self._location.suffix("/_SUCCESS"))

    def names(self) -> list[str]:
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._location)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        return self._file_system.getContentSummary(self._location).getLength()

    def read_text(self) -> str:
        with closing(self._file_system.open(self._location)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, text: str) -> None:
        """Write a small text file to this path, failing if it already exists."""
        with closing(self._file_system.create(self._location, False)) as stream:
            stream.write(text.encode())

    def versions(self) -> Iterator["Folder"]:
        """Return all versions, including incomplete ones, newest first."""
        return map(self._version, reversed(self._version_numbers()))

    def current_version(self) -> "Folder | None":
        """Return the latest complete version, or None if there is none."""
        return next(
            (version for version in self.versions() if version.is_complete()), None
        )

    def next_version(self) -> "Folder":
        """Return the output folder for the next version."""
        return self._version(max(self._version_numbers(), default=0) + 1)

    def superseded_versions(self) -> list[str]:
        """Return the paths of versions older than the current one, for use by a retention policy."""
        current = self.current_version()
        paths = [version.path for version in self.versions()][::-1]
        return paths[: paths.index(current.path)] if current else []

    def _version(self, number: int) -> "Folder":
        return self / f"v{number:06d}"

    def _version_numbers(self) -> list[int]:
        return sorted(
            int(match[1])
            for match in map(_VERSION_PATTERN.fullmatch, self.names())
            if match
        )


class ScratchFolder(Folder):
    """A temporary folder, created on construction and deleted by `discard` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def discard(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def resolve_current_path(spark: SparkSession, path: str) -> str:
    """Return the path of an output's current version, or `path` itself if it has no complete version."""
    folder = Folder(spark, path)
    return (folder.current_version() or folder).path


def read_current(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the current version of a Parquet table, or return an empty DataFrame if none has been written."""
    version = Folder(spark, path).current_version()
    return (
        spark.read.schema(schema).parquet(version.path)
        if version
        else empty_table(spark, schema)
    )


def replace(spark: SparkSession, path: str, write_fn: Callable[[str], None]) -> str:
    """Write the next version of the output at `path` with `write_fn` and return that version's path."""
    version = Folder(spark, path).next_version()
    write_fn(version.path)
    if not version.is_complete():
        raise RuntimeError(
            f"{version.path} has no _SUCCESS marker; the output committer must write one"
        )
    return version.path


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new version of the Parquet table at `path` and read it back."""
    spark = rows.sparkSession
    version_path = replace(
        spark, path, rows.write.option("compression", GRAPH_COMPRESSION).parquet
    )
    return spark.read.schema(rows.schema).parquet(version_path)


def replace_json(rows: DataFrame, path: str) -> DataFrame:
    """Write a new version of the JSON Lines report at `path` and read it back."""
    spark = rows.sparkSession
    version_path = replace(
        spark, path, rows.write.option("ignoreNullFields", "false").json
    )
    return spark.read.schema(rows.schema).option("mode", "FAILFAST").json(version_path)
