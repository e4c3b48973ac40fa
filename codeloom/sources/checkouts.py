"""Distributed listing, reading and writing of repository checkouts on a shared file system.

Spark's built-in file sources skip empty files and names that start with `_` or `.`, which would drop
every `__init__.py`. A checkouts DataFrame has the columns `repo`, `commit_sha` and `root`.
"""

import os
import posixpath
import re
from collections.abc import Collection, Iterator
from functools import partial

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    exists,
    explode,
    lit,
    octet_length,
    sha2,
    to_json,
    when,
)

from codeloom.functions import paths
from codeloom.operators.corpus import ALL_PYTHON_FILES, FileSelection, select_files
from codeloom.operators.relational import spread, union_all
from codeloom.operators.rowwise import flat_map_rows
from codeloom.schemas import (
    BINARY,
    BOOLEAN,
    SNAPSHOT_KEY,
    SNAPSHOT_FILE_KEY,
    SOURCE_FILE_SCHEMA,
    STRING,
    TIMESTAMP_NTZ,
    struct,
)
from codeloom.sources.folders import Folder
from codeloom.workspace import checkpoint

CHECKOUT_SCHEMA = struct(repo=STRING, commit_sha=STRING, root=STRING)
# Placeholder for the files in a folder that cannot be listed. Reading it fails, which produces an error event.
UNLISTED_FILES = "*.py"
_ENTRY_SCHEMA = struct(file_path=STRING, is_folder=BOOLEAN)
_MAX_NAME_BYTES = 255
# Other errors may be transient, so they fail the task and Spark retries it.
_UNREADABLE_FILE_ERRORS = (FileNotFoundError, PermissionError)


class FileSystemCache(dict):
    """Resolves fully qualified root URIs to a file system and path, caching one connection per host and task."""

    def __missing__(self, host: str) -> tuple[fs.FileSystem, str]:
        self[host] = fs.FileSystem.from_uri(
            f"{host or 'file://'}/".replace("s3a://", "s3://")
        )
        return self[host]

    def locate(self, root: str, path: str) -> tuple[fs.FileSystem, str]:
        host, folder = re.fullmatch(
            r"(?:file:(?://)?|(\w+://[^/]*))(.*)", root, re.DOTALL
        ).groups("")
        file_system, prefix = self[host]
        return file_system, f"{prefix.rstrip('/')}{folder.rstrip('/')}/{path}"


def _list_entries(
    file_system: fs.FileSystem, location: str
) -> Iterator[tuple[str, bool]]:
    """Yield `(name, is_folder)` for each file and subfolder, skipping symlinked folders."""
    for entry in file_system.get_file_info(fs.FileSelector(location)):
        try:
            name = entry.base_name
        except UnicodeDecodeError as error:
            # The file cannot be opened by its lossily decoded name, so it is reported as unreadable.
            name = error.object.decode(errors="replace")
        if entry.type == fs.FileType.File:
            yield name, False
        elif entry.type == fs.FileType.Directory:
            if not (
                isinstance(file_system, fs.LocalFileSystem)
                and os.path.islink(location + name)
            ):
                yield name, True


def _walk(
    roots: FileSystemCache, skipped: Collection[str], budget: int, root: str, start: str
) -> Iterator[tuple]:
    """Traverse up to `budget` folders from `start`, yielding their files and then any pending folders."""
    pending_folders = [start]
    while pending_folders and budget:
        folder, budget = pending_folders.pop(), budget - 1
        try:
            for name, is_folder in _list_entries(*roots.locate(root, folder)):
                if not is_folder:
                    yield folder + name, False
                elif name not in skipped:
                    pending_folders.append(f"{folder}{name}/")
        except _UNREADABLE_FILE_ERRORS:
            if not folder:
                raise
            yield folder + UNLISTED_FILES, False
    yield from ((folder, True) for folder in pending_folders)


def _read_file(roots: FileSystemCache, root: str, path: str) -> Iterator[tuple]:
    file_system, location = roots.locate(root, path)
    try:
        with file_system.open_input_file(location) as file:
            content = file.read()
    except _UNREADABLE_FILE_ERRORS:
        content = None
    yield (content,)


def _write(
    roots: FileSystemCache, root: str, path: str, content: bytes
) -> Iterator[tuple]:
    file_system, location = roots.locate(root, path)
    file_system.create_dir(posixpath.dirname(location))
    with file_system.open_output_stream(location, compression=None) as file:
        file.write(content)
    yield (root,)


def _qualify_root_uri(root: Column, spark: SparkSession) -> Column:
    """Fully qualify `root`. Paths without a scheme use the default file system, not each executor's local disk."""
    fs_root_uri, working_dir_uri = (
        Folder(spark, path).uri.removesuffix("/") for path in ["/", "."]
    )
    prefix = (
        when(root.rlike(r"\A\w+:/"), "")
        .when(root.startswith("/"), fs_root_uri)
        .otherwise(f"{working_dir_uri}/")
    )
    return concat(prefix, root)


def list_files(
    checkouts: DataFrame,
    selection: FileSelection = ALL_PYTHON_FILES,
    folders_per_step: int = 500,
) -> DataFrame:
    """List the files matching `selection` in each checkout, skipping excluded and symlinked folders.

    Each traversal lists at most `folders_per_step` folders. The remaining folders are repartitioned
    across the cluster for the next iteration, so a large checkout is listed by many tasks in parallel.
    """
    walk = partial(
        _walk, FileSystemCache(), frozenset(selection.directories), folders_per_step
    )
    initial_columns = {
        "root": _qualify_root_uri(col("root"), checkouts.sparkSession),
        "file_path": lit(""),
    }
    pending_folders = checkouts.withColumns(initial_columns)
    listings = []
    while not listings or not pending_folders.isEmpty():
        entries = flat_map_rows(
            spread(pending_folders, "root", "file_path"),
            CHECKOUT_SCHEMA.names,
            ["root", "file_path"],
            walk,
            _ENTRY_SCHEMA,
        )
        listings.append(checkpoint(entries))
        pending_folders = listings[-1].filter("is_folder")
    return select_files(
        union_all(listings).filter(~col("is_folder")).drop("is_folder"), selection
    )


def read_files(files: DataFrame, event_time: Column) -> DataFrame:
    """Read the listed files into source file rows. Content is null if a file is missing or permission is denied."""
    files = files.withColumn("root", _qualify_root_uri(col("root"), files.sparkSession))
    timestamped_files = spread(files, "root", "file_path").withColumn(
        "event_time", event_time.cast(TIMESTAMP_NTZ)
    )
    read = partial(_read_file, FileSystemCache())
    return flat_map_rows(
        timestamped_files,
        SOURCE_FILE_SCHEMA.names[:-1],
        ["root", "file_path"],
        read,
        struct(content=BINARY),
    )


def write_checkouts(sources: DataFrame, output_folder: str) -> DataFrame:
    """Write each snapshot as a directory tree under `output_folder` and return the checkouts DataFrame.

    Skip files with null content and paths that are invalid or would escape the checkout root.
    """
    path = col("file_path")
    is_invalid_path = exists(
        paths.split_path(path),
        lambda segment: segment.isin("", ".", "..")
        | segment.contains("\0")
        | (octet_length(segment) > _MAX_NAME_BYTES),
    )
    folders = sources.select(
        *SNAPSHOT_KEY, explode(paths.enclosing_folders(path)).alias("as_folder")
    ).distinct()
    valid_files = (
        sources.filter(col("content").isNotNull() & ~is_invalid_path)
        .select(*SNAPSHOT_FILE_KEY, "content")
        .distinct()
        .withColumn("as_folder", concat(path, lit("/")))
        .join(folders, [*SNAPSHOT_KEY, "as_folder"], "left_anti")
    )
    root = concat(
        _qualify_root_uri(lit(f"{output_folder}/"), sources.sparkSession),
        sha2(to_json(array(*SNAPSHOT_KEY)), 256),
    )
    write = partial(_write, FileSystemCache())
    checkouts = flat_map_rows(
        spread(valid_files, *SNAPSHOT_FILE_KEY),
        SNAPSHOT_KEY,
        [root, path, "content"],
        write,
        struct(root=STRING),
    )
    return checkpoint(checkouts.distinct())
