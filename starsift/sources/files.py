"""File utilities for any Hadoop-compatible file system that Spark can access."""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_FINISHED = "_FINISHED"
MARKERS = (_FINISHED, "_SUCCESS")
REPLACED = "_replaced"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> str:
    """Return the path, or raise FileNotFoundError if it is still missing after `recover_folder`."""
    if not recover_folder(spark, path):
        raise FileNotFoundError(f"Input not found: {path}")
    return path


def children(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """List the sorted names in a directory that match a glob. For a file, list its own name."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    # Join paths in the JVM: a Py4J call per entry would slow a stream as directories accumulate.
    statuses = fs.listStatus(hadoop_path, glob_filter)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return sorted(path.rpartition("/")[2] for path in joined_paths.split("\0") if path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and host, as Spark would resolve it."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as a percent-encoded URI."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def contains_any_file(spark: SparkSession, folder: str, uris: Iterable[str]) -> bool:
    """Return whether any of the URIs, in `DataFrame.inputFiles` format, is under `folder`."""
    base_uri = urlparse(full_uri(spark, folder))
    return any(
        file_uri.netloc == base_uri.netloc
        and file_uri.path.startswith(f"{base_uri.path}/")
        for file_uri in map(urlparse, uris)
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file or directory of any size to a path that does not exist yet."""
    copy_args = *_get_filesystem_and_path(spark, source), *_get_filesystem_and_path(
        spark, target
    )
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    file_util.copy(*copy_args, False, False, spark._jsc.hadoopConfiguration())


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a unique temporary path and delete it recursively on exit."""
    path = f"{prefix}-{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        _remove(spark, path)


def _remove(spark: SparkSession, own_path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, own_path)
    fs.delete(hadoop_path, True)


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path that replaces `folder` if the block succeeds.

    The old directory is kept as a backup under the sibling `REPLACED` directory. That move is the
    commit point: a failure before it leaves the old directory in place, and a failure after it
    leaves the completed staging directory for `recover_folder` to promote on the next access.
    """
    parent, name = _parent_and_name(spark, folder)
    staging_dir = (
        f"{parent}/_{name}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex}"
    )
    backup_dir = _backup_path(parent, name, staging_dir)
    try:
        yield staging_dir
        mark_finished(spark, staging_dir)
        if recover_folder(spark, folder):
            _move(spark, folder, backup_dir)
        _promote_staging_dir(spark, staging_dir, folder)
    except BaseException:
        if not exists(spark, backup_dir):
            _remove(spark, staging_dir)
        raise


def recover_folder(spark: SparkSession, folder: str) -> bool:
    """Complete any interrupted replacement and return whether the directory exists."""
    if exists(spark, folder):
        return True
    parent, name = _parent_and_name(spark, folder)
    is_staging_dir = re.compile(rf"_{re.escape(name)}-\d+T\d+-[0-9a-f]{{32}}").fullmatch
    staging_dirs = [
        f"{parent}/{n}"
        for n in children(spark, f"{parent}/", "_*")
        if is_staging_dir(n)
    ]
    for staging_dir in reversed(staging_dirs):
        if is_finished(spark, staging_dir) and exists(
            spark, _backup_path(parent, name, staging_dir)
        ):
            _promote_staging_dir(spark, staging_dir, folder)
            break
    return exists(spark, folder)


def _parent_and_name(spark: SparkSession, path: str) -> tuple[str, str]:
    parent, _, name = qualify_path(spark, path).rpartition("/")
    return parent, name


def _backup_path(parent: str, name: str, draft: str) -> str:
    """Return the backup path for the directory that the staging directory `draft` replaces."""
    return f"{parent}/{REPLACED}/{draft.removeprefix(f'{parent}/_{name}-')}-{name}"


def _promote_staging_dir(spark: SparkSession, draft: str, folder: str) -> None:
    """Move the staging directory into place, tolerating a race between a reader and the writer."""
    try:
        _move(spark, draft, folder)
    except (OSError, Py4JJavaError):
        if exists(spark, draft) or not is_finished(spark, folder):
            raise


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, target_path = _get_filesystem_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_filesystem_and_path(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Write a completion marker, since clusters may disable Spark's own `_SUCCESS` marker."""
    fs, marker_path = _get_filesystem_and_path(spark, f"{folder}/{_FINISHED}")
    fs.create(marker_path).close()


def is_finished(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{_FINISHED}")
