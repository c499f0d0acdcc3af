"""Helpers for paths, small files and success markers on any filesystem that Spark supports."""

import os
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession

# By default, a file stream ignores files more than a week older than the latest one it has seen.
UNLIMITED_FILE_AGE = "36500d"

# Files and folders created by this run. Only these may be deleted.
_made: set[str] = set()
_UNIQUE_FOLDER_PATTERN = re.compile(r"[^=]+-[0-9a-f]{32}")


def join_path(root: str, *parts: str) -> str:
    return "/".join([str(root).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def get_folder_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the files under ``path``, or 0 if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        filesystem.getContentSummary(hadoop_path).getLength()
        if filesystem.exists(hadoop_path)
        else 0
    )


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a batch success marker or a streaming commit log."""
    return any(
        exists(spark, join_path(path, marker))
        for marker in ("_SUCCESS", "_spark_metadata")
    )


def fingerprint_folder(spark: SparkSession, path: str) -> str:
    """Return a fingerprint for detecting files added, removed or replaced at or under ``path``."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = filesystem.getContentSummary(hadoop_path)
    status = filesystem.getFileStatus(hadoop_path)
    return (
        f"{summary.getFileCount()}-{summary.getLength()}-{status.getModificationTime()}"
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, as required by executor tasks."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_file_if_absent(spark: SparkSession, path: str, content: bytes) -> bool:
    """Atomically create a small file unless it exists, and return whether it was created.

    Exactly one concurrent writer succeeds on a local disk or on a filesystem with an atomic,
    non-overwriting rename, such as HDFS. Object stores without that guarantee need a single writer.
    """
    filesystem, target = _resolve_hadoop_path(spark, path)
    is_local = filesystem.getScheme() == "file"
    filesystem = filesystem.getRawFileSystem() if is_local else filesystem
    temp_path = target.suffix(f".{uuid.uuid4().hex}.draft")
    stream = filesystem.create(temp_path)
    try:
        stream.write(content)
    finally:
        stream.close()
    try:
        # A local rename would overwrite an existing target, whereas a hard link fails.
        if is_local:
            os.link(
                *(filesystem.pathToFile(file).getPath() for file in (temp_path, target))
            )
        elif not filesystem.rename(temp_path, target):
            raise (FileExistsError if filesystem.exists(target) else OSError)(path)
    except FileExistsError:
        return False
    finally:
        filesystem.delete(temp_path, False)
    _made.add(path)
    return True


def allocate_unique_folder(root: str, prefix: str) -> str:
    """Return a unique folder name under ``root`` that this run is allowed to :func:`discard`."""
    name = f"{prefix}-{uuid.uuid4().hex}"
    _made.add(join_path(root, name))
    return name


def discard(spark: SparkSession, path: str) -> bool:
    """Delete ``path`` if this run created it or its parent, and return whether it is now absent."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    parent, _, name = path.rpartition("/")
    if path in _made or (parent in _made and name.strip(".")):
        filesystem.delete(hadoop_path, True)
        _made.discard(path)
    return not filesystem.exists(hadoop_path)


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted subfolder names of ``path``, or an empty list if it does not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    statuses = (
        filesystem.listStatus(hadoop_path) if filesystem.exists(hadoop_path) else []
    )
    return sorted(
        status.getPath().getName() for status in statuses if status.isDirectory()
    )


def list_allocated_folders(spark: SparkSession, root: str) -> list[str]:
    """List the folders under ``root`` named by :func:`allocate_unique_folder` in any run.

    Does not recurse into the allocated folders themselves.
    """
    folders = []
    for name in list_subfolders(spark, root):
        if _UNIQUE_FOLDER_PATTERN.fullmatch(name):
            folders.append(name)
        elif "=" not in name and not name.startswith("_"):
            folders += (
                f"{name}/{child}"
                for child in list_allocated_folders(spark, join_path(root, name))
            )
    return folders


def is_modified_since(spark: SparkSession, path: str, moment: float) -> bool:
    """Return whether a folder or any file under it was modified after ``moment`` (epoch seconds)."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    status = filesystem.getFileStatus(hadoop_path)
    files = filesystem.listFiles(hadoop_path, True)
    while status.getModificationTime() <= 1000 * moment:
        if not files.hasNext():
            return False
        status = files.next()
    return True


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
