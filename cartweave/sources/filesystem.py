"""File and folder utilities for any file system in the session's Hadoop configuration."""

import re
from collections.abc import Callable
from contextlib import closing

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

COMPLETE_MARKER = "_COMPLETE"
VERSION_NAME = r"version-[0-9]{10}"


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify ``path`` so it is independent of the working directory and default file system."""
    return resolve_hadoop_path(spark, path)[1].toString()


def is_same_path(spark: SparkSession, path_a: str, path_b: str) -> bool:
    """Return whether two paths resolve to the same location."""
    return resolve_hadoop_path(spark, path_a)[1].equals(
        resolve_hadoop_path(spark, path_b)[1]
    )


def require_exists(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` if ``path`` does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"input path does not exist: {path}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def folder_url_path(spark: SparkSession, path: str) -> str:
    """Return the URL-encoded absolute path of a folder, or of a file's parent folder."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    folder = (
        hadoop_path
        if fs.getFileStatus(hadoop_path).isDirectory()
        else hadoop_path.getParent()
    )
    return folder.toUri().getRawPath().rstrip("/")


def file_starts_with(spark: SparkSession, path: str, prefix: str) -> bool:
    """Return whether ``path`` is a file whose contents start with ``prefix``. The path must exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.getFileStatus(hadoop_path).isDirectory():
        return False
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readNBytes(len(prefix.encode())) == prefix.encode()


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy the contents of the file ``source`` to the file ``target``."""
    source_fs, source_path = resolve_hadoop_path(spark, source)
    target_fs, target_path = resolve_hadoop_path(spark, target)
    with closing(source_fs.open(source_path)) as input_stream:
        with closing(target_fs.create(target_path)) as output_stream:
            input_stream.transferTo(output_stream)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a digest of the path, size and modification time of every data file under ``path``."""
    files = spark.read.option("recursiveFileLookup", True).load(str(path), "binaryFile")
    file_hash = F.xxhash64("path", "length", "modificationTime")
    return "{}-{}".format(*files.agg(F.count("*"), F.bit_xor(file_hash)).first())


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has a completion marker."""
    return exists(spark, f"{folder}/{COMPLETE_MARKER}")


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create the completion marker. This must be the last write to ``folder``."""
    fs, marker_path = resolve_hadoop_path(spark, f"{folder}/{COMPLETE_MARKER}")
    fs.create(marker_path).close()


def write_once(
    spark: SparkSession, folder: str, write_fn: Callable[[str], object]
) -> bool:
    """Call ``write_fn(folder)`` unless the folder is already marked complete.

    The completion marker is written last, so a partial write is never treated as complete,
    even on object stores. Returns whether ``write_fn`` was called.
    """
    if is_complete(spark, folder):
        return False
    write_fn(folder)
    mark_complete(spark, folder)
    return True


def next_version_path(spark: SparkSession, path: str) -> str:
    """Return the next ``version-<number>`` path after all versions in ``path``, complete or not."""
    version = (
        max(
            (int(name.partition("-")[2]) for name in _list_versions(spark, path)),
            default=0,
        )
        + 1
    )
    return f"{path}/version-{version:010d}"


def latest_version_path(spark: SparkSession, path: str) -> str | None:
    """Return the latest complete version folder in ``path``, or ``None`` if there is none."""
    folders = (f"{path}/{name}" for name in reversed(_list_versions(spark, path)))
    return next((folder for folder in folders if is_complete(spark, folder)), None)


def ensure_version(
    spark: SparkSession, path: str, write_fn: Callable[[str], object]
) -> str:
    """Return the latest complete version in ``path``, creating one with ``write_fn`` if needed.

    Incomplete versions from interrupted writes are skipped, so no cleanup is required.
    """
    if (folder := latest_version_path(spark, path)) is None:
        folder = next_version_path(spark, path)
        write_once(spark, folder, write_fn)
    return folder


def _list_versions(spark: SparkSession, path: str) -> list[str]:
    return [
        name for name in list_names(spark, path) if re.fullmatch(VERSION_NAME, name)
    ]
