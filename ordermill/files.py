"""Helpers for directory listings and small marker files on any Hadoop-compatible file system.

This module contains the library's only delete call, which rejects any path outside the
directories created by the current process.
"""

from __future__ import annotations

import posixpath
import uuid
from pathlib import PurePosixPath

from pyspark.sql import SparkSession

_owned_folders: set[PurePosixPath] = set()


def _open(spark: SparkSession, uri: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def _normalise_path(uri: str) -> PurePosixPath:
    return PurePosixPath(posixpath.normpath(uri))


def exists(spark: SparkSession, uri: str) -> bool:
    """Return whether a file or directory exists at ``uri``."""
    fs, path = _open(spark, uri)
    return fs.exists(path)


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted URIs that match a glob pattern."""
    fs, path = _open(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or ())


def fingerprint_files(spark: SparkSession, pattern: str) -> str:
    """Return a fingerprint that changes when the files matching a glob pattern are replaced."""
    fs, path = _open(spark, pattern)
    statuses = fs.globStatus(path)
    if not statuses:
        return ""
    return f"{len(statuses)}:{statuses[0].getPath().getName()}:{statuses[0].getModificationTime()}"


def write_text(spark: SparkSession, uri: str, text: str = "") -> None:
    """Write UTF-8 text to a new file using ``write_bytes``."""
    write_bytes(spark, uri, text.encode())


def write_bytes(spark: SparkSession, uri: str, content: bytes) -> None:
    """Create a small file atomically, so readers never see a partial write."""
    fs, target_path = _open(spark, uri)
    _, temp_path = _open(spark, f"{posixpath.dirname(uri)}/.draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if not fs.rename(temp_path, target_path):
        raise OSError(f"could not create {uri}")


def read_bytes(spark: SparkSession, uri: str) -> bytes:
    """Read the contents of a small file."""
    fs, path = _open(spark, uri)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_folder(spark: SparkSession, uri: str) -> str:
    """Create a directory and register it as owned by this run, unless it already exists."""
    fs, path = _open(spark, uri)
    if not fs.exists(path) and fs.mkdirs(path):
        _owned_folders.add(_normalise_path(uri))
    return uri


def is_own(uri: str) -> bool:
    """Return whether ``uri`` is, or is inside, a directory created by this run."""
    path = _normalise_path(uri)
    return not _owned_folders.isdisjoint([path, *path.parents])


def delete_owned_path(spark: SparkSession, uri: str) -> None:
    """Recursively delete a path owned by this run. Raise ``PermissionError`` for any other path."""
    if not is_own(uri):
        raise PermissionError(f"{uri} was not created by this run")
    fs, path = _open(spark, uri)
    fs.delete(path, True)
    _owned_folders.discard(_normalise_path(uri))
