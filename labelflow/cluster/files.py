"""Utilities for the cluster file system.

Existing paths are never overwritten. Output is written to a hidden staging path and then renamed,
so readers never see partial results and an interrupted job can safely be rerun.
"""

from __future__ import annotations

import posixpath
import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar
from datetime import datetime, timezone
from functools import cache
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

from labelflow.cluster.session import is_local
from labelflow.errors import SettingsError

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_PROCESS_FOLDER = f"labelflow-{uuid4().hex}"

_scope: ContextVar[ExitStack] = ContextVar("scratch_scope")


class FileHead(NamedTuple):
    """A reference to the first ``size`` bytes of a file."""

    path: str
    size: int


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so it resolves identically on every node."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted child names that match a glob, or ``[]`` if ``folder`` does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return sorted(
        status.getPath().getName() for status in fs.listStatus(hadoop_path, glob_filter)
    )


def has_matching_files(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any direct child of ``folder`` matches a glob."""
    fs, hadoop_path = _locate(spark, f"{folder}/{pattern}")
    return len(fs.globStatus(hadoop_path) or ()) > 0


def _make_staging_path(path: str) -> str:
    return posixpath.join(posixpath.dirname(path), f"_draft-{uuid4().hex}")


def list_file_sizes(spark: SparkSession, folder: str, pattern: str) -> list[FileHead]:
    """Return the path and full size of each direct child that matches a glob, sorted by name."""
    paths = (f"{folder}/{name}" for name in list_names(spark, folder, pattern))
    return [FileHead(path, get_size_bytes(spark, path)) for path in paths]


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_bytes(spark: SparkSession, path: str, *chunks: bytes | FileHead) -> None:
    """Atomically write a file that must not already exist. ``FileHead`` chunks are streamed in."""
    fs, target = _locate(spark, path)
    if fs.exists(target):
        raise FileExistsError(path)
    _, staging_file = _locate(spark, _make_staging_path(path))
    with closing(fs.create(staging_file, False)) as output_stream:
        for chunk in chunks:
            if isinstance(chunk, bytes):
                output_stream.write(chunk)
                continue
            source_fs, source = _locate(spark, chunk.path)
            with closing(source_fs.open(source)) as input_stream:
                copy = getattr(spark._jvm, "org.apache.commons.io.IOUtils").copyLarge
                copy(input_stream, output_stream, 0, chunk.size)
    if not fs.rename(staging_file, target):
        raise OSError(f"could not create {path}")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def publish_atomically(
    spark: SparkSession, folder: str, write_fn: Callable[[str], object]
) -> bool:
    """Call ``write_fn`` with a staging path, then atomically rename that path to ``folder``.

    Return False and leave ``folder`` unchanged if it exists or a concurrent writer commits first.
    """
    fs, target = _locate(spark, folder)
    if fs.exists(target):
        return False
    staging_path = _make_staging_path(folder)
    write_fn(staging_path)
    _, staging_dir = _locate(spark, staging_path)
    if not fs.exists(target) and fs.rename(staging_dir, target):
        # If the target was created concurrently, the rename nests the staging directory inside it.
        _, staging_dir = _locate(spark, f"{folder}/{posixpath.basename(staging_path)}")
        if not fs.exists(staging_dir):
            return True
    if not fs.exists(target):
        raise OSError(f"could not rename {staging_path} to {folder}")
    fs.delete(staging_dir, True)
    return False


def make_timestamped_name() -> str:
    """Generate a unique name that sorts by creation time."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid4().hex[:6]}"


@cache
def _create_local_temp_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='labelflow-')}"


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(_SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise SettingsError(
            f"set {_SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _create_local_temp_folder()


def app_scoped_path(spark: SparkSession, name: str) -> str:
    """A new path under the shared ``spark.checkpoint.dir`` that lasts as long as the application.

    It lies in a folder that this process makes for itself and removes when it exits.
    """
    process_dir = f"{_get_shared_folder(spark).rstrip('/')}/{_PROCESS_FOLDER}"
    fs, hadoop_path = _locate(spark, process_dir)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    return f"{process_dir}/{name}-{uuid4().hex[:12]}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a new temporary path, deleted when the enclosing scratch scope (if any) exits."""
    path = app_scoped_path(spark, name)
    register_cleanup(remove_own, spark, path)
    return path


def register_cleanup(release: Callable[..., object], *args: object) -> None:
    """Register ``release`` to run when the enclosing scratch scope exits; no-op outside a scope."""
    _scope.get(ExitStack()).callback(release, *args)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, clean up the intermediate results and broadcasts created inside the block."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def remove_own(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory that the caller created during this run."""
    fs, hadoop_path = _locate(spark, path)
    fs.delete(hadoop_path, True)
