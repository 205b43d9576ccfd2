"""Executor-side file I/O for mounted paths and Arrow-supported file systems."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value with task closures, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def open_file(path: str) -> pa.NativeFile:
    """Open a fully qualified path for reading. Locally mounted files are memory-mapped."""
    file_system, file_path = _locate(path)
    is_mounted = isinstance(file_system, fs.LocalFileSystem)
    return (
        pa.memory_map(file_path)
        if is_mounted
        else file_system.open_input_file(file_path)
    )


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically.

    Every task attempt must write identical bytes, so the result is the same whichever one commits.
    """
    file_system, target = _locate(path)
    parent_dir = target.rpartition("/")[0]
    staging_path = f"{parent_dir}/_draft-{uuid4().hex}"
    file_system.create_dir(parent_dir)
    with file_system.open_output_stream(staging_path, compression=None) as stream:
        yield stream
    file_system.move(staging_path, target)
