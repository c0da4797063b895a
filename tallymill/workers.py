"""Utilities for Python tasks on executors: package distribution and file system access."""

from __future__ import annotations

import io
import os
import threading
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from tallymill.session import get_shared_dir
from tallymill.sources.files import FileSystemClient

_BUFFER_BYTES = 2**20
_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so they don't need it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _ship_lock:
        # If the package is not a directory, it was already distributed as an archive via --py-files.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module_path in sorted(package_dir.rglob("*.py")):
                archive.write(module_path, module_path.relative_to(package_dir.parent))
        path = f"{get_shared_dir(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
        FileSystemClient(spark, path).create(path, zip_buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop path (not percent-encoded) to an Arrow file system and a path within it."""
    scheme, separator, remainder = path.partition(":/")
    if not separator:
        return fs.LocalFileSystem(), os.path.abspath(path)
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + remainder.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:/{quote(remainder, safe='/:@')}"
    )


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads, without decompressing it."""
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temp file and rename it on success, so a failed task leaves no partial file at ``path``."""
    filesystem, fs_path = resolve_filesystem(path)
    parent_dir = fs_path.rpartition("/")[0]
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.tmp"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)
