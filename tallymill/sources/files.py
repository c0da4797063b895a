"""Read and write small control files, such as manifests and reports, on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FileSystemClient:
    """Client for the file system containing ``location``. Writes are atomic: readers never see a partial file."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = self._java("org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        if self._system.getUri().getScheme() == "file":
            # The raw file system has no checksum sidecar files, so renames are atomic.
            self._system = self._system.getRawFileSystem()

    def qualified(self, path: str) -> str:
        """Return the fully qualified ``path``, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under ``path``, or 0 if it does not exist."""
        return (
            self._system.getContentSummary(self._path(path)).getLength()
            if self.exists(path)
            else 0
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last file name matching a glob pattern, or None if nothing matches."""
        matches = self._system.globStatus(self._path(pattern))
        return matches[-1].getPath().getName() if matches else None

    def matches(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        return [
            match.getPath().toString()
            for match in self._system.globStatus(self._path(pattern)) or ()
        ]

    def read(self, path: str) -> bytes:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def create(self, path: str, content: str | bytes) -> None:
        """Write a new file. Raise ``FileExistsError`` if another writer has already created it."""
        temp_path = self._write_beside(path, content)
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def replace(self, path: str, text: str) -> None:
        """Write a file, atomically overwriting any existing one."""
        temp_path = self._write_beside(path, text)
        target = self._path(path)
        if not self._system.rename(temp_path, target):
            # On HDFS, renaming over an existing file requires the FileContext API.
            rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
            options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            context = self._java("org.apache.hadoop.fs.FileContext")
            context.getFileContext(
                self._system.getUri(), self._system.getConf()
            ).rename(temp_path, target, options)

    def _write_beside(self, path: str, content: str | bytes):
        temp_path = self._path(self._path(path).getParent(), f".{uuid.uuid4().hex}.tmp")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        return temp_path

    def _java(self, class_name: str):
        return getattr(self._spark._jvm, class_name)
