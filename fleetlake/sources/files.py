"""File and directory operations on any Hadoop-compatible file system (HDFS, cloud storage, local disk)."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

# Directories allocated and written by this process.
_created_folders: set[str] = set()


class FileSystem:
    """Wrapper around the Hadoop file system for ``root``. Only deletes directories created by this run."""

    def __init__(self, spark: SparkSession, root: str):
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(root).getFileSystem(sc._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def folders(self, path: str) -> list[str]:
        """Return the sorted subdirectory names in ``path``, excluding hidden ones (prefixed with ``_`` or ``.``)."""
        if not self.exists(path):
            return []
        entries = self._hadoop.listStatus(self._path(path))
        names = (entry.getPath().getName() for entry in entries if entry.isDirectory())
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def names(self, directory: str, suffix: str) -> list[str]:
        """Return the sorted names of the entries in ``directory`` that end with ``suffix``."""
        entries = (
            self._hadoop.listStatus(self._path(directory))
            if self.exists(directory)
            else ()
        )
        return sorted(
            name
            for entry in entries
            if (name := entry.getPath().getName()).endswith(suffix)
        )

    def data_files(self, path: str) -> dict[str, int]:
        """Return the size of each Parquet file under ``path``, keyed by relative path. Hidden entries are skipped."""
        file_sizes = {}
        for entry in (
            self._hadoop.listStatus(self._path(path)) if self.exists(path) else ()
        ):
            if (name := entry.getPath().getName()).startswith(("_", ".")):
                continue
            if entry.isDirectory():
                file_sizes |= {
                    f"{name}/{subpath}": size
                    for subpath, size in self.data_files(f"{path}/{name}").items()
                }
            elif name.endswith(".parquet"):
                file_sizes[name] = entry.getLen()
        return file_sizes

    def own_folder(self, prefix: str) -> str:
        """Return a unique path starting with ``prefix`` and register it as safe for this run to delete."""
        path = prefix + uuid.uuid4().hex[:16]
        _created_folders.add(path)
        return path

    def remove_own(self, path: str) -> bool:
        """Delete a directory if this run allocated it with ``own_folder``. Return whether it was deleted."""
        if path not in _created_folders:
            return False
        _created_folders.remove(path)
        return self._hadoop.delete(self._path(path), True)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist yet."""
        if self.exists(target):
            raise FileExistsError(target)
        destination = self._path(target)
        self._hadoop.mkdirs(destination.getParent())
        if not self._hadoop.rename(self._path(source), destination):
            raise OSError(f"Could not move {source} to {target}")

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named temporary directory in ``parent`` and delete it on exit."""
        temp_dir = self.own_folder(f"{parent}/temporary-")
        self._hadoop.mkdirs(self._path(temp_dir))
        try:
            yield temp_dir
        finally:
            self.remove_own(temp_dir)

    def read_json(self, path: str) -> Any:
        """Parse a small JSON file, or return None if it does not exist."""
        if not self.exists(path):
            return None
        stream = self._hadoop.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, path: str, content: Any) -> None:
        """Atomically create a small JSON file."""
        self.write_bytes(path, json.dumps(content).encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Atomically create a small file."""
        parent, _, name = path.rpartition("/")
        temp_path = f"{parent}/.{name}.{uuid.uuid4().hex}"
        stream = self._hadoop.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)
