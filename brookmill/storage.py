"""Utilities for small files and directories on any file system that Spark is configured for."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from brookmill.session import get_shared_folder, unique_name


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat `path` literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


class Storage:
    """Wrapper around the Hadoop file system for `root`. Intended for metadata files; Spark handles data I/O."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._own_folders: set[str] = set()
        self.root: str = (
            self._files.makeQualified(self._path(root)).toString().rstrip("/")
        )

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of the files and directories directly under `folder`."""
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._path(folder))
        )

    def make_folder(self, folder: str) -> None:
        self._files.mkdirs(self._path(folder))

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raises `FileExistsError` if `path` already exists."""
        temp_path = f"{path.rsplit('/', 1)[0]}/{unique_name('.draft')}"
        stream = self._files.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory without overwriting an existing target."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}.")

    def new_folder(self, parent: str, prefix: str) -> str:
        """Return a unique path under `parent` and track it so that this instance can delete it later."""
        folder = f"{parent}/{unique_name(prefix)}"
        self._own_folders.add(folder)
        return folder

    def owns(self, folder: str) -> bool:
        """Return whether `folder` or its parent was allocated by this instance's `new_folder`."""
        return (
            folder in self._own_folders or folder.rsplit("/", 1)[0] in self._own_folders
        )

    def remove_own(self, folder: str) -> None:
        """Delete a directory only if this instance owns it, so bad config or metadata cannot delete other data."""
        if not self.owns(folder) or folder.endswith("/.."):
            raise PermissionError(
                f"{folder} was not made by this run and is left alone."
            )
        self._files.delete(self._path(folder), True)
        self._own_folders.discard(folder)


@contextmanager
def materialized_for_now(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` like `session.materialize`, but delete the files on exit. Use for per-micro-batch steps."""
    storage = Storage(rows.sparkSession, get_shared_folder(rows.sparkSession))
    temp_folder = storage.new_folder(storage.root, "rows")
    try:
        rows.write.parquet(temp_folder)
        yield rows.sparkSession.read.schema(rows.schema).parquet(
            escape_glob(temp_folder)
        )
    finally:
        storage.remove_own(temp_folder)


class NumberedRecords:
    """Append-only log of immutable JSON records, numbered consecutively from 0 and stored one per file."""

    def __init__(self, storage: Storage, folder: str):
        self._storage = storage
        self.folder = folder

    def _file(self, index: int) -> str:
        return f"{self.folder}/{index:010d}.json"

    def count(self, at_least: int = 0) -> int:
        """Count the records using exponential search, because listing a long log would be slow."""
        low, step = at_least, 1
        while self._storage.exists(self._file(low + step - 1)):
            low, step = low + step, step * 2
        while step > 1:
            step //= 2
            if self._storage.exists(self._file(low + step - 1)):
                low += step
        return low

    def read(self, index: int) -> dict[str, Any]:
        return json.loads(self._storage.read_text(self._file(index)))

    def write(self, index: int, record: dict[str, Any]) -> None:
        self._storage.create_text(self._file(index), json.dumps(record) + "\n")
