"""Small-file operations on any Hadoop-compatible file system available to the Spark session."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk. File names are relative to this folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(str(path))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(root).toString()
        self._temporaries = {}

    def path(self, *parts: str) -> str:
        """Return the folder's fully qualified path, joined with any ``parts``."""
        return "/".join((self._root, *parts))

    def create(self) -> str:
        """Create the folder if it does not exist and return its percent-encoded URI."""
        root = self._hadoop_path(self._root)
        self._fs.mkdirs(root)
        return root.toUri().toASCIIString()

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._locate(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._locate(name)).getLength()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        matches = self._fs.globStatus(self._locate(pattern)) or ()
        return [self._name_of(match) for match in matches]

    def find_last(self, pattern: str) -> str | None:
        """Return the last relative path, in sort order, matching a glob pattern, or ``None``."""
        matches = self._fs.globStatus(self._locate(pattern))
        return self._name_of(matches[-1]) if matches else None

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a text file. Raise ``FileExistsError`` if it already exists.

        On local disks and HDFS, only one concurrent writer succeeds. Object stores without atomic
        rename do not provide this guarantee.
        """
        temp_path = self._locate(f"{name}.{uuid4().hex}.pending")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            self._claim(temp_path, name)
        finally:
            self._fs.delete(temp_path, False)

    def new_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        temp_path = self._new_subfolder(prefix)
        self._fs.deleteOnExit(temp_path)
        self._temporaries[temp_path.toString()] = temp_path
        return temp_path.toString()

    def discard(self, path: str) -> None:
        """Delete a temporary folder early. It must come from this instance's ``new_temporary``."""
        temp_path = self._temporaries.pop(path)
        self._fs.delete(temp_path, True)
        self._fs.cancelDeleteOnExit(temp_path)

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Yield a uniquely named subfolder that is deleted when the context exits."""
        temp_path = self._new_subfolder(prefix)
        try:
            yield temp_path.toString()
        finally:
            self._fs.delete(temp_path, True)

    def _claim(self, temp_path, name: str) -> None:
        if self._root.startswith("file:"):
            # A local rename overwrites the target, so use a hard link instead. If linking fails,
            # either the target exists (checked below) or hard links are unsupported.
            with suppress(OSError):
                return os.link(
                    temp_path.toUri().getPath(), self._locate(name).toUri().getPath()
                )
        if self.exists(name) or not self._fs.rename(temp_path, self._locate(name)):
            raise FileExistsError(self.path(name))

    def _new_subfolder(self, prefix: str):
        subfolder = self._locate(f"{prefix}-{uuid4().hex}")
        self._fs.mkdirs(subfolder)
        return subfolder

    def _name_of(self, status) -> str:
        return status.getPath().toString()[len(self._root) + 1 :]

    def _locate(self, name: str):
        return self._hadoop_path(self.path(name))
