"""Small-file operations through the Hadoop FileSystem API (local, HDFS, object store)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed with the session's Hadoop configuration. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._issued: set[str] = set()

    def locate(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def uri(self, name: str) -> str:
        """Return the fully qualified URI of an entry, including the file system scheme."""
        return self._fs.makeQualified(self._resolve(name)).toUri().toString()

    def exists(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._fs.exists(self._resolve(name))

    def entries(self, name: str) -> list[str]:
        """List the entry names in a subdirectory, or return an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._resolve(name))
        ]

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Atomically create a small file. The file must not already exist."""
        temp_path = self._resolve(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._resolve(name)):
            raise FileExistsError(f"Another writer has created {self.locate(name)}")

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry. The destination must not already exist."""
        target = self._resolve(new_name)
        if not self._fs.exists(target.getParent()):
            self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._resolve(name), target):
            raise OSError(
                f"Cannot rename {self.locate(name)} to {self.locate(new_name)}"
            )

    def new_name(self, parent: str) -> str:
        """Generate a unique entry name under ``parent`` that this instance may later ``discard``."""
        name = f"{parent}/{uuid.uuid4().hex}"
        self._issued.add(name)
        return name

    def discard(self, name: str, *, on_exit: bool = False) -> None:
        """Delete an entry named by this instance's ``new_name``, immediately or on application exit."""
        if name not in self._issued:
            raise PermissionError(
                f"{self.locate(name)} was not made here and is not removed"
            )
        if on_exit:
            self._fs.deleteOnExit(self._resolve(name))
        else:
            self._fs.delete(self._resolve(name), True)

    def _resolve(self, name: str):
        return self._hadoop_path(self.locate(name))
