"""Access to small metadata files on any Hadoop file system (HDFS, object store, local)."""

from __future__ import annotations

import json
from functools import cached_property
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through Spark's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.path = path.rstrip("/")

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that do not know Spark's default file system."""
        return self._fs.makeQualified(self._entry()).toUri().toASCIIString()

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self._fs.exists(self._entry()):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._entry())
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def subfolder(self, name: str) -> Folder:
        """Return the subfolder with the given name."""
        child = Folder(self._spark, f"{self.path}/{name}")
        child._fs = self._fs
        return child

    def has(self, name: str) -> bool:
        """Return whether the entry exists. An empty name checks the folder itself."""
        return self._fs.exists(self._entry(name))

    def move(self, name: str, destination: Folder) -> None:
        """Move an entry without overwriting. An empty name moves the folder itself."""
        target_path = destination._entry(name)
        self._fs.mkdirs(target_path.getParent())
        if self._fs.exists(target_path) or not self._fs.rename(
            self._entry(name), target_path
        ):
            raise OSError(
                f"Cannot move {self.path}/{name} to {destination.path}/{name}"
            )

    def has_file(self, name: str) -> bool:
        """Return whether the folder contains a regular file with this name."""
        return self._fs.isFile(self._entry(name))

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._fs.open(self._entry(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def add_json(self, name: str, content: Any) -> None:
        """Create a JSON file atomically. An existing file is never overwritten."""
        temp_path = self._entry(f".{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        target_path = self._entry(name)
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def new_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"{prefix}-{uuid4().hex}"
        temp_path = self._entry(name)
        self._fs.mkdirs(temp_path)
        self._fs.deleteOnExit(temp_path)
        return f"{self.path}/{name}"

    def remove_if_temporary(self) -> None:
        """Delete the folder now if this application created it as a temporary folder."""
        if self._fs.cancelDeleteOnExit(self._entry()):
            self._fs.delete(self._entry(), True)

    @cached_property
    def _fs(self) -> Any:
        hadoop_conf = self._spark._jsparkSession.sessionState().newHadoopConf()
        return self._entry().getFileSystem(hadoop_conf)

    def _entry(self, name: str = "") -> Any:
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(
            f"{self.path}/{name}"
        )
