"""Read and write small JSON metadata files on any Hadoop-compatible file system."""

import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers match the path literally."""
    return re.sub(r"[\[\]{}*?]", r"\\\g<0>", path)


class Folder:
    """A directory accessed through the Hadoop FileSystem API, on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        hadoop_path = self._hadoop.Path(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        # Fully qualify the path so it resolves to the same location wherever a job is launched.
        self.path: str = self._fs.makeQualified(hadoop_path).toString()
        self._is_local = self.path.startswith("file:")
        if self._is_local:
            # Avoid sidecar checksum files, which cannot be renamed atomically with the JSON file.
            self._fs = self._fs.getRawFileSystem()

    def _child(self, name: str):
        return self._hadoop.Path(f"{self.path}/{name}")

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._fs.mkdirs(self._hadoop.Path(self.path))

    def has(self, name: str) -> bool:
        """Return whether the file or subdirectory `name` exists."""
        return self._fs.exists(self._child(name))

    def remove(self, name: str) -> None:
        """Recursively delete the file or subdirectory `name`."""
        self._fs.delete(self._child(name), True)

    def subfolders(self, name: str) -> list[str]:
        """List the names of the immediate subdirectories of `name`."""
        return [
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._child(name))
            if entry.isDirectory()
        ]

    def read_note(self, name: str) -> Any:
        """Read and parse a JSON file."""
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_note(self, name: str, value: Any) -> None:
        """Write JSON to a temporary file and rename it into place, so readers never see a partial write."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(json.dumps(value, indent=1).encode()))
        finally:
            stream.close()
        if not self._is_local:
            self._rename_over(temp_path, target_path)
        elif not self._fs.rename(temp_path, target_path):
            raise OSError(f"Could not write {self.path}/{name}")

    def _rename_over(self, source_path, target_path) -> None:
        """Rename with the OVERWRITE option, which non-local file systems need to replace an existing file."""
        options = self._spark.sparkContext._gateway.new_array(
            self._hadoop.Options.Rename, 1
        )
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        file_context = self._hadoop.FileContext.getFileContext(
            target_path.toUri(), self._fs.getConf()
        )
        file_context.rename(source_path, target_path, options)
