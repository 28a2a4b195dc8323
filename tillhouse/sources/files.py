"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def read_first_bytes(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read the first ``num_bytes`` bytes of a file, decompressing it based on its extension."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    codec_streams = getattr(
        spark._jvm, "org.apache.spark.sql.execution.datasources.CodecStreams"
    )
    stream = codec_streams.createInputStream(
        spark._jsc.hadoopConfiguration(), hadoop_path
    )
    try:
        return bytes(stream.readNBytes(num_bytes))
    finally:
        stream.close()


class Folder:
    """A folder on the file system identified by its URI. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._root = self._fs.makeQualified(self._hadoop_path(path))
        self.path: str = self._root.toString()

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder with the given name."""
        return self._fs.exists(self._child(name))

    def names(self, subfolder: str = ".") -> list[str]:
        """Return the sorted entry names of the folder or a subfolder, or an empty list if it does not exist."""
        if not self.has(subfolder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._child(subfolder))
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 text file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> "OwnFolder":
        """Atomically create a small text file. An existing file is never overwritten."""
        temp_path = self._child(f".draft-{uuid4().hex}")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")
        return OwnFolder(self._fs, target_path, name)

    def new_folder(self, prefix: str) -> "OwnFolder":
        """Return a handle to a uniquely named subfolder, without creating it."""
        name = f"{prefix}-{uuid4().hex[:16]}"
        return OwnFolder(self._fs, self._child(name), name)


class OwnFolder:
    """A folder or file owned by the current run. A run may only delete paths that it owns."""

    def __init__(self, fs, hadoop_path, name: str):
        self._fs, self._hadoop_path = fs, hadoop_path
        self.name = name
        self.path: str = hadoop_path.toString()

    def remove(self) -> None:
        """Delete the path recursively."""
        self._fs.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        self._fs.mkdirs(self._hadoop_path)
        self._fs.deleteOnExit(self._hadoop_path)
