"""File-level I/O helpers for local and distributed file systems."""

import uuid
from urllib.parse import quote

from pyarrow import Buffer
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API with the Spark application's config."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_type = self._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_type(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri = self._fs.makeQualified(hadoop_path).toString()

    def _path(self, name: str):
        return self._path_type(f"{self.uri}/{name}")

    def make(self) -> None:
        self._fs.mkdirs(self._path(""))

    def has(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def names_in(self, subfolder: str) -> list[str]:
        """List the names of a subfolder's direct children, or an empty list if it does not exist."""
        if not self.has(subfolder):
            return []
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(subfolder))
        ]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new(self, name: str, content: str | bytes) -> None:
        """Create a small file atomically. Raise `FileExistsError` if it already exists."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.pending")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._path(name)):
            raise FileExistsError(f"{self.uri}/{name}")


def get_executor_file_system(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path for use on an executor."""
    scheme, path = uri.split(":", 1)
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), path
    scheme = "s3" if scheme == "s3a" else scheme
    return arrow_fs.FileSystem.from_uri(f"{scheme}:{quote(path, safe='/:@')}")


def write_file_atomically(
    file_system: arrow_fs.FileSystem, folder: str, name: str, content: Buffer
) -> None:
    """Create a file atomically. Raise `FileExistsError` if it exists with different content."""
    path = f"{folder}/{name}"
    if file_system.get_file_info(path).is_file:
        with file_system.open_input_file(path) as existing_file:
            if not existing_file.read_buffer().equals(content):
                raise FileExistsError(path)
        return
    temp_path = f"{folder}/.{uuid.uuid4().hex}.pending"
    with file_system.open_output_stream(temp_path) as stream:
        stream.write(content)
    file_system.move(temp_path, path)
