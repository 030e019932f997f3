"""Small-file I/O and directory listings via the Hadoop FileSystem API, so any path Spark can access works."""

import io
import uuid
from typing import Any, BinaryIO

from pyspark.sql import SparkSession


class Location:
    """A path on any file system available to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path (scheme and absolute path), which is valid across sessions."""
        return self._file_system.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._path).getLength()

    def read_bytes(self) -> bytes:
        """Read the entire file into memory. Intended for small files."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def open(self) -> BinaryIO:
        """Open a file of any size as a seekable stream that fetches data on demand."""
        return io.BufferedReader(
            _SeekableFile(self._file_system.open(self._path), self.size())
        )

    def create(self, text: str) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        parent_dir, _, name = self.path.rpartition("/")
        temp_file = Location(self._spark, f"{parent_dir}/.{name}.{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._file_system.rename(temp_file._path, self._path):
            raise FileExistsError(
                f"{self.path} was written by another job in the meantime"
            )

    def temporary_child(self, prefix: str) -> "Location":
        """Create a temporary subdirectory. Only that subdirectory is deleted when the application exits."""
        child = Location(self._spark, f"{self.qualified()}/{prefix}-{uuid.uuid4().hex}")
        self._file_system.mkdirs(child._path)
        self._file_system.deleteOnExit(child._path)
        return child


class _SeekableFile(io.RawIOBase):
    """Adapter that exposes a Hadoop input stream as a Python file object."""

    def __init__(self, stream: Any, size: int):
        self._stream, self._size = stream, size

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = (
            offset
            + {
                io.SEEK_SET: 0,
                io.SEEK_CUR: self._stream.getPos(),
                io.SEEK_END: self._size,
            }[whence]
        )
        if not 0 <= position <= self._size:
            raise OSError(f"No byte {position} in a file of {self._size}")
        self._stream.seek(position)
        return position

    def readinto(self, buffer: memoryview) -> int:
        content = self._stream.readNBytes(len(buffer))
        buffer[: len(content)] = content
        return len(content)

    def close(self) -> None:
        if not self.closed:
            self._stream.close()
        super().close()
