"""Folder operations on any Hadoop-compatible file system: local disk, HDFS or an object store."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """Hadoop FileSystem wrapper for operations that Spark's readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._fs = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._location.suffix(f"/{name}")

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._fs.mkdirs(self._location)

    def exists(self) -> bool:
        """Return whether the path is an existing directory."""
        return self._fs.isDirectory(self._location)

    def is_at(self, path: str) -> bool:
        """Return whether ``path`` resolves to the same fully qualified path as this folder."""
        other = type(self)(self._spark, path)
        return self._fs.makeQualified(self._location).equals(
            other._fs.makeQualified(other._location)
        )

    def is_vacant(self) -> bool:
        """Return whether there is nothing to read at the path, which may also be a file or a glob pattern."""
        return (
            not self.names()
            if self.exists()
            else not self._fs.globStatus(self._location)
        )

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder and its subfolders."""
        return self._fs.getContentSummary(self._location).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_end(self, name: str, num_bytes: int) -> bytes:
        """Read the last ``num_bytes`` bytes of a file, or the whole file if it is shorter."""
        stream = self._fs.open(self._child(name))
        try:
            stream.seek(
                max(self._fs.getFileStatus(self._child(name)).getLen() - num_bytes, 0)
            )
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> "OwnPath":
        """Atomically create a small text file, raising ``FileExistsError`` instead of overwriting."""
        temp_path = self._child(f".{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(self._child(name)) or not self._fs.rename(
            temp_path, self._child(name)
        ):
            raise FileExistsError(f"{self.path}/{name}")
        return OwnPath(self, name)

    def new_subfolder(self, prefix: str) -> "OwnPath":
        """Return a unique subfolder path that the caller owns and can safely delete."""
        return OwnPath(self, f"{prefix}-{uuid.uuid4().hex}")


class OwnPath:
    """A file or folder owned by the current run. The library never deletes any other path."""

    def __init__(self, parent: Folder, name: str):
        self.name = name
        self.path = f"{parent.path}/{name}"
        self._fs = parent._fs
        self._location = parent._child(name)

    def remove(self) -> None:
        """Delete the path recursively."""
        self._fs.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Create the folder, and delete it when the Spark application ends."""
        self._fs.mkdirs(self._location)
        self._fs.deleteOnExit(self._location)
