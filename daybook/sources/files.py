"""Basic file operations for any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession

# Cap the micro-batch size when processing a backlog. Effectively disable the file age limit: by
# default, a stream skips files more than a week older than the newest file it has seen.
FILE_STREAM_OPTIONS = {"maxBytesPerTrigger": str(64 * 2**30), "maxFileAge": "36500d"}


class Folder:
    """A folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._path_type = self._jvm.org.apache.hadoop.fs.Path
        self._location = self._path_type(path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the folder does not exist."""
        if not self._files.exists(self._location):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def has(self, name: str) -> bool:
        return self._files.exists(self._path_type(self._location, name))

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._files.getContentSummary(self._location).getLength()

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry atomically. Raise `FileExistsError` if the target exists."""
        source, target = (
            self._path_type(self._location, entry) for entry in (name, new_name)
        )
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(source, target):
            raise FileExistsError(f"{self.path}/{new_name}")

    def last_name(self, pattern: str) -> str | None:
        """Return the last name in sort order that matches a glob, without fetching the others."""
        matches = self._files.globStatus(self._path_type(self._location, pattern))
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path_type(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        self.add_bytes(name, text.encode())

    def add_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raise `FileExistsError` if it already exists."""
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._files.create(self._path_type(self._location, temp_name), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.move(temp_name, name)


class ManagedFolder(Folder):
    """A uniquely named scratch folder. Only folders created by this class are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/daybook-scratch-{uuid4().hex}")

    def remove(self) -> None:
        self._files.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._location)
