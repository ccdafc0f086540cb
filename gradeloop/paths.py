"""File operations that Spark's readers and writers do not provide, for any Hadoop file system."""

import re
from functools import partial

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory path, resolved using Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._text = path
        self._java = partial(getattr, sc._jvm)
        self._path = self._java("org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self, prefix: str) -> list[str]:
        """Return the sorted entry names that match `prefix` plus any word characters or dashes."""
        if not self.exists():
            return []
        # Fetch the listing as one string; a Py4J call per entry is slow for thousands of entries.
        statuses = self._files.listStatus(self._path)
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(re.findall(rf"/({re.escape(prefix)}[\w-]*)(?:,|}}$)", listing))

    def read_bytes(self) -> bytes:
        stream = self._files.open(self._path)
        try:
            return b"".join(iter(lambda: stream.readNBytes(8 << 20), b""))
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        stream = self._files.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, target: "SharedPath") -> None:
        """Move to `target`, which must not exist yet."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self} to {target}")

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._files.deleteOnExit(self._path)
