"""Hadoop FileSystem wrapper for the few file operations that aren't DataFrame I/O."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """File operations relative to a root folder. Requires atomic renames, as streaming checkpoints do."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        self._root = str(path).rstrip("/")
        self._files = self._at("").getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._drafts: set[str] = set()

    def path(self, name: str = "") -> str:
        return f"{self._root}/{name}" if name else self._root

    def uri(self, name: str = "") -> str:
        """Return the fully qualified URI, which resolves the same way on every machine."""
        return self._files.makeQualified(self._at(name)).toUri().toString()

    def _at(self, name: str):
        return self._new_path(self.path(name))

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def make(self, name: str = "") -> None:
        self._files.mkdirs(self._at(name))

    def size(self, name: str = "") -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def names(self, name: str = "") -> list[str]:
        """Return the sorted names of a folder's non-hidden entries."""
        return [entry.getPath().getName() for entry in self._entries(name)]

    def last_name(self, name: str = "") -> str | None:
        entries = self._entries(name)
        return entries[-1].getPath().getName() if len(entries) else None

    def _entries(self, name: str):
        if not self.exists(name):
            return []
        escaped_path = "".join(
            f"\\{char}" if char in "\\*?[]{}" else char for char in self.path(name)
        )
        return self._files.globStatus(self._new_path(f"{escaped_path}/[^_.]*"))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        stream = self._files.create(self._at(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename atomically, without overwriting an existing path."""
        if self.exists(new_name) or not self._files.rename(
            self._at(name), self._at(new_name)
        ):
            raise FileExistsError(self.path(new_name))

    def set_modified(self, name: str, mtime_ms: int) -> None:
        self._files.setTimes(self._at(name), mtime_ms, -1)

    def modified(self, name: str) -> int:
        return self._files.getFileStatus(self._at(name)).getModificationTime()

    def draft(self, prefix: str) -> str:
        """Generate and track a unique staging name. Only tracked paths can be discarded."""
        name = f"{prefix}-{uuid.uuid4().hex[:12]}"
        self._drafts.add(name)
        return name

    def publish(self, staging_name: str, final_name: str) -> None:
        """Rename a fully written staging path to its final name."""
        self.rename(staging_name, final_name)
        self._drafts.remove(staging_name)
        self._drafts.add(final_name)

    def discard(self, name: str) -> None:
        """Delete `name` only if this instance staged or published it."""
        if name in self._drafts:
            self._files.delete(self._at(name), True)
            self._drafts.remove(name)
