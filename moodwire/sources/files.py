"""Path utilities for any file system that Spark can access."""

import copy
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def resolve_filesystem(uri: str, escaped: bool = False) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path for use in executor tasks."""
    uri = uri.replace("s3a://", "s3://", 1)
    return FileSystem.from_uri(uri if escaped else quote(uri, safe=":/@"))


class SharedPath:
    """A file or folder accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._location = str(location).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(self._location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> "SharedPath":
        child = copy.copy(self)
        child._location = f"{self._location}/{name}".rstrip("/")
        child._path = self._new_path(child._location)
        return child

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toString()

    def make_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def children(self, prefix: str = "") -> list[str]:
        """Return sorted child names starting with ``prefix``, or ``[]`` for a missing folder."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if name.startswith(prefix))

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small metadata file. Fails if it exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths that the caller created in this run."""
        self._files.delete(self._path, True)

    def move_to(self, target: "SharedPath") -> bool:
        """Rename this path, unless ``target`` exists or a concurrent writer creates it first."""
        if target.exists() or not self._files.rename(self._path, target._path):
            return False
        # If the target folder was created concurrently, the rename moved this path inside it.
        if (nested_path := target / self._path.getName()).exists():
            self._files.rename(nested_path._path, self._path)
            return False
        return True

    @contextmanager
    def staged(self, name: str) -> Iterator["SharedPath"]:
        """Yield a hidden staging path and commit it as the child ``name`` when the block exits.

        Readers never see partial output, and an existing child is never overwritten. Like Spark's
        streaming checkpoints, this requires a file system with atomic renames.
        """
        staging_path = self / f"_draft-{uuid.uuid4().hex}"
        final_path = self / name
        try:
            yield staging_path
            if not staging_path.move_to(final_path):
                raise FileExistsError(
                    f"another writer has already created {final_path}"
                )
        except Exception:
            staging_path.remove()
            raise
