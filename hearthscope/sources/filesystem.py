"""Directory listing and small-file I/O on any file system that Spark can read."""

from __future__ import annotations

import posixpath
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop FileSystem for `location`, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._hadoop.getFileStatus(self._path(path)).isFile()

    def address(self, path: str) -> str:
        """Return the fully qualified URI for `path`, so it resolves consistently on every node."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def make_folder(self, path: str) -> str:
        """Create a directory if it doesn't exist and return its fully qualified URI."""
        self._hadoop.mkdirs(self._path(path))
        return self.address(path)

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of non-hidden entries in `folder`, or an empty list if it doesn't exist."""
        if not self.exists(folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._hadoop.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def folders_below(self, folder: str, depth: int) -> list[str]:
        """Return the relative paths of the subdirectories `depth` levels below `folder`."""
        if not depth:
            return [""]
        children = (
            (name, self.folders_below(f"{folder}/{name}", depth - 1))
            for name in self.names(folder)
        )
        return [
            posixpath.join(name, subpath).rstrip("/")
            for name, subpaths in children
            for subpath in subpaths
        ]

    def has_match(self, pattern: str) -> bool:
        return bool(self._hadoop.globStatus(self._path(pattern)))

    def move_contents(self, src: str, dst: str) -> None:
        """Move all non-hidden entries from `src` to `dst`, merging subdirectories with the same name."""
        for name in self.names(src):
            if self.exists(f"{dst}/{name}") and not self.is_file(f"{src}/{name}"):
                self.move_contents(f"{src}/{name}", f"{dst}/{name}")
            else:
                self.move(f"{src}/{name}", f"{dst}/{name}")

    def move(self, src: str, dst: str) -> None:
        """Rename a file or directory, raising `FileExistsError` if `dst` already exists."""
        if self.exists(dst):
            raise FileExistsError(dst)
        self._hadoop.mkdirs(self._path(dst).getParent())
        if not self._hadoop.rename(self._path(src), self._path(dst)):
            raise OSError(f"could not move {src} to {dst}")

    def remove_own(self, folder: str) -> None:
        """Recursively delete a directory. Use only on directories that the caller created in the current run."""
        if not self._hadoop.delete(self._path(folder), True):
            raise OSError(f"could not remove {folder}")

    def read_bytes(self, path: str) -> bytes:
        with closing(self._hadoop.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes())

    def read_text(self, path: str) -> str:
        return self.read_bytes(path).decode()

    def create_bytes(self, path: str, content: bytes) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = posixpath.join(
            posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}"
        )
        with closing(self._hadoop.create(self._path(temp_path), False)) as stream:
            stream.write(content)
        self.move(temp_path, path)

    def create_text(self, path: str, text: str) -> None:
        self.create_bytes(path, text.encode())
