"""File operations that Spark's readers and writers don't provide, for any file system that Spark supports."""

import re
from collections import defaultdict
from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def build_glob_patterns(paths: Iterable[str]) -> list[str]:
    """Build glob patterns that match exactly the given paths, one per parent folder."""
    names_by_parent = defaultdict(list)
    for path in paths:
        parent, _, name = escape_glob(path).rpartition("/")
        names_by_parent[parent].append(name)
    return [
        parent + "/{" + ",".join(names) + "}"
        for parent, names in names_by_parent.items()
    ]


class FileSystem:
    """A wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def has_match(self, pattern: str) -> bool:
        """Return whether any file or folder matches a glob pattern. Spark fails to read a pattern with no matches."""
        return bool(self._fs.globStatus(self._path(pattern)))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )

    def absolute(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def remove(self, path: str) -> None:
        self._fs.delete(self._path(path), True)

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Raises `FileExistsError` if `path` already exists."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists(path) or not self._fs.rename(
            self._path(temp_path), self._path(path)
        ):
            self.remove(temp_path)
            raise (
                FileExistsError(path)
                if self.exists(path)
                else OSError(f"Cannot rename {temp_path} to {path}")
            )
