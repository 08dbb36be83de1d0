"""File and directory utilities for any Hadoop file system.

Outputs are staged next to their destination and renamed into place, so readers never see partial output.
An overwritten output is kept next to the new one, under a name prefixed with ``_replaced``.
"""

import hashlib
import json
import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark.sql import SparkSession

from basketry.plans.lineage import new_scratch_path

Result = TypeVar("Result")


class Location:
    """A file or directory path, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._system.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, for libraries that do not use Hadoop's defaults."""
        return self._system.makeQualified(self._path).toString()

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """The sorted names of a folder's entries; none if it does not exist."""
        return sorted(status.getPath().getName() for status in self._entries())

    def matches_anything(self) -> bool:
        """Return whether this path or glob pattern matches any file or directory."""
        return bool(self._matches())

    def fingerprint(self) -> str:
        """Hash the paths, sizes and modification times of all files at or under this path or glob pattern.

        The fingerprint changes whenever any of these values does.
        """
        file_metadata, pending = [], self._matches()
        while pending:
            status = pending.pop()
            if status.isDirectory():
                pending += self._system.listStatus(status.getPath())
            else:
                file_metadata.append(
                    (
                        status.getPath().toString(),
                        status.getLen(),
                        status.getModificationTime(),
                    )
                )
        return digest([self.path, sorted(file_metadata)])

    def read_json(self) -> Any:
        """Read and parse a small JSON file."""
        stream = self._system.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, content: Any) -> None:
        """Create a small JSON file."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(bytearray(json.dumps(content, indent=1).encode()))
        finally:
            stream.close()

    def require_absent(self) -> None:
        """Raise ``FileExistsError`` if this path already exists."""
        if self.exists():
            raise FileExistsError(
                f"{self.path} already exists; ask to overwrite it or choose another path"
            )

    def publish(
        self, write_fn: Callable[[str], Result], overwrite: bool = False
    ) -> Result:
        """Call ``write_fn`` with a staging path, then move the output to this path with a single rename."""
        if not overwrite:
            self.require_absent()
        staging = self._hidden_sibling("staging")
        result = write_fn(staging.path)
        if overwrite and self.exists():
            self.move_to(self._hidden_sibling(f"replaced-{self._path.getName()}"))
        staging.move_to(self)
        return result

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not exist."""
        target.require_absent()
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def _matches(self) -> list:
        return list(self._system.globStatus(self._path) or [])

    def _entries(self) -> list:
        return list(self._system.listStatus(self._path)) if self.exists() else []

    def _hidden_sibling(self, label: str) -> "Location":
        return Location(
            self.spark,
            posixpath.join(
                posixpath.dirname(self.path), f"_{label}-{uuid.uuid4().hex}"
            ),
        )


def digest(content: Any) -> str:
    """Return a deterministic SHA-256 hex digest of a JSON-serializable value."""
    return hashlib.sha256(json.dumps(content, sort_keys=True).encode()).hexdigest()


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a uniquely named directory on shared storage and delete it on exit."""
    temp_dir = Location(spark, new_scratch_path(spark, "temporary"))
    temp_dir.require_absent()
    temp_dir._system.mkdirs(temp_dir._path)
    try:
        yield temp_dir.path
    finally:
        temp_dir._system.delete(temp_dir._path, True)
