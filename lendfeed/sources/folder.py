"""File-level operations on shared storage that Spark's readers and writers do not cover."""

from __future__ import annotations

import json
import posixpath
import re
import uuid
from typing import Any

from pyarrow import fs
from pyspark.sql import SparkSession

_URI_PATTERN = re.compile(
    r"(?P<scheme>[A-Za-z][\w+.-]*):(?://(?P<authority>[^/]*))?(?P<path>.*)", re.DOTALL
)

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class Folder:
    """A directory on a local or shared mount, HDFS or an object store. Picklable, so it can be used in Spark tasks.

    Access goes through ``pyarrow.fs`` with the credentials of the current host.
    """

    def __init__(self, uri: str):
        self.uri = uri.rstrip("/")
        self._opened: tuple[fs.FileSystem, str] | None = None

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> Folder:
        """Resolve a location as Spark does, using the default filesystem if it has no scheme."""
        path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
        return cls(
            path.getFileSystem(spark._jsc.hadoopConfiguration())
            .makeQualified(path)
            .toString()
        )

    def __truediv__(self, name: str) -> Folder:
        return Folder(f"{self.uri}/{name}")

    def __getstate__(self) -> dict:
        return {"uri": self.uri, "_opened": None}

    def _open(self) -> tuple[fs.FileSystem, str]:
        scheme, authority, path = _URI_PATTERN.fullmatch(self.uri).groups()
        if scheme == "file":
            return fs.LocalFileSystem(), path
        filesystem, root = fs.FileSystem.from_uri(
            f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
        )
        return filesystem, root.rstrip("/") + path

    def _locate(self, name: str) -> tuple[fs.FileSystem, str]:
        self._opened = self._opened or self._open()
        filesystem, path = self._opened
        return filesystem, f"{path}/{name}" if name else path

    def create(self, name: str = "") -> None:
        """Create this directory, or the named subdirectory, if it does not exist."""
        filesystem, path = self._locate(name)
        filesystem.create_dir(path)

    def entries(self, recursive: bool = False) -> dict[str, fs.FileInfo]:
        """Return entries keyed by relative path from a single listing, or an empty dict if the directory is missing."""
        filesystem, path = self._locate("")
        file_infos = filesystem.get_file_info(
            fs.FileSelector(path, allow_not_found=True, recursive=recursive)
        )
        return {entry.path.removeprefix(f"{path}/"): entry for entry in file_infos}

    def names(self) -> list[str]:
        return sorted(self.entries())

    def has(self, name: str) -> bool:
        filesystem, path = self._locate(name)
        return filesystem.get_file_info(path).type != fs.FileType.NotFound

    def read(self, name: str) -> bytes:
        filesystem, path = self._locate(name)
        with filesystem.open_input_file(path) as file:
            return file.read()

    def read_json(self, name: str) -> Any:
        """Parse a JSON file, or return None if it does not exist."""
        return json.loads(self.read(name)) if self.has(name) else None

    def write(self, name: str, content: bytes) -> None:
        """Write a file atomically, so readers never see partial content."""
        filesystem, path = self._locate(name)
        parent = posixpath.dirname(path)
        temp_path = f"{parent}/.{uuid.uuid4().hex}.tmp"
        filesystem.create_dir(parent)
        with filesystem.open_output_stream(temp_path, compression=None) as file:
            file.write(content)
        filesystem.move(temp_path, path)

    def move(self, name: str, target: Folder) -> None:
        """Move an entry to another directory on the same filesystem without overwriting existing entries.

        A missing source is skipped, so tasks that move files are safe to retry.
        """
        if not self.has(name):
            return
        stem, extension = posixpath.splitext(name)
        unique_name = (
            f"{stem}.{uuid.uuid4().hex[:8]}{extension}" if target.has(name) else name
        )
        filesystem, source = self._locate(name)
        _, destination = target._locate(unique_name)
        filesystem.create_dir(posixpath.dirname(destination))
        filesystem.move(source, destination)

    def shares_store_with(self, other: Folder) -> bool:
        return _URI_PATTERN.fullmatch(self.uri).group(1, 2) == _URI_PATTERN.fullmatch(
            other.uri
        ).group(1, 2)
