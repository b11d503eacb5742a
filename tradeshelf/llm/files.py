"""Executor-side reading and writing of multi-member files on shared storage."""

import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby

from pyarrow import fs


class MemberWriter:
    """Append members to files in a folder, rolling over to a new file once the current one reaches ``file_bytes``.

    Every file gets a unique name, so a retried task never overwrites another attempt's output. Only the locations
    reported by the successful attempt are ever read.
    """

    def __init__(self, folder: str, suffix: str, file_bytes: int):
        self._storage, self._folder = _resolve_filesystem(folder)
        self._suffix = suffix
        self._file_bytes = file_bytes
        self._name, self._stream, self._size = "", None, 0

    def __enter__(self) -> "MemberWriter":
        return self

    def __exit__(self, *error: object) -> None:
        self._close()

    def append(self, member: bytes) -> dict:
        """Write a member and return its ``file``, ``offset`` and ``length``."""
        if self._stream is None or self._size >= self._file_bytes:
            self._close()
            self._storage.create_dir(self._folder)
            self._name, self._size = f"{uuid.uuid4().hex}{self._suffix}", 0
            self._stream = self._storage.open_output_stream(
                f"{self._folder}/{self._name}", compression=None
            )
        self._stream.write(member)
        self._size += len(member)
        return {
            "file": self._name,
            "offset": self._size - len(member),
            "length": len(member),
        }

    def _close(self) -> None:
        if self._stream is not None:
            self._stream.close()


def read_byte_ranges(folder: str, locations: Iterable[dict]) -> Iterator[bytes]:
    """Yield the bytes at each ``file``, ``offset`` and ``length``. Consecutive reads of a file reuse its handle."""
    filesystem, path = _resolve_filesystem(folder)
    for file_name, file_locations in groupby(
        locations, key=lambda location: location["file"]
    ):
        with filesystem.open_input_file(f"{path}/{file_name}") as stream:
            for location in file_locations:
                yield stream.read_at(location["length"], location["offset"])


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow filesystem and path."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
