"""Byte files on shared storage, written and read by tasks.

Tasks write each file under a name of its own and report the name in their rows. A file
belongs to a result only if a committed row names it, so a repeated task leaves at most
an unread file behind.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs


def open_storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI (local, HDFS, S3, GCS) and the path within it."""
    scheme, colon, rest = path.partition(":")
    if colon and scheme in ("s3a", "s3n"):
        path = f"s3:{rest}"
    if colon and scheme == "file":
        path = f"file:///{rest.lstrip('/')}"
    return fs.FileSystem.from_uri(path)


def create_file(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """A new file with a fresh name in ``folder``: its full name and its output stream."""
    storage, inner = open_storage(folder)
    storage.create_dir(inner, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder.rstrip('/')}/{name}", storage.open_output_stream(f"{inner.rstrip('/')}/{name}", compression=None)


def open_file(path: str) -> pa.NativeFile:
    """A seekable input file."""
    storage, inner = open_storage(path)
    return storage.open_input_file(inner)
