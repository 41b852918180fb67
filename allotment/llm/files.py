"""Binary files that tasks write to and read from shared storage, by URI or path."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs


def _located(path: str) -> tuple[fs.FileSystem, str]:
    if ":/" not in path:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(path)


def create_file(folder: str, ending: str) -> tuple[str, pa.NativeFile]:
    """A new file under a name of its own, so repeated attempts of a task never meet; returns its path too."""
    path = f"{folder}/{uuid.uuid4().hex}{ending}"
    storage, place = _located(path)
    storage.create_dir(place.rpartition("/")[0], recursive=True)
    return path, storage.open_output_stream(place, compression=None)


def open_file(path: str) -> pa.NativeFile:
    """A file opened for reading at any place."""
    storage, place = _located(path)
    return storage.open_input_file(place)
