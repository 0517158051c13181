"""Files that tasks write to shared storage: temporary names first, then a rename."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile
from pyarrow.fs import FileSystem


def folder(uri: str) -> tuple[FileSystem, str]:
    """The file system and path of a folder given as a URI or as an absolute path."""
    return FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


@contextmanager
def new_file(uri: str, name: str) -> Iterator[NativeFile]:
    """An output stream whose file appears under ``name`` only when it is complete.

    A task that is run again writes the same bytes under the same name, so a retry or a
    speculative copy leaves one good file; an attempt that dies leaves a hidden name only.
    """
    fs, path = folder(uri)
    fs.create_dir(path, recursive=True)
    hidden = f"{path}/.{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(hidden, compression=None) as out:
        yield out
    fs.move(hidden, f"{path}/{name}")
