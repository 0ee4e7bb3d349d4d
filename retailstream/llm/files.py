"""Files that tasks write to and read from a shared store, on any file system that Arrow can open."""

import hashlib
import os
import uuid
from collections.abc import Iterable

from pyarrow import NativeFile, fs


def open_random_access(path: str) -> NativeFile:
    store, inner = _resolve_filesystem(path)
    return store.open_input_file(inner)


def write_file(folder: str, suffix: str, pieces: Iterable[bytes]) -> str:
    """Stream ``pieces`` into a file that appears whole or not at all, and return its name.

    The name comes from the content, so a repeated task never changes a file that something already points into.
    """
    store, inner = _resolve_filesystem(folder)
    store.create_dir(inner)
    draft = f"{inner}/_draft-{uuid.uuid4().hex}"
    content = hashlib.sha256()
    with store.open_output_stream(
        draft, compression=None, buffer_size=1 << 20
    ) as output:
        for piece in pieces:
            output.write(piece)
            content.update(piece)
    name = content.hexdigest()[:32] + suffix
    store.move(draft, f"{inner}/{name}")
    return name


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    if "://" not in path:
        return fs.LocalFileSystem(), os.path.abspath(path)
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
