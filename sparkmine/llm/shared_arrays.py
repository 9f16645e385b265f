"""Arrays written once by tasks to the shared folder and memory-mapped by later ones.

Each attempt writes a file of its own name, so a repeated task never changes
one that is being read; the job uses the files named in the rows that
successful attempts return. Where the shared folder is not a mounted path, a
worker copies a file to its temp folder, maps it and unlinks it at once, so
that nothing stays behind.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

import numpy as np
from pyarrow import fs


def write_arrays(folder: str, name: str, arrays: list[np.ndarray]) -> str:
    """Write the arrays one after another to a new file and return its path."""
    system, root = fs.FileSystem.from_uri(folder)
    system.create_dir(root, recursive=True)
    path = f"{name}-{uuid.uuid4().hex}.bin"
    with system.open_output_stream(f"{root}/{path}") as out:
        for array in arrays:
            out.write(np.ascontiguousarray(array).data)
    return f"{folder}/{path}"


def map_file(path: str) -> np.ndarray:
    """The file's bytes as a read-only mapping."""
    system, local = fs.FileSystem.from_uri(path)
    if system.get_file_info(local).size == 0:
        return np.empty(0, np.uint8)
    if isinstance(system, fs.LocalFileSystem):
        return np.asarray(np.memmap(local, np.uint8, "r"))
    handle, copy = tempfile.mkstemp()
    with os.fdopen(handle, "wb") as out, system.open_input_stream(local) as source:
        shutil.copyfileobj(source, out)
    mapped = np.asarray(np.memmap(copy, np.uint8, "r"))
    os.unlink(copy)
    return mapped


def shard_of(spread: np.ndarray, shards: int) -> np.ndarray:
    """Which of ``shards`` equal ranges each evenly spread 64-bit value lies in."""
    return ((spread >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)
