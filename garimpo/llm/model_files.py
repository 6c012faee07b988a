"""Write and memory-map binary files of array sections, which tasks exchange through a shared directory."""

import re
import uuid
from collections.abc import Sequence

import numpy as np
import pyarrow.fs


def is_mappable(path: str) -> bool:
    """Return whether a file is on a mounted file system. Files in any other store are read in full when opened."""
    return path.startswith("file:")


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path. Only mounted file systems are memory-mapped."""
    if is_mappable(path):
        return pyarrow.fs.LocalFileSystem(use_mmap=True), re.sub("^file:/*", "/", path)
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def write_sections(directory: str, sections: Sequence[np.ndarray]) -> str:
    """Write arrays of 64-bit words to a file and return its path. The path is unique, so task attempts cannot collide."""
    path = f"{directory}/{uuid.uuid4().hex}.bin"
    file_system, location = _resolve_filesystem(path)
    file_system.create_dir(location.rpartition("/")[0])
    with file_system.open_output_stream(location) as output:
        for words in (np.array([len(sections), *map(len, sections)]), *sections):
            output.write(words.astype("<u8", copy=False))
    return path


def map_sections(path: str) -> list[np.ndarray]:
    """Return a file's sections. When memory-mapped, pages are loaded on demand and shared by tasks on the same host."""
    file_system, location = _resolve_filesystem(path)
    with file_system.open_input_file(location) as source:
        words = np.frombuffer(source.read_buffer(), "<u8")
    header_length = 1 + int(words[0])
    return np.split(
        words[header_length:], np.cumsum(words[1 : header_length - 1], dtype=np.int64)
    )
