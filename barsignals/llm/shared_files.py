"""Files that tasks write and read themselves in the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame


def _located(path: str) -> tuple[fs.FileSystem, str]:
    if "://" not in path and not path.startswith("file:"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path[5:7] != "//" and
                                  path.startswith("file:") else path)


@contextmanager
def new_file(path: str) -> Iterator[pa.NativeFile]:
    """A file that appears under ``path`` only once it is complete.

    A task that fails or runs twice never leaves a part of a file there.
    """
    system, place = _located(path)
    folder = place.rpartition("/")[0]
    system.create_dir(folder, recursive=True)
    draft = f"{place}.{uuid.uuid4().hex}.draft"
    with system.open_output_stream(draft) as file:
        yield file
    system.move(draft, place)


def open_file(path: str) -> pa.NativeFile:
    """A file opened for reading at any offset."""
    system, place = _located(path)
    return system.open_input_file(place)


def one_task_per_file(files: DataFrame, key: str) -> DataFrame:
    """Rows that each name a file, dealt out so that tasks read about one file each."""
    return files.repartitionByRange(max(1, files.count()), key)
