"""Writes text files, one per stock, from within the tasks that hold the stocks' rows.

This module imports nothing from the rest of the package so that Spark can
ship its functions to Python workers by value.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs

#: Signs that Spark writes as ``%`` and their number in the names of partition folders.
UNSAFE = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def _located(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def _renew_checksum(system: fs.FileSystem, draft: str, checksum: str) -> None:
    """Replace the checksum file that Hadoop keeps beside some local files, else reads would fail."""
    if system.get_file_info(checksum).type != fs.FileType.File:
        return
    with system.open_input_stream(draft) as file:
        data = file.read()
    sums = [zlib.crc32(data[i : i + 512]) for i in range(0, len(data), 512)]
    with system.open_output_stream(f"{draft}.crc") as file:
        file.write(b"crc\0" + struct.pack(f">{len(sums) + 1}I", 512, *sums))
    system.move(f"{draft}.crc", checksum)


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Each run of rows (code, line) with one code, as its code and its lines' text."""
    for batch in batches:
        runs = pc.run_end_encode(batch.column("code"))
        begin = 0
        for code, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True):
            lines = batch.column("line").slice(begin, end - begin).to_pylist()
            yield code, "\n".join([*lines, ""]).encode()
            begin = end


def _replace(system: fs.FileSystem, place: str, name: str, texts: Iterable[bytes]) -> None:
    """Write a file that takes its predecessor's place in one step once it is complete."""
    draft = f"{place}/.{name}.{uuid.uuid4().hex}.draft"
    with system.open_output_stream(draft) as file:
        for text in texts:
            file.write(text)
    _renew_checksum(system, draft, f"{place}/.{name}.crc")
    system.move(draft, f"{place}/{name}")


def write_files(batches: Iterable[pa.RecordBatch], folder: str, header: str) -> Iterator[pa.RecordBatch]:
    """Write ``<code>.csv`` for each code of a partition sorted by code; returns no rows.

    ``folder`` is a full URI. A task that fails or runs twice never leaves a part of a
    file there.
    """
    system, place = _located(folder)
    system.create_dir(place, recursive=True)
    for code, texts in groupby(_texts(batches), key=itemgetter(0)):
        _replace(system, place, f"{code}.csv", chain([f"{header}\n".encode()], (text for _, text in texts)))
    yield from ()


def write_folders(batches: Iterable[pa.RecordBatch], folder: str, header: str) -> Iterator[pa.RecordBatch]:
    """``write_files`` with a folder ``code=<code>/`` for each code, which holds its file.

    The file replaces the one that is there, whatever its name. Of several, the others
    are left with a header only.
    """
    system, place = _located(folder)
    head = f"{header}\n".encode()
    for code, texts in groupby(_texts(batches), key=itemgetter(0)):
        own = f"{place}/code={UNSAFE.sub(lambda sign: f'%{ord(sign[0]):02X}', code)}"
        system.create_dir(own, recursive=True)
        names = [found.base_name for found in system.get_file_info(fs.FileSelector(own))]
        first, *others = sorted(name for name in names if name.endswith(".csv") and name[0] not in "._") or ["bars.csv"]
        _replace(system, own, first, chain([head], (text for _, text in texts)))
        for name in others:
            _replace(system, own, name, [head])
    yield from ()
