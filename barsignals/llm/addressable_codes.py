"""Directly addressable codes: compact integers with random access to each one.

An integer is split into 8-bit chunks, lowest first. Level 0 holds every
integer's first chunk; a bitmap marks those that continue, and level 1 holds
only their next chunks, and so on. The place of a continued integer in the next
level is the number of marks before it, which a directory of running totals
gives with one look and one short popcount. No block is ever decoded to read a
single integer.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

MAGIC = b"DACODES1"

#: Marks between two totals in a rank directory.
STRIDE = 512

_HEADER = struct.Struct("<8sQQQ")
_LEVEL = struct.Struct("<Q")


def pack_codes(values: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each level's chunks, continuation bitmap and rank directory."""
    levels = []
    values = values.astype(np.uint32)
    while len(values) or not levels:
        more = values > 0xFF
        bits = np.packbits(more, bitorder="little")
        marks = np.add.reduceat(more, np.arange(0, len(more), STRIDE), dtype=np.uint64) if len(more) else more
        ranks = np.concatenate([[0], np.cumsum(marks)]).astype("<u8")
        levels.append(((values & 0xFF).astype(np.uint8), bits, ranks))
        values = values[more] >> 8
    return levels


def write_codes(file: pa.NativeFile, keys: list[int], sizes: list[int], values: np.ndarray) -> None:
    """Write lists of integers, one per key, one after another.

    Layout: header, keys, end offsets, then per level its length, chunks,
    bitmap and directory. All numbers are little-endian.
    """
    levels = pack_codes(values)
    file.write(_HEADER.pack(MAGIC, len(keys), len(values), len(levels)))
    file.write(np.array(keys, "<i8").tobytes())
    file.write(np.cumsum(sizes, dtype="<u8").tobytes())
    for chunks, bits, ranks in levels:
        file.write(_LEVEL.pack(len(chunks)))
        for part in (chunks, bits, ranks):
            file.write(part.tobytes())


@dataclass
class _Level:
    chunks: int
    bits: int
    ranks: int


class CodeReader:
    """Random access to a file of ``write_codes``; reads only the bytes that it needs."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        magic, lists, self.size, levels = _HEADER.unpack(file.read_at(_HEADER.size, 0))
        if magic != MAGIC:
            raise ValueError("not a file of directly addressable codes")
        at = _HEADER.size
        self.keys = np.frombuffer(file.read_at(8 * lists, at), "<i8")
        self.ends = np.frombuffer(file.read_at(8 * lists, at + 8 * lists), "<u8").astype(np.int64)
        at += 16 * lists
        self.levels = []
        for _ in range(levels):
            (count,) = _LEVEL.unpack(file.read_at(_LEVEL.size, at))
            chunks = at + _LEVEL.size
            bits = chunks + count
            ranks = bits + (count + 7) // 8
            self.levels.append(_Level(chunks, bits, ranks))
            at = ranks + 8 * ((count + STRIDE - 1) // STRIDE + 1)

    def _rank(self, level: _Level, at: int) -> int:
        """Marks before position ``at``."""
        block = at // STRIDE
        (total,) = _LEVEL.unpack(self.file.read_at(8, level.ranks + 8 * block))
        rest = at % STRIDE
        bits = self.file.read_at((rest + 7) // 8, level.bits + block * STRIDE // 8)
        return total + (int.from_bytes(bits, "little") & ((1 << rest) - 1)).bit_count()

    def __getitem__(self, at: int) -> int:
        """The integer at one position of the whole file."""
        if not 0 <= at < self.size:
            raise IndexError(at)
        value, shift = 0, 0
        for level in self.levels:
            value |= self.file.read_at(1, level.chunks + at)[0] << shift
            if not self.file.read_at(1, level.bits + at // 8)[0] >> at % 8 & 1:
                break
            at, shift = self._rank(level, at), shift + 8
        return value

    def range(self, begin: int, end: int) -> np.ndarray:
        """The integers at ``begin`` to ``end``, without the last."""
        values = np.zeros(max(0, end - begin), np.uint32)
        places, shift = np.arange(len(values)), 0
        for level in self.levels:
            if begin >= end:
                break
            chunks = np.frombuffer(self.file.read_at(end - begin, level.chunks + begin), np.uint8)
            values[places] |= chunks.astype(np.uint32) << np.uint32(shift)
            first = begin // 8
            bits = self.file.read_at((end + 7) // 8 - first, level.bits + first)
            more = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")
            more = more[begin - 8 * first :][: end - begin].astype(bool)
            places = places[more]
            begin = self._rank(level, begin)
            end, shift = begin + len(places), shift + 8
        return values
