"""Hashes of words and word windows, computed with numpy for a whole batch of texts at once.

Words are the runs of bytes that are not ASCII white space (0x20 and
0x09-0x0D). Hashes depend on a word's bytes alone, never on the process, the
batch or the position, so tasks on different machines agree on them.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

#: Rows of which a worker holds the texts as Python strings at once.
SMALL_BATCH = 500

_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _byte_codes(seed: int) -> np.ndarray:
    return mix((np.arange(1, 257, dtype=np.uint64) + np.uint64(256 * seed)) * _STEP)


@dataclass
class Words:
    """The words of a batch of texts, in order.

    ``first[i]:first[i + 1]`` are text i's words; ``begin`` and ``end`` are
    their byte offsets in ``data``.
    """

    data: bytes
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        """For each word, the number of its text in the batch."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def find_words(texts: Iterable[str | None]) -> Words:
    """Locate every word of every text; a null text has none."""
    parts = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    data = b" ".join([*parts, b""])
    space = _IS_SPACE[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    begin, end = edges[::2], edges[1::2]
    starts = np.cumsum([0, *(len(part) + 1 for part in parts)])
    return Words(data, begin, end, np.searchsorted(begin, starts))


def hash_words(words: Words, seed: int = 0, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash per word; ``fold_case`` treats A-Z as a-z."""
    if not len(words.begin):
        return np.zeros(0, np.uint64)
    data = np.frombuffer(words.data, np.uint8)
    codes = _byte_codes(seed)
    if fold_case:
        codes = codes[_LOWER]
    lengths = words.end - words.begin
    stops = np.cumsum(lengths)
    place = np.arange(stops[-1]) - np.repeat(stops - lengths, lengths)
    powers = np.ones(int(lengths.max()), np.uint64)
    powers[1:] = np.uint64(0x2545F4914F6CDD1D)
    np.multiply.accumulate(powers, out=powers)
    letters = codes[data[~_IS_SPACE[data]]] * powers[place]
    return mix(np.add.reduceat(letters, stops - lengths) + lengths.astype(np.uint64) * _STEP)


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive word hashes, by doubling run lengths.

    Runs may cross from one text into the next; callers drop those.
    """
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    factor = 0xD6E8FEB86659FD93
    done, total = 0, np.zeros(len(hashes), np.uint64)
    run, length = hashes, 1
    while size:
        if size & 1:
            scale = np.uint64(pow(factor, length, 1 << 64))
            count = len(hashes) - done - length + 1
            total = total[:count] * scale + run[done : done + count]
            done += length
        size >>= 1
        if size:
            scale = np.uint64(pow(factor, length, 1 << 64))
            run = run[:-length] * scale + run[length:]
            length *= 2
    return mix(total)


def inner_windows(first: np.ndarray, size: int) -> np.ndarray:
    """Word positions at which a window of ``size`` words starts and stays within one text."""
    begin, stop = first[:-1], np.maximum(first[1:] - size + 1, first[:-1])
    counts = stop - begin
    return np.arange(counts.sum()) + np.repeat(begin - (np.cumsum(counts) - counts), counts)


def small_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``batches`` in pieces of at most ``SMALL_BATCH`` rows.

    Spark keeps workers for later tasks, so memory that is no longer used is given
    back at the end.
    """
    for batch in batches:
        for begin in range(0, batch.num_rows, SMALL_BATCH):
            yield batch.slice(begin, SMALL_BATCH)
    batch = None
    give_back_memory()


def give_back_memory() -> None:
    """Return memory that this process holds but no longer uses."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def text_slices(texts: list[str | None], most_chars: int) -> Iterator[slice]:
    """Consecutive slices of ``texts`` of at most ``most_chars`` characters, or one text."""
    begin, total = 0, 0
    for i, text in enumerate(texts):
        size = len(text or "")
        if i > begin and total + size > most_chars:
            yield slice(begin, i)
            begin, total = i, 0
        total += size
    if begin < len(texts):
        yield slice(begin, len(texts))
