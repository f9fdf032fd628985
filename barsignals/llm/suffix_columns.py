"""Sorted suffixes of many strings, built column by column.

``SuffixColumns`` holds the Burrows-Wheeler transform of a collection and the common
prefix of each two neighbouring suffixes. Every round takes one more symbol of each
string, from the last to the first, and inserts the suffixes that begin with it. Both
lie side by side in a scratch file that a round reads and writes from front to back, so
memory holds one block of them and a few numbers for each string.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Suffixes that are looked at together.
BLOCK = 1 << 17

#: Bytes that stay in memory before a file is used.
MEMORY_BYTES = 32 << 20

#: Common prefixes are counted up to here.
LONGEST = 254


class SuffixFile:
    """A row for each suffix: the symbol before it, and above that its common prefix times 256.

    The file is scratch space of one task and goes when it is closed.
    """

    def __init__(self, blocks: Iterable[np.ndarray]):
        self.file = tempfile.SpooledTemporaryFile(MEMORY_BYTES)
        for block in blocks:
            self.file.write(block.astype("<u2").tobytes())

    def __iter__(self) -> Iterator[np.ndarray]:
        self.file.seek(0)
        while data := self.file.read(2 * BLOCK):
            yield np.frombuffer(data, "<u2")

    def rewrite(self, blocks: Iterable[np.ndarray]) -> None:
        """Write the file anew while ``blocks`` still reads the old one."""
        new = SuffixFile(blocks)
        self.file.close()
        self.file = new.file


def _stable_order(symbols: np.ndarray) -> np.ndarray:
    return pc.array_sort_indices(pa.array(symbols)).to_numpy().view(np.int64)


def _least_between(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The least of ``values[begin:end]`` for each of many stretches, none of them empty."""
    level = np.frexp((end - begin).astype(np.float64))[1] - 1
    found = np.empty(len(begin), np.uint8)
    least, length = values, 1
    for power in range(int(level.max(initial=0)) + 1):
        mine = np.flatnonzero(level == power)
        found[mine] = np.minimum(least[begin[mine]], least[end[mine] - length])
        least = np.minimum(least[:-length], least[length:])
        length *= 2
    return found


class SuffixColumns:
    """All suffixes of ``strings`` in order. No string holds the byte 0xFF.

    A symbol is the byte before a suffix plus one, or 0 where a string begins. The common
    prefix is how many bytes a suffix shares with the one before it.
    """

    def __init__(self, strings: list[bytes]):
        self.lengths = np.array([len(string) for string in strings], np.int64)
        self.text = self._columns(strings)
        self.rows = SuffixFile([self.text[0]])
        self.held = np.bincount(self.text[0], minlength=256)
        self.at = self.string = np.flatnonzero(self.text[0])
        for column in range(1, len(self.text)):
            self._insert(self.text[column])

    def _columns(self, strings: list[bytes]) -> np.ndarray:
        """Row k holds the symbol k places before each string's end, and 0 before its begin."""
        columns = np.zeros((int(self.lengths.max(initial=0)) + 1, len(strings)), np.uint8)
        data = np.frombuffer(b"".join(strings), np.uint8) + np.uint8(1)
        string = np.repeat(np.arange(len(strings)), self.lengths)
        from_end = np.repeat(np.cumsum(self.lengths), self.lengths) - np.arange(len(data)) - 1
        columns[from_end, string] = data
        return columns

    def _insert(self, column: np.ndarray) -> None:
        """Insert each string's next longer suffix; ``column`` is what stands before those."""
        place, common, changed = self._places()
        which = np.argsort(place[0], kind="stable")
        place, string = place[0][which], self.string[place[1][which]]
        symbol = column[string]
        before = place - np.arange(len(place))
        new = symbol | common[which].astype(np.uint16) << 8
        self.rows.rewrite(self._updated(self._merged(before, new), changed))
        self.held += np.bincount(symbol, minlength=256)
        more = symbol > 0
        self.at, self.string = place[more], string[more]

    def _places(self):
        """Where the new suffixes go, what they share with the one before, and what changes after them.

        Suffixes that begin with the same symbol stand in the order of what follows it. So
        a symbol's n-th place in the transform is its n-th suffix, and two neighbours share
        one byte more than the least common prefix between their places.
        """
        seen = len(self.lengths) + np.cumsum(self.held) - self.held - self.held[0]
        least = np.full(256, -1, np.int16)  # since the symbol's last place, or -1 before its first
        fresh = np.zeros(256, bool)
        new, changed, offset, done = [], [], 0, 0
        for rows in self.rows:
            symbols, common = rows.astype(np.uint8), (rows >> 8).astype(np.uint8)
            stop = np.searchsorted(self.at, offset + len(symbols))
            inserted = self.at[done:stop] - offset
            is_new = np.zeros(len(symbols), bool)
            is_new[inserted] = True
            order = _stable_order(symbols)
            counts = np.bincount(symbols, minlength=256)
            first = np.cumsum(counts) - counts
            present = np.flatnonzero(counts)
            last = order[first[present] + counts[present] - 1]
            fresh_last = is_new[last]
            is_new = is_new[order]
            asked = is_new.copy()
            asked[1:] |= is_new[:-1]
            leading = first[present]
            asked[leading] = is_new[leading] | fresh[present]
            found = np.flatnonzero(asked[counts[0] :]) + counts[0]
            place = order[found]
            symbol = symbols[place]
            leads = found == first[symbol]
            begin = np.where(leads, 0, order[found - 1] + 1)
            tails = np.flatnonzero(last + 1 < len(symbols))
            shared = _least_between(
                common,
                np.concatenate([begin, last[tails] + 1, [0]]),
                np.concatenate([place + 1, np.full(len(tails) + 1, len(symbols))]),
            ).astype(np.int16)
            least_here, after_last = shared[-1], np.full(len(present), LONGEST, np.int16)
            after_last[tails] = shared[len(found) : -1]
            shared = shared[: len(found)]
            shared[leads] = np.minimum(shared[leads], least[symbol[leads]])
            shared = np.minimum(shared + 1, LONGEST).astype(np.uint8)
            goes_to = seen[symbol] + found - first[symbol]
            mine = is_new[found]
            new.append((goes_to[mine], done + np.searchsorted(inserted, place[mine]), shared[mine]))
            changed.append((goes_to[~mine], shared[~mine]))
            least = np.minimum(least, least_here)
            least[present] = after_last
            fresh[present] = fresh_last
            seen += counts
            offset, done = offset + len(symbols), stop
        places, strings, shared = (np.concatenate(part) for part in zip(*new, strict=True))
        changes = tuple(np.concatenate(part) for part in zip(*changed, strict=True))
        return (places, strings), shared, changes

    def _merged(self, before: np.ndarray, values: np.ndarray) -> Iterator[np.ndarray]:
        """The rows with each of ``values`` put in front of the old place ``before``."""
        offset, done = 0, 0
        for block in self.rows:
            stop = np.searchsorted(before, offset + len(block))
            yield np.insert(block, before[done:stop] - offset, values[done:stop])
            offset, done = offset + len(block), stop
        yield values[done:]

    @staticmethod
    def _updated(blocks: Iterator[np.ndarray], changed: tuple[np.ndarray, np.ndarray]):
        """``blocks`` with new common prefixes at some places."""
        order = np.argsort(changed[0])
        places, values = changed[0][order], changed[1][order]
        offset, done = 0, 0
        for block in blocks:
            stop = np.searchsorted(places, offset + len(block))
            mine = places[done:stop] - offset
            block[mine] = (block[mine] & 0xFF) | values[done:stop].astype(np.uint16) << 8
            yield block
            offset, done = offset + len(block), stop

    def common_prefixes(self) -> np.ndarray:
        """What each suffix shares with the one before it."""
        return np.concatenate([np.zeros(0, np.uint16), *self.rows]) >> 8

    def least_of_equals(self, length: int, values: np.ndarray) -> np.ndarray:
        """For each place of each string: the least value of all strings with the same ``length`` bytes.

        One row for each string. Places at which fewer bytes are left hold the largest number.
        """
        nothing = np.iinfo(np.int64).max
        rows = np.concatenate([np.zeros(0, np.uint16), *self.rows])
        symbols, common = rows.astype(np.uint8), rows >> 8
        order = _stable_order(symbols)
        ends = int(self.held[0])
        longer = np.zeros(len(symbols), np.int64)
        longer[order[ends:]] = np.arange(len(symbols) - ends) + len(self.lengths)
        del order
        at, places = np.arange(len(self.lengths)), []
        of = np.full(len(symbols), nothing)
        for taken in range(1, len(self.text)):
            left = self.lengths >= taken
            at = np.where(left, longer[at], 0)
            if taken >= length:
                of[at[left]] = values[left]
                places.append(at)
        run = np.cumsum(common < length) - 1
        least = np.minimum.reduceat(of, np.flatnonzero(np.diff(run, prepend=-1)))
        found = np.full((len(self.lengths), max(len(places), 1)), nothing)
        for more, at in enumerate(places):
            mine = np.flatnonzero(self.lengths >= length + more)
            found[mine, self.lengths[mine] - length - more] = least[run[at[mine]]]
        return found
