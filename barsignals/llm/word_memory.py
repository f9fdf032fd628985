"""Encodes texts word by word, so that a word met before costs one look-up.

In byte-level vocabularies a space between two other characters always begins a
new token. Texts are split there, each part is encoded on its own, and a worker
remembers the parts' ids. The result equals that of encoding each text whole.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_SPACES_MEET = re.compile(r" \s|\s ")

#: Words after which a worker forgets those that it has not met again; about 30 MB.
MOST_REMEMBERED = 150_000

#: Mean length from which words count for more than one, so that long ones take no more memory.
WORD_CHARS = 16


def _split(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """All texts' parts between lone spaces, and each text's number of them.

    A text's first part is marked by a space before it.
    """
    lists = pc.split_pattern(pa.array(texts, pa.string()), " ")
    uneven = [i for i, text in enumerate(texts) if _SPACES_MEET.search(text)]
    if uneven:
        mask = np.zeros(len(texts), bool)
        mask[uneven] = True
        parts = pa.array([_LONE_SPACE.split(texts[i]) for i in uneven], lists.type)
        order = np.arange(len(texts))
        order[uneven] = len(texts) + np.arange(len(uneven))
        lists = pa.concat_arrays([lists, parts]).take(pa.array(order))
    counts = pc.list_value_length(lists).to_numpy()
    parts = lists.flatten()
    first = np.zeros(len(parts), bool)
    first[np.cumsum(counts) - counts] = True
    first = pa.array(first)
    return pc.replace_with_mask(parts, first, pc.binary_join_element_wise("", parts.filter(first), " ")), counts


class RecentIds:
    """Remembers what ``encode`` returned for strings met lately, about ``most`` to twice as many."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], most: int = MOST_REMEMBERED):
        self.encode, self.most = encode, most
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.chars = 0

    def look_up(self, parts: list[str]) -> list[bytes]:
        """The ids of distinct strings."""
        if max(len(self.known), self.chars // WORD_CHARS) > self.most:
            self.known, self.older, self.chars = {}, self.known, 0
        known, older = self.known, self.older
        new = [part for part in parts if part not in known]
        self.chars += sum(map(len, new))
        known.update((part, older[part]) for part in new if part in older)
        new = [part for part in new if part not in known]
        known.update(zip(new, self.encode(new), strict=True))
        return [known[part] for part in parts]


class WordMemory:
    """Ids of texts by way of ``encode``, which is asked only for parts not remembered.

    ``encode`` takes strings, most of them a space and a word, and returns each
    one's ids as little-endian unsigned 32-bit integers. ``most`` words are kept.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], most: int = MOST_REMEMBERED):
        def encode_parts(parts: list[str]) -> list[bytes]:
            return encode([part[1:] if part[:1] == " " else f" {part}" for part in parts])

        self.words = RecentIds(encode_parts, most)

    def ids(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; null has none."""
        if not texts:
            return []
        parts, counts = _split([text or "" for text in texts])
        distinct = parts.dictionary_encode()
        part = distinct.indices.to_numpy()
        found = self.words.look_up(distinct.dictionary.to_pylist())
        sizes = np.array([len(ids) // 4 for ids in found])
        begin = np.cumsum(sizes) - sizes
        taken = sizes[part]
        ends = np.cumsum(taken)
        places = np.arange(ends[-1]) + np.repeat(begin[part] - (ends - taken), taken)
        data = np.frombuffer(b"".join(found), "<u4")[places].tobytes()
        stops = (4 * ends[np.cumsum(counts) - 1]).tolist()
        return [data[a:b] for a, b in zip([0, *stops], stops, strict=False)]
