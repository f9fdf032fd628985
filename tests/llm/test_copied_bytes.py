"""Removal of copied bytes, and the sorted suffixes under it, against direct versions. Texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from barsignals.llm import copied_bytes, suffix_columns
from barsignals.llm.copied_bytes import remove_copied_bytes
from barsignals.llm.suffix_columns import SuffixColumns

SCHEMA = "doc_id long, text string, key string, start long"


def made_up() -> list[tuple]:
    picks = random.Random(11)

    def prose(size: int) -> str:
        return "".join(picks.choice(["the ", "of ", "é", "Wort ", *"abcdefgh. "]) for _ in range(size))

    passage, line, long = prose(70), "a common line of the corpus, a bit over fifty bytes\n", prose(60_000)
    texts = [None, "", "short", passage, passage, "x" * 500, "x" * 49, "x" * 51, "\0" * 60 + passage[:40], long]
    texts += [prose(40) + picks.choice([passage, line, line, passage[5:60], ""]) + prose(40) for _ in range(120)]
    texts += [long[30_000:31_000], line * 30]
    rows = [(i * 7 % 1009, text, "k", 1) for i, text in enumerate(texts)]
    return [*rows, rows[20], rows[20], (None, line, "k", 1)]


def expected(rows: list[tuple], window: int) -> set[tuple]:
    first: dict[bytes, int] = {}
    read = [(-1 if i is None else i, (text or "").encode()) for i, text, *_ in rows]
    for i, text in read:
        for at in range(len(text) - window + 1):
            part = text[at : at + window]
            first[part] = min(i, first.get(part, i))
    found = set()
    for i, text in read:
        gone = np.zeros(len(text) + 1, bool)
        for at in range(len(text) - window + 1):
            if first[text[at : at + window]] < i:
                gone[at : at + window] = True
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        kept = bytes(byte for byte, cut in zip(text, gone, strict=False) if not cut)
        found.add((None if i == -1 else i, len(text), int(gone.sum()), spans, kept))
    return found


@pytest.mark.parametrize(
    ("window", "settings"),
    [(50, {}), (50, {"CROWD": 5, "BUCKET_BYTES": 20_000, "HELD_PIECES": 1_000, "HELD_BYTES": 5_000}), (12, {})],
)
def test_what_is_left_matches_a_direct_search(spark, monkeypatch, window, settings):
    for name, value in settings.items():
        monkeypatch.setattr(copied_bytes, name, value)
    rows = made_up()
    found = remove_copied_bytes(spark, spark.createDataFrame(rows, SCHEMA).repartition(5), window).collect()
    assert len(found) == len(rows)
    assert {(*tuple(r)[:4], bytes(r.kept)) for r in found} == expected(rows, window)


def test_no_documents(spark):
    assert remove_copied_bytes(spark, spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("block", [5, 64, 1 << 18])
def test_suffixes_are_sorted_and_share_what_they_say(monkeypatch, block):
    monkeypatch.setattr(suffix_columns, "BLOCK", block)
    picks = random.Random(block)
    for _ in range(40):
        strings = [bytes(picks.choice(b"ab\0") for _ in range(picks.randrange(12))) for _ in range(picks.randrange(1, 12))]
        suffixes = sorted(string[i:] for string in strings for i in range(len(string) + 1))
        common = [0]
        for one, two in zip(suffixes, suffixes[1:]):
            same = [a == b for a, b in zip(one, two)]
            common.append((same + [False]).index(False))
        columns = SuffixColumns(strings)
        assert columns.common_prefixes().tolist() == common
        values = np.array([picks.randrange(50) for _ in strings])
        least = columns.least_of_equals(3, values)
        for i, string in enumerate(strings):
            for at in range(len(string) - 2):
                part = string[at : at + 3]
                assert least[i, at] == min(v for v, other in zip(values, strings) if part in other)
