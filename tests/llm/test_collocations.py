"""Collocations against a direct count. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from barsignals.llm import collocations as module
from barsignals.llm.collocations import collocations

SCHEMA = "doc_id long, text string, lang string, n long, phrase string"


def made_up() -> list[tuple]:
    picks = random.Random(3)
    texts = [
        None, "", " \t\n", "one", "One  two\tthree. One two, three", "ein Wort \x01 Ö ö",
        "again " * 400, " ".join(f"w{picks.randrange(9)}" for _ in range(20_000)),
    ]
    for _ in range(120):
        words = [picks.choice(["New", "new", "york", "City", "of", "the", "é", *"abcdefgh"]) for _ in range(90)]
        texts.append("".join(word + picks.choice([" "] * 8 + ["  ", "\t", ". ", ",", "\r\n"]) for word in words))
    texts += texts[20:60]
    return [(i, text, picks.choice(["en", "en", "de", None]), 1, "x") for i, text in enumerate(texts)]


def expected(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts: dict[str, Counter] = {}
    for _, text, lang, *_ in rows:
        mine = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            mine[()] += len(words)
            for size in (1, 2, 3):
                mine.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = set()
    for lang, mine in counts.items():
        candidates = {p: a for p, a in mine.items() if len(p) > 1 and a >= least}
        ranked = []
        for phrase, a in candidates.items():
            longer = [b for p, b in candidates.items() if len(p) == 3 and len(phrase) == 2 and phrase in (p[:2], p[1:])]
            if any(100 * b >= 50 * a for b in longer):
                continue
            cuts = [(mine[phrase[:k]], mine[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
            ranked.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, l, r, mine[()], -score))
    return found


@pytest.mark.parametrize("counted_bytes", [1_000, 8 << 20])
def test_collocations_match_a_direct_count(spark, monkeypatch, counted_bytes):
    monkeypatch.setattr(module, "COUNTED_BYTES", counted_bytes)
    monkeypatch.setattr(module, "BUCKET_BYTES", 20_000)
    rows = made_up()
    found = collocations(spark, spark.createDataFrame(rows, SCHEMA), top=200).collect()
    assert {tuple(r) for r in found} == expected(rows, 10, 200)
    assert len(found) > 300


def test_no_texts(spark):
    assert collocations(spark, spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations(spark, spark.createDataFrame([(1, None, None, 1, "x")], SCHEMA)).count() == 0
